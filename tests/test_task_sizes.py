"""Task counts scale with input size, and full rows are not shuffled unnecessarily."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import JOBS
from tallyhouse.models.staging import spooled_without_replays
from tallyhouse.operators.frames import create_single_partition_df
from tallyhouse.operators.joins import sparse_lookup_join
from tallyhouse.session import MAX_TASK_BYTES_SETTING, bounded_tasks, default_settings
from tests.datasets import make_event, make_order, make_small_dataset, write_tables
from tests.support import (
    NO_BROADCASTS,
    collect_row_counts,
    get_query_plan,
    collect_stage_metrics,
)

ROWS = 6000
BOUNDED_JOBS = [
    "warehouse_build",
    "check_unique",
    "staging_controls",
    "customer_value_to_date",
    "reconcile_order_builds",
    "warehouse_catalog",
    "control_suite",
    "seed_load",
    "fct_orders_upsert",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    ids, day = range(1, ROWS + 1), "2024-05-01"
    tables = {
        "raw_customers": [(n, day, 1, 1) for n in ids],
        "raw_orders": [make_order(n, n, day) for n in ids],
        "raw_subscription_events": [make_event(n, n, day) for n in ids],
        "order_deliveries": [(*make_order(1, 1, day, 2), datetime(2026, 1, 5))],
    }
    return write_tables(
        tmp_path_factory.mktemp("busy"), **make_small_dataset() | tables
    )


@pytest.mark.parametrize("name", BOUNDED_JOBS)
def test_task_count_scales_with_input_size(spark, busy_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(MAX_TASK_BYTES_SETTING, "8k")
    stages = collect_stage_metrics(
        session, lambda: JOBS[name](session, busy_dir).collect()
    )
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        < ROWS / 2
    )


def test_bounded_tasks_keeps_smaller_limits_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), bounded_tasks(session, 2**33):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(2**14)
        assert session.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ) == str(2**23)
        raise ZeroDivisionError
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_spooling_removes_exact_duplicates_and_keeps_conflicts_and_null_ids(
    spark, settings
):
    values = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        *[(2, "a"), (3, None), (None, "a")] * 2,
    ]
    df = create_single_partition_df(spark, values, "id bigint, value string")
    with default_settings(spark, settings), spooled_without_replays(
        df, "id"
    ) as deduplicated_df:
        assert collect_row_counts(deduplicated_df) == dict.fromkeys(values, 1)


def test_deduplication_does_not_shuffle_full_rows_with_unique_ids(spark):
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS value"
    )

    def run_deduplication():
        with spooled_without_replays(
            df.union(df.filter("id < 10")), "id"
        ) as deduplicated_df:
            assert deduplicated_df.count() == ROWS

    assert (
        sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(spark, run_deduplication)
        )
        < 20 * ROWS
    )


def test_build_writes_zstd_compressed_files(spark, small_dir, store):
    JOBS["warehouse_build"](spark, small_dir, store.root)
    footers = map(
        pq.read_metadata, Path(store.location("fct_orders")).glob("*.parquet")
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("usual", [7, 8, None])
@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_sparse_lookup_join_matches_left_join(
    spark, store, monkeypatch, usual, max_broadcast_rows
):
    monkeypatch.setattr(
        "tallyhouse.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    values = [(None, 7), (1, 8), (2, None), *((n, 7) for n in range(3, 50))]
    lookup_df = store.replace(
        "lookup", create_single_partition_df(spark, values, "id bigint, value int")
    )
    left_df = create_single_partition_df(
        spark, [(n,) for n in (None, 1, 1, 2, 3, 3, 4, 99)], "id bigint"
    )
    joined_df = sparse_lookup_join(left_df, lookup_df, "id", F.lit(usual))
    assert ("_salt" in get_query_plan(joined_df)) == (max_broadcast_rows == 0)
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.join(lookup_df, "id", "left")
    )
