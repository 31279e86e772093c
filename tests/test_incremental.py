"""Tests that incremental merge jobs are idempotent and recover from crashes at commit time."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.models.marts import REVENUE_MART, Marts
from tallyhouse.models.staging import Staging
from tallyhouse.plans import rekey, release, upsert
from tallyhouse.plans.ledger import LoadRefused
from tallyhouse.plans.restatement import revenue_mart_restatement
from tallyhouse.plans.snapshot import customer_snapshot_merge, merge_customer_loads
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sql_text import load_sql
from tests.datasets import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    make_order,
    make_small_dataset,
    write_tables,
)
from tests.support import (
    collect_as_strings,
    assert_matches_sql,
    collect_row_counts,
    crashing,
    count_rows_read,
)

APRIL, MAY, JUNE = (datetime(2024, month, 1) for month in (4, 5, 6))


def record(customer_id, geo_id, loaded_at):
    return (customer_id, "2024-01-01", geo_id, 1, loaded_at)


@pytest.mark.parametrize(
    "after_commit", [False, True], ids=["before commit", "after commit"]
)
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (customer_snapshot_merge, "customer_snapshot"),
        (upsert.fct_orders_upsert, upsert.MERGED_ORDERS),
        (revenue_mart_restatement, REVENUE_MART),
    ],
)
def test_restart_applies_only_pending_loads(
    spark, messy_dir, store, job, table, after_commit
):
    with crashing(
        lambda state: len(state.get(f"merged/{table}", [])) == 2, after_commit
    ):
        job(spark, messy_dir, store.root)
    assert len(store.state(f"merged/{table}")) == 1 + after_commit
    assert store.read(table).count() > 0

    for _ in range(2):
        result = job(spark, messy_dir, store.root)
        assert_matches_sql(result, messy_dir, load_sql(job.__name__))


@pytest.mark.parametrize(("together", "commits"), [(True, 1), (False, 7)])
def test_loads_commit_individually_or_in_one_batch(
    spark, messy_dir, store, together, commits
):
    records = Staging(spark, messy_dir).customer_records()
    assert len(merge_customer_loads(store, records, together)) == 7
    assert merge_customer_loads(store, records, together) == []
    assert len(list(Path(store.root, "commits").glob("*.json"))) == commits
    history = store.read("customer_snapshot")
    assert_matches_sql(history, messy_dir, load_sql("customer_history"))


@pytest.mark.parametrize(
    "faulty",
    [
        [record(None, 1, MAY)],
        [record(1, 2, MAY), record(1, 3, MAY)],
        [record(1, 2, MAY), record(1, None, MAY)],
    ],
    ids=["null id", "two values", "value and null"],
)
def test_invalid_load_is_rejected_and_blocks_later_loads(
    spark, tmp_path, store, faulty
):
    extracts = [record(1, 1, APRIL), *faulty, record(1, 4, JUNE)]
    data_dir = write_tables(tmp_path / "in", customer_extracts=extracts)
    with pytest.raises(LoadRefused, match="2024-05-01"):
        customer_snapshot_merge(spark, data_dir, store.root)
    assert list(collect_row_counts(store.read("customer_snapshot"))) == [
        (1, 1, 1, APRIL, None)
    ]


def test_out_of_order_load_is_rejected(spark, tmp_path, target):
    june_dir = write_tables(tmp_path / "june", customer_extracts=[record(1, 1, JUNE)])
    may_dir = write_tables(tmp_path / "may", customer_extracts=[record(1, 2, MAY)])
    customer_snapshot_merge(spark, june_dir, target)
    with pytest.raises(LoadRefused, match="past the load"):
        customer_snapshot_merge(spark, may_dir, target)


def test_upsert_quarantines_invalid_rows_without_applying_them(spark, tmp_path, store):
    updates = [make_order(1, 1, "2024-01-01", n) for n in (2, 3)] + [
        make_order(None, 1, "2024-01-01", 4)
    ]
    updates += [make_order(2, 1, "2024-01-01", 5)] * 2
    data_dir = write_tables(
        tmp_path / "in",
        raw_orders=[make_order(n, 1, "2024-01-01") for n in (1, 2)],
        order_deliveries=[(*order, WEEK_1) for order in updates],
    )
    merged_df = upsert.fct_orders_upsert(spark, data_dir, store.root)
    assert sorted(collect_as_strings(merged_df.select("order_id", "quantity"))) == [
        "1 1",
        "2 5",
    ]
    assert sorted(
        collect_as_strings(
            store.read(upsert.QUARANTINE).select("quantity", "reject_reason")
        )
    ) == [
        "2 conflicting_order_id",
        "3 conflicting_order_id",
        "4 null_order_id",
    ]


def test_restated_mart_matches_full_rebuild(spark, messy_dir, store):
    revenue_mart_restatement(spark, messy_dir, store.root)
    rebuilt_df = Marts(
        Staging(spark, messy_dir, with_deliveries=True), REPORTING_CALENDAR
    ).revenue()
    assert collect_row_counts(store.read(REVENUE_MART)) == collect_row_counts(
        rebuilt_df
    )


def test_restatement_reads_orders_only_for_pending_dates(spark, tmp_path, store):
    orders = [make_order(n, 1, "2024-01-10") for n in range(2000)]
    deliveries = [(*orders[0], WEEK_1), (*make_order(-1, 1, "2024-06-01"), WEEK_2)]

    def run_and_count_rows_read(delivery_rows):
        data_dir = write_tables(
            tmp_path / "in", raw_orders=orders, order_deliveries=delivery_rows
        )
        return count_rows_read(
            spark, lambda: revenue_mart_restatement(spark, data_dir, store.root)
        )

    assert run_and_count_rows_read(deliveries[:1]) > 2000
    assert store.state(f"merged/{REVENUE_MART}") == [WEEK_1.isoformat()]
    assert run_and_count_rows_read(deliveries[:1]) <= 1
    assert run_and_count_rows_read(deliveries) < 50
    assert sorted(collect_as_strings(store.read(REVENUE_MART).select("revenue"))) == [
        "100.00",
        "200000.00",
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_rekey_matches_full_rebuild_and_is_idempotent(spark, messy_dir, store):
    for _ in range(2):
        report = rekey.late_customer_rekey(spark, messy_dir, store.root)
        assert_matches_sql(report, messy_dir, load_sql("late_customer_rekey"))
    rekeyed_df = store.read(rekey.KEYED_ORDERS).select(
        "order_id", "customer_sk", "revenue"
    )
    expected_sql = (
        f"SELECT order_id, customer_sk, revenue FROM ({load_sql('fct_orders')})"
    )
    assert_matches_sql(rekeyed_df, messy_dir, expected_sql)


def test_quality_gate_publishes_last_passing_candidate_and_records_errors(
    spark, tmp_path, store
):
    deliveries = [
        (*make_order(7, 1, "2024-01-20", product=9), WEEK_1),
        (*make_order(8, 1, "2024-03-05"), WEEK_2),
        (*make_order(1, 1, "2024-01-10", 2), WEEK_2),
        (*make_order(1, 1, "2026-03-01"), WEEK_3),
        (*make_order(9, 1, "2024-07-01", price=0), WEEK_3),
    ]
    data_dir = write_tables(
        tmp_path / "in", **make_small_dataset(), order_deliveries=deliveries
    )
    release.gross_margin_gate(spark, data_dir, store.root)
    assert dict(
        store.read(release.VERDICTS).select("candidate", "errors").collect()
    ) == {
        0: [],
        1: ["unknown_product"],
        2: [],
        3: ["repeated_order_id", "revenue_gap", "null_gross_margin_pct"],
    }
    published_df = store.read(REVENUE_MART).orderBy("month_start")
    assert collect_as_strings(published_df.select("revenue")) == [
        "290.00",
        "100.00",
        "100.00",
        "255.00",
    ]

    conflicting_orders = [make_order(1, 1, "2024-01-01", n) for n in (1, 2)]
    invalid_dir = write_tables(tmp_path / "blocked", raw_orders=conflicting_orders)
    assert (
        not release.gross_margin_gate(spark, invalid_dir, store.root).first().published
    )
    assert collect_row_counts(store.read(REVENUE_MART)) == collect_row_counts(
        published_df
    )
