"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import default_settings
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming import claims, customers, deliveries, orders
from tallyhouse.streaming.feeds import (
    InputChanged,
    read_backfill_stream,
    read_file_stream,
)
from tallyhouse.streaming.replays import (
    PRE_DEDUPLICATE_SETTING,
    deduplicate_stream,
    pre_deduplicate,
)
from tests.datasets import WEEK_1, make_order, write_table
from tests.support import (
    collect_as_strings,
    collect_row_counts,
    get_query_plan,
    count_rows_read,
)


def get_last_batch_id(state: dict) -> int | None:
    return next(
        (value for key, value in state.items() if key.endswith("/last_batch")), None
    )


class FileStreamSource:
    """A streaming source backed by a directory that tests write to one file at a time."""

    def __init__(self, spark, folder, table):
        self._folder = folder / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_file_stream(
            spark, table, str(self._folder), files_per_batch=1
        )

    def drop(self, *rows):
        filename = f"{next(self._numbers)}.parquet"
        write_table(self._folder / f".{filename}", self._table, rows)
        (self._folder / f".{filename}").rename(self._folder / filename)


def test_pre_deduplicate_reduces_duplicates_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS order_id",
        "CAST(9.5 AS decimal(18, 2)) AS price",
        "'' AS note",
    )
    row_counts = collect_row_counts(pre_deduplicate(df))
    assert row_counts.keys() == collect_row_counts(df).keys()
    assert max(row_counts.values()) < 20
    assert "Arrow" not in get_query_plan(deduplicate_stream(df))
    with default_settings(spark, {PRE_DEDUPLICATE_SETTING: "true"}):
        assert "Arrow" in get_query_plan(deduplicate_stream(df))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_streams_directory_in_place_and_picks_up_new_files(
    spark, tmp_path, target, files
):
    source_dir = tmp_path / "raw_orders.parquet"
    order_lines = [make_order(n, 1, "2025-12-01") for n in range(3)]
    for n in range(files):
        write_table(source_dir / f"{n}.parquet", "raw_orders", order_lines[n::files])
    assert (
        orders.stream_monthly_revenue(spark, str(tmp_path), target).first().revenue
        == 300
    )

    late_and_duplicate_orders = [
        make_order(9, 1, "2024-01-01"),
        make_order(0, 1, "2025-12-01"),
    ]
    write_table(source_dir / "late.parquet", "raw_orders", late_and_duplicate_orders)
    revenue_df = orders.stream_monthly_revenue(spark, str(tmp_path), target).orderBy(
        "month_start"
    )
    assert collect_as_strings(revenue_df.select("revenue")) == ["100.00", "300.00"]


def test_backfill_stream_rejects_changed_input(spark, tmp_path, store):
    inputs = Inputs(spark, str(tmp_path))
    source_path = tmp_path / "raw_orders.parquet"
    write_table(source_path, "raw_orders", [make_order(1, 1, "2024-01-01")])
    assert read_backfill_stream(inputs, "raw_orders", store, batches=1).isStreaming
    write_table(
        source_path, "raw_orders", [make_order(n, 1, "2024-01-01") for n in range(50)]
    )
    with pytest.raises(InputChanged):
        read_backfill_stream(inputs, "raw_orders", store, batches=1)


def test_running_stream_updates_table_after_each_batch(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "raw_orders")
    query = orders.track_channel_revenue(
        source.stream, REPORTING_CALENDAR, store, "0 seconds"
    )
    try:
        for order_id, expected in [(1, 100), (2, 200), (1, 200)]:
            source.drop(make_order(order_id, 1, "2024-01-01"))
            query.processAllAvailable()
            assert store.read(orders.CHANNEL_REVENUE).first().revenue == expected
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_record_splits_scd2_version(spark, small_dir, tmp_path, store):
    customers.initialize_history(
        Staging(spark, small_dir).customer_file_records(), store
    )
    source = FileStreamSource(spark, tmp_path, "customer_extracts")

    def ingest_and_get_geo_history(geo_id, month):
        source.drop((1, "2024-01-10", geo_id, 1, datetime(2024, month, 1)))
        customers.track_history(source.stream, store).awaitTermination()
        versions_df = (
            store.read(customers.HISTORY)
            .filter("customer_id = 1")
            .orderBy("valid_from")
        )
        return [(row.geo_id, row.valid_from.month) for row in versions_df.collect()]

    assert ingest_and_get_geo_history(geo_id=1, month=9) == [(1, 1)]
    assert ingest_and_get_geo_history(geo_id=2, month=5) == [(1, 1), (2, 5), (1, 9)]
    assert ingest_and_get_geo_history(geo_id=2, month=3) == [(1, 1), (2, 3), (1, 9)]


def test_claim_matches_late_arriving_order_with_earliest_date(spark, tmp_path, store):
    claim_source = FileStreamSource(spark, tmp_path, "raw_returns_warranty")
    order_source = FileStreamSource(spark, tmp_path, "raw_orders")

    def run_matching():
        claims.match_claims(
            claim_source.stream, order_source.stream, store
        ).awaitTermination()
        return collect_as_strings(
            claims.read_matched_claims(store).select("matched", "lag_days")
        )

    claim_source.drop((1, 5, "2024-01-20", "warranty", None, None))
    assert run_matching() == ["False None"]
    for order_date, expected_lag in [
        ("2024-01-10", 10),
        ("2024-01-15", 10),
        ("2024-01-01", 19),
    ]:
        order_source.drop(make_order(5, 1, order_date))
        assert run_matching() == [f"True {expected_lag}"]


def delivered(n):
    """Build an order delivery row. Rows 0 and 1 are 99 days apart; all others fall between them."""
    return (
        *make_order(n, 1, "2024-01-01"),
        WEEK_1 + timedelta(days={0: 0, 1: 99}.get(n, 1 + n % 50)),
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (claims.stream_claim_matching, "order_deliveries", delivered),
        (deliveries.stream_delivery_controls, "order_deliveries", delivered),
        (
            customers.stream_customer_history,
            "customer_extracts",
            lambda n: (n, "2024-01-01", 1, 1, WEEK_1),
        ),
    ],
)
def test_small_batch_does_not_scan_history(spark, tmp_path, target, job, table, row):
    for name in ("raw_orders", "raw_returns_warranty", "raw_customers", "raw_products"):
        write_table(tmp_path / f"{name}.parquet" / "empty.parquet", name, [])
    source_dir = tmp_path / f"{table}.parquet"
    write_table(source_dir / "history.parquet", table, map(row, range(5000)))
    assert count_rows_read(spark, lambda: job(spark, str(tmp_path), target)) >= 5000
    write_table(source_dir / "small.parquet", table, map(row, range(2)))
    assert 2 <= count_rows_read(spark, lambda: job(spark, str(tmp_path), target)) < 50
