import csv
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.staging import Staging
from tallyhouse.plans import csv_exchange, order_files
from tallyhouse.plans.kpi_marts import mart_revenue_summary, mart_warranty_rate
from tallyhouse.plans.staged import right_censor, staging_views
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.reports.dashboard import headline_counters
from tallyhouse.session import default_settings
from tallyhouse.sources.csv_files import load_csv
from tallyhouse.sources.inputs import Inputs, SchemaMismatch
from tallyhouse.sources.schemas import CLAIMS, PRODUCTS, SUBSCRIPTION_EVENTS
from tests.datasets import make_order, write_tables
from tests.support import (
    collect_as_strings,
    collect_row_counts,
    get_query_plan,
    fetch_sql_rows,
)

PRODUCT_HEADER = ",".join(PRODUCTS.names)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        Inputs(spark, str(tmp_path)).read("raw_orders")


def test_staging_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(pa.table({"channel_id": ["1"]}), tmp_path / "raw_channels.parquet")
    with pytest.raises(
        SchemaMismatch, match="channel_id .* is string; channel_name .* is missing"
    ):
        staging_views(spark, data_dir)


@pytest.mark.parametrize(
    "text",
    ["2024-02-30", "2024-02", "2024-2-9", "02/09/2024", "", "2024-1-5 x", "2024-3-7T?"],
)
def test_staging_rejects_invalid_dates(spark, tmp_path, text):
    data_dir = write_tables(tmp_path, raw_orders=[make_order(1, 1, text)])
    with pytest.raises(Exception, match="order_date is no valid date"):
        staging_views(spark, data_dir).collect()


@pytest.mark.parametrize(
    "job", [headline_counters, mart_warranty_rate, mart_revenue_summary]
)
def test_invalid_date_outside_calendar_raises_instead_of_being_dropped(
    spark, tmp_path, job
):
    orders = [make_order(1, 1, "2024-01-01"), make_order(2, 1, "02/09/2024")]
    with pytest.raises(Exception, match="order_date is no valid date: 02/09/2024"):
        job(spark, write_tables(tmp_path, raw_orders=orders)).collect()


def test_calendar_filter_is_applied_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        Staging(spark, sample_dir).orders(REPORTING_CALENDAR), "simple"
    )
    assert plan.index("Exchange") < plan.index("Filter") < plan.index("FileScan")


def test_single_events_file_is_split_across_partitions(spark, tmp_path):
    lines = [f"{n},1,2024-01-01,signup,5.99,5.99" for n in range(2000)]
    header = ",".join(SUBSCRIPTION_EVENTS.names)
    (tmp_path / "raw_subscription_events.csv").write_text("\n".join([header, *lines]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        events = Inputs(spark, str(tmp_path)).read("raw_subscription_events")
        partition_sizes = Counter(
            row[0] for row in events.select(F.spark_partition_id(), "*").collect()
        )
    assert len(partition_sizes) > 3 and partition_sizes.total() == 2000


def test_censored_table_row_counts_match_report(spark, messy_dir, store):
    report = right_censor(spark, messy_dir, store.root)
    reported_counts = dict(report.groupBy("table_name").sum("kept_rows").collect())
    assert {
        table: store.read(table).count() for table in store.tables()
    } == reported_counts


def test_load_csv_handles_bom_crlf_and_quoted_fields(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_bytes(f'﻿{PRODUCT_HEADER}\r\n1,"A, B",,299.0,"129"\r\n'.encode())
    assert collect_as_strings(load_csv(spark, str(path), PRODUCTS)) == [
        "1 A, B None 299.00 129.00"
    ]


# The malformed files below are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "product_id,color,ring_model,list_price,unit_cost\n1,a,b,1,1",
        f"{PRODUCT_HEADER}\n1,a,b,1",
        f"{PRODUCT_HEADER}\n1,a,b,1,1,1",
        f"{PRODUCT_HEADER}\none,a,b,1,1",
        f"{PRODUCT_HEADER}\n1,a,b,1.005,1",
        f'{PRODUCT_HEADER}\n1,a,b,"319,95",1',
    ],
)
def test_load_csv_rejects_malformed_files(spark, tmp_path, text):
    path = tmp_path / "products.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|is no valid"):
        load_csv(spark, str(path), PRODUCTS).collect()


def test_export_round_trips_through_python_csv_reader(spark, messy_dir, target):
    csv_exchange.export_csv(spark, messy_dir, target)
    resolutions = {}
    for part_file in Path(target, csv_exchange.CURRENT_EXPORT).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == CLAIMS.names
            resolutions.update(
                {int(row["claim_id"]): row["resolution"] for row in reader}
            )
    expected_sql = "SELECT claim_id, coalesce(resolution, '') FROM raw_returns_warranty"
    assert resolutions == dict(fetch_sql_rows(messy_dir, expected_sql))


def test_only_successful_export_replaces_previous_export(spark, target):
    path = csv_exchange.export_table(spark.range(1), target)
    assert csv_exchange.export_table(spark.range(5, 7), target) == path
    failing_df = spark.range(1).selectExpr("int(raise_error('unwritable'))")
    with pytest.raises(Exception, match="unwritable"):
        csv_exchange.export_table(failing_df, target)
    for directory in (path, target):
        exported_df = spark.read.csv(
            directory, header=True, recursiveFileLookup=directory == target
        )
        assert sorted(collect_as_strings(exported_df)) == ["5", "6"]


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / csv_exchange.CURRENT_EXPORT).mkdir()
    with pytest.raises(FileExistsError, match="is no export"):
        csv_exchange.export_table(spark.range(1), str(tmp_path))


def test_seed_load_is_idempotent(spark, small_dir, target):
    first_result = collect_row_counts(csv_exchange.seed_load(spark, small_dir, target))
    assert (
        collect_row_counts(csv_exchange.seed_load(spark, small_dir, target))
        == first_result
    )


def test_malformed_order_lines_are_quarantined_unchanged(spark, tmp_path, store):
    # These lines, including the malformed ones, are synthetic test data.
    lines = [
        "header",
        '1,"2",,2024-01-05,,,1,9.5,4,0',
        "1,2",
        'x,,,"5,1",,,,,,',
        '"1,1",,,,,,,,,',
    ]
    rows = [(n, "day.csv", n, line) for n, line in enumerate(lines, 1)]
    data_dir = write_tables(tmp_path / "in", order_csv_lines=rows)
    order_files.order_csv_load(spark, data_dir, store.root)
    assert collect_as_strings(store.read(order_files.LOADED_ORDER_LINES)) == [
        "2 1 2 None 2024-01-05 None None 1 9.50 4.00 0.00"
    ]
    assert set(collect_row_counts(store.read(order_files.QUARANTINE))) == {
        (*rows[2], "bad_shape"),
        (*rows[3], "bad_date"),
        (*rows[4], "bad_number"),
    }
