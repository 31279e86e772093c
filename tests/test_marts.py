"""Tests for the governed KPI marts against hand-calculated values for a small dataset."""

from datetime import date

from tallyhouse.functions.dates import Calendar
from tallyhouse.models.staging import Staging
from tallyhouse.plans import kpi_marts
from tallyhouse.reports.dashboard import headline_counters, kpi_trends
from tests.datasets import make_event, make_order, write_tables
from tests.support import collect_as_strings, collect_row_counts

TEST_CALENDAR = Calendar(date(2024, 1, 1), date(2024, 4, 30))


def get_failing_controls(store, mart):
    results = store.state(f"controls/{mart}")["results"]
    return [result["control"] for result in results if result["status"] != "pass"]


def test_revenue_growth_uses_previous_month_with_sales(spark, small_dir, store):
    assert collect_as_strings(
        kpi_marts.mart_revenue_summary(spark, small_dir, store.root, TEST_CALENDAR)
    ) == [
        "2024-01-01 FY2024-Q1 290.00 120.00 170.00 58.62 3 None None",
        "2024-02-01 FY2024-Q1 100.00 80.00 20.00 20.00 2 -65.5 None",
        "2024-04-01 FY2024-Q2 255.00 120.00 135.00 52.94 3 155.0 None",
    ]
    assert get_failing_controls(store, "mart_revenue_summary") == []


def test_subscription_balance_carries_forward_in_months_without_events(
    spark, small_dir
):
    assert collect_as_strings(
        kpi_marts.mart_subscription_metrics(spark, small_dir, calendar=TEST_CALENDAR)
    ) == [
        "2024-01-01 1 0 0 1 5.99 71.88 None",
        "2024-02-01 1 1 1 1 5.99 71.88 100.00",
        "2024-03-01 0 0 1 1 5.99 71.88 0.00",
        "2024-04-01 1 0 1 2 11.98 143.76 0.00",
    ]


def test_warranty_rate_omits_months_without_sales_and_counts_orphan_claims(
    spark, small_dir
):
    assert collect_as_strings(
        kpi_marts.mart_warranty_rate(spark, small_dir, calendar=TEST_CALENDAR)
    ) == [
        "2024-01-01 3 1 0 33.33",
        "2024-02-01 2 0 1 0.00",
        "2024-04-01 3 1 0 33.33",
    ]


def test_order_outside_calendar_fails_revenue_reconciliation(spark, tmp_path, store):
    orders = [make_order(1, 1, "2024-04-30"), make_order(2, 1, "2024-05-01")]
    data_dir = write_tables(tmp_path / "in", raw_orders=orders)
    kpi_marts.mart_revenue_summary(spark, data_dir, store.root, TEST_CALENDAR)
    assert get_failing_controls(store, "mart_revenue_summary") == ["revenue_reconciles"]


def test_unexpected_price_fails_mrr_reconciliation(spark, tmp_path, store):
    events = [make_event(1, 1, "2024-04-10", change="6.99")]
    data_dir = write_tables(tmp_path / "in", raw_subscription_events=events)
    kpi_marts.mart_subscription_metrics(spark, data_dir, store.root, TEST_CALENDAR)
    assert get_failing_controls(store, "mart_subscription_metrics") == ["mrr_ties"]


def test_dashboard_reads_published_marts_instead_of_inputs(
    spark, small_dir, empty_dir, store
):
    kpi_marts.publish_marts(store, Staging(spark, small_dir), TEST_CALENDAR)
    assert collect_as_strings(
        headline_counters(spark, empty_dir, warehouse=store.root)
    ) == ["2024-04-01 645.00 320.00 50.39 143.76 2 0.00"]
    published_df = kpi_trends(spark, empty_dir, warehouse=store.root)
    assert collect_row_counts(published_df) == collect_row_counts(
        kpi_trends(spark, small_dir, calendar=TEST_CALENDAR)
    )
