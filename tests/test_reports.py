"""Reports reconcile with the governed marts and with each other, and alerts fire when they should."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tallyhouse.controls.tie_outs import mrr_tie_out, revenue_tie_out
from tallyhouse.controls.volumes import order_volume_monitor
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.marts import Marts
from tallyhouse.models.staging import Staging
from tallyhouse.policy import PLAN_PRICE, REPORTING_CALENDAR
from tallyhouse.reports import margins, membership, value
from tests.datasets import make_order, write_tables
from tests.support import collect_as_strings, collect_row_counts, get_query_plan


@pytest.fixture(scope="module")
def governed(spark, messy_dir) -> Marts:
    return Marts(Staging(spark, messy_dir), REPORTING_CALENDAR)


@pytest.fixture(scope="module")
def received(spark, messy_dir) -> Marts:
    return Marts(Staging(spark, messy_dir, with_deliveries=True), REPORTING_CALENDAR)


def test_geo_margin_revenue_matches_mart_at_every_level(spark, messy_dir, governed):
    level_totals_df = (
        margins.margin_by_geo(spark, messy_dir)
        .groupBy("month_start", "level")
        .sum("revenue")
    )
    mart_rows = collect_row_counts(
        governed.revenue().select("month_start", "revenue").fillna(0)
    )
    assert collect_row_counts(level_totals_df.drop("level")) == Counter(
        dict.fromkeys(mart_rows, len(margins.GEO_LEVELS))
    )


def test_segment_totals_match_subscription_mart(spark, messy_dir, governed):
    measures = ["new_subscribers", "active_subscribers_eom", "mrr"]
    segments_df = membership.segment_subscription_metrics(spark, messy_dir)
    mart_df = governed.subscriptions().select("month_start", *measures)
    assert collect_row_counts(
        segments_df.groupBy("month_start").sum(*measures)
    ) == collect_row_counts(mart_df)


def test_revenue_tie_out_reconciles_with_mart(spark, messy_dir, received):
    quarters = revenue_tie_out(spark, messy_dir).collect()
    for q in quarters:
        excluded_revenue = q.replayed_revenue + q.off_calendar_revenue
        assert q.received_revenue - excluded_revenue == q.reported_revenue
    mart_revenue = dict(
        received.revenue().groupBy("fiscal_period").sum("revenue").collect()
    )
    assert {
        q.fiscal_period: q.reported_revenue for q in quarters if q.reported_rows
    } == mart_revenue


def test_mrr_tie_out_has_no_unexplained_variance(spark, messy_dir, received):
    mart_by_month = {
        month.month_start: month for month in received.subscriptions().collect()
    }
    explained_mrr = 0
    for month in sorted(mrr_tie_out(spark, messy_dir).collect()):
        mart_row = mart_by_month[month.month_start]
        explained_mrr += month.mispriced_mrr + month.unclassified_mrr
        assert month.closing_mrr == mart_row.mrr
        assert (
            mart_row.mrr - PLAN_PRICE * mart_row.active_subscribers_eom == explained_mrr
        )
    assert explained_mrr != 0


def test_volume_monitor_flags_drop_and_spike_but_ignores_low_volume_channel(
    spark, tmp_path
):
    calendar = Calendar(date(2024, 1, 1), date(2024, 2, 9))
    days = [str(calendar.first_day + timedelta(n)) for n in range(40)]
    daily_volume = {
        **dict.fromkeys(days, 30),
        "2024-01-05": 0,
        "2024-02-02": 0,
        "2024-02-05": 60,
    }
    order_lines = [
        make_order(n, 1, day) for day in days for n in range(daily_volume[day])
    ]
    order_lines += [(n, 1, 1, "2024-02-07", 1, None, 1, 100, 40, 0) for n in range(3)]
    report_df = order_volume_monitor(
        spark, write_tables(tmp_path, raw_orders=order_lines), calendar
    )
    assert sorted(collect_as_strings(report_df.filter("alert IS NOT NULL"))) == [
        "1 2024-02-02 0 30.0 drop",
        "1 2024-02-05 60 30.0 spike",
    ]


def test_unmodified_orders_raise_few_alerts(spark, sample_root):
    daily_volume_df = order_volume_monitor(spark, str(sample_root / "sf0.1")).filter(
        "usual_lines >= 20"
    )
    alert_counts = collect_row_counts(daily_volume_df.select("alert"))
    assert alert_counts[(None,)] > 0.97 * alert_counts.total()


def test_concentration_is_share_of_governed_revenue(
    spark, messy_dir, governed, tmp_path
):
    quarters_df = value.revenue_concentration(spark, messy_dir).select(
        "fiscal_period", "revenue"
    )
    assert collect_row_counts(quarters_df) == collect_row_counts(
        governed.revenue().groupBy("fiscal_period").sum("revenue")
    )
    order_lines = [make_order(1, 7, "2024-01-01"), make_order(2, None, "2024-01-01", 3)]
    report_df = value.revenue_concentration(
        spark, write_tables(tmp_path, raw_orders=order_lines)
    )
    assert collect_as_strings(report_df) == ["FY2024-Q1 1 400.00 7 25.00 25.00"]


def test_cohort_lifetime_value_matches_manual_calculation(spark, small_dir):
    calendar = Calendar(date(2024, 1, 1), date(2024, 4, 30))
    assert sorted(
        collect_as_strings(value.cohort_lifetime_value(spark, small_dir, calendar))
    ) == [
        "2024-01-01 0 3 135.99 45.33",
        "2024-01-01 1 3 -124.01 3.99",
        "2024-01-01 2 3 5.99 5.99",
        "2024-01-01 3 3 146.98 54.98",
    ]


def test_top_customers_are_selected_before_shuffle(spark, sample_dir):
    assert "Partial" in get_query_plan(value.revenue_concentration(spark, sample_dir))
