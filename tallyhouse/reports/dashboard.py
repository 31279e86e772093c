"""Executive dashboard datasets, derived from the governed marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import gross_margin_pct, sales_totals
from tallyhouse.functions.money import to_money, sum_money, safe_pct
from tallyhouse.models.marts import (
    MARTS,
    REVENUE_MART,
    SUBSCRIPTION_MART,
    Marts,
    claim_count_aggregates,
    subscription_movement_aggregates,
)
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across
from tallyhouse.operators.periods import (
    fill_missing_periods,
    growth_pct,
    period_window,
    running_balance,
)
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.store import TableStore


def compute_headline_metrics(revenue: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row with sales totals for all months and the latest month's membership metrics."""
    sales = revenue.agg(
        sum_money("revenue").alias("revenue"), sum_money("cogs").alias("cogs")
    )
    latest_membership = subscriptions.selectExpr(
        "max(month_start) AS as_of_month",
        "max_by(arr, month_start) AS arr",
        "max_by(active_subscribers_eom, month_start) AS active_members",
        "max_by(churn_rate_pct, month_start) AS churn_rate_pct",
    )
    return drill_across([sales, latest_membership]).select(
        "as_of_month",
        "revenue",
        "cogs",
        gross_margin_pct().alias("gross_margin_pct"),
        "arr",
        "active_members",
        "churn_rate_pct",
    )


def build_monthly_trends(marts: Sequence[DataFrame]) -> DataFrame:
    """Combine the marts by month. Metrics are null, not zero, for months missing from a mart."""
    return drill_across(marts, ["month_start"]).selectExpr(
        "month_start",
        "revenue",
        "gross_margin_pct",
        "revenue_mom_pct",
        "revenue_yoy_pct",
        "active_subscribers_eom",
        "new_subscribers - churned_subscribers AS net_new_subscribers",
        "mrr",
        "churn_rate_pct",
        "warranty_rate_pct",
    )


def compute_revenue_mix(revenue: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute yearly hardware revenue and subscription revenue (the sum of month-end MRR)."""
    return (
        drill_across([revenue, subscriptions], ["month_start"])
        .groupBy(F.year("month_start").alias("year"))
        .agg(
            sum_money("revenue").alias("hardware_revenue"),
            sum_money("mrr").alias("subscription_revenue"),
        )
        .select(
            "year",
            "hardware_revenue",
            growth_pct("hardware_revenue", 1, period_window("year")).alias(
                "hardware_growth_pct"
            ),
            "subscription_revenue",
            safe_pct(
                "subscription_revenue",
                F.expr("hardware_revenue + subscription_revenue"),
            ).alias("subscription_share_pct"),
        )
    )


def compute_period_to_date_metrics(
    lines: DataFrame, events: DataFrame, claims: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute month-to-date and year-to-date sales and closing balances for each calendar day."""
    daily_activity = drill_across(
        [
            lines.groupBy(F.col("order_date").alias("date_day")).agg(*sales_totals()),
            events.groupBy(F.col("event_date").alias("date_day")).agg(
                *subscription_movement_aggregates()
            ),
            claims.groupBy(F.col("claim_date").alias("date_day")).agg(
                *claim_count_aggregates()
            ),
        ],
        ["date_day"],
    )
    mtd_window = period_window("date_day", by=[month_start("date_day")])
    ytd_window = period_window("date_day", by=[F.year("date_day")])
    running_window = period_window("date_day")
    net_new = F.expr("new_subscribers - churned_subscribers")
    revenue_mtd = to_money(running_balance("revenue", mtd_window))
    cogs_mtd = to_money(running_balance("cogs", mtd_window))
    return fill_missing_periods(daily_activity, calendar.days(), "date_day").select(
        "date_day",
        revenue_mtd.alias("revenue_mtd"),
        cogs_mtd.alias("cogs_mtd"),
        running_balance("units_sold", mtd_window).alias("units_mtd"),
        gross_margin_pct(revenue_mtd, cogs_mtd).alias("gross_margin_mtd_pct"),
        running_balance("warranty_claims", mtd_window).alias("warranty_claims_mtd"),
        to_money(running_balance("revenue", ytd_window)).alias("revenue_ytd"),
        running_balance(net_new, running_window).alias("active_subscribers"),
        to_money(running_balance("mrr_change", running_window)).alias("mrr"),
    )


def headline_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Report total revenue, blended margin, and the latest ARR, member count and churn rate."""
    names = [REVENUE_MART, SUBSCRIPTION_MART]
    return compute_headline_metrics(
        *_load_or_build_marts(spark, data_dir, warehouse, calendar, names)
    )


def kpi_trends(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Return one row per month for the revenue, membership, churn and warranty charts."""
    if warehouse:
        return build_monthly_trends(
            _load_or_build_marts(spark, data_dir, warehouse, calendar, MARTS)
        )
    marts = Marts(Staging(spark, data_dir), calendar)
    return build_monthly_trends([marts.revenue_and_warranty(), marts.subscriptions()])


def annual_revenue_mix(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Report yearly hardware revenue, its growth, and the subscription share of total revenue."""
    names = [REVENUE_MART, SUBSCRIPTION_MART]
    return compute_revenue_mix(
        *_load_or_build_marts(spark, data_dir, warehouse, calendar, names)
    )


def daily_kpis_to_date(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Return end-of-day snapshots of the governed metrics for intra-month reporting."""
    staging = Staging(spark, data_dir)
    return compute_period_to_date_metrics(
        staging.orders(calendar),
        staging.events(calendar),
        staging.claims(calendar),
        calendar,
    )


def _load_or_build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    calendar: Calendar,
    names: Sequence[str],
) -> list[DataFrame]:
    """Read the published marts from ``warehouse`` if set, otherwise build them from the inputs."""
    if warehouse:
        return list(map(TableStore(spark, warehouse).read, names))
    return list(Marts(Staging(spark, data_dir), calendar).by_name(names).values())
