"""Membership reports: segment metrics, recognized revenue and attach rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import is_signup
from tallyhouse.functions.money import to_money, sum_money, safe_pct, safe_ratio
from tallyhouse.models.dimensions import CUSTOMER_HISTORY, get_earliest_versions
from tallyhouse.models.marts import (
    build_subscription_mart,
    subscription_movement_aggregates,
)
from tallyhouse.models.staging import Staging
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.periods import (
    fill_missing_periods,
    period_window,
    running_balance,
)
from tallyhouse.policy import ATTACH_WINDOW_DAYS, REPORTING_CALENDAR


def compute_metrics_by_segment(
    events: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the subscription mart by each customer's earliest geo and acquisition channel.

    A customer's segment is fixed, so a cancellation always offsets its signup in the same segment.
    """
    segment_cols = list(CUSTOMER_HISTORY.tracked)
    movements = (
        lookup_join(events, get_earliest_versions(customers), "customer_id")
        .groupBy(*segment_cols, month_start("event_date").alias("month_start"))
        .agg(*subscription_movement_aggregates())
    )
    return build_subscription_mart(movements, calendar, by=segment_cols)


def compute_recognized_revenue(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute monthly revenue as mean daily MRR, counting signup days but not cancellation days."""
    mrr_changes = events.groupBy("event_date").agg(
        sum_money("mrr_delta").alias("mrr_change")
    )
    return (
        fill_missing_periods(mrr_changes, calendar.days(), "event_date")
        .withColumn(
            "balance", running_balance("mrr_change", period_window("event_date"))
        )
        .groupBy(month_start("event_date").alias("month_start"))
        .agg(
            safe_ratio(F.sum("balance"), F.count("*")).alias("recognized_revenue"),
            to_money(F.max_by("balance", "event_date")).alias("closing_mrr"),
        )
        .withColumn("gap", to_money(F.expr("closing_mrr - recognized_revenue")))
    )


def compute_attach_rates(
    customers: DataFrame,
    events: DataFrame,
    as_of_date: date,
    window_days: int = ATTACH_WINDOW_DAYS,
) -> DataFrame:
    """Compute the signup rate within ``window_days`` of first purchase, by cohort and channel."""
    # Deduplicate to one row per customer and day so large accounts don't skew the join.
    signups = events.filter(is_signup()).select("customer_id", "event_date").distinct()
    lag_days = F.datediff("event_date", "signup_date")
    signup_lags = (
        customers.join(signups, "customer_id", "left")
        .groupBy("customer_id", "signup_date", "acquisition_channel_id")
        .agg(
            F.min(F.when(lag_days.between(0, window_days), lag_days)).alias("lag_days")
        )
    )
    window_end = F.date_add(F.last_day("cohort_month"), window_days)
    return (
        signup_lags.groupBy(
            month_start("signup_date").alias("cohort_month"), "acquisition_channel_id"
        )
        .agg(
            F.count("*").alias("customers"),
            F.count("lag_days").alias("attached"),
            safe_pct(F.count("lag_days"), F.count("*")).alias("attach_rate_pct"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
        .withColumn("is_immature", window_end > F.lit(as_of_date))
    )


def segment_subscription_metrics(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report governed subscriber, MRR and churn metrics by customer geo and acquisition channel."""
    staging = Staging(spark, data_dir)
    return compute_metrics_by_segment(
        staging.events(calendar), staging.customer_records(), calendar
    )


def ratable_subscription_revenue(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compare membership revenue recognized daily with the closing MRR reported by operations."""
    return compute_recognized_revenue(
        Staging(spark, data_dir).events(calendar), calendar
    )


def attach_rate_by_cohort(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the membership attach rate of new buyers by first-purchase month and channel."""
    staging = Staging(spark, data_dir)
    events = staging.as_received("raw_subscription_events")
    return compute_attach_rates(staging.customers(calendar), events, calendar.last_day)
