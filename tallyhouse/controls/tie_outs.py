"""Tie-outs that break down the differences reported by the reconciliation controls."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.controls.defects import count_duplicates
from tallyhouse.functions.columns import total
from tallyhouse.functions.dates import Calendar, fiscal_quarter_label, month_start
from tallyhouse.functions.metrics import is_cancel, is_signup, line_revenue
from tallyhouse.functions.money import to_money, multiply_money, sum_money
from tallyhouse.models.marts import subscription_movement_aggregates
from tallyhouse.models.staging import Staging
from tallyhouse.operators.periods import (
    fill_missing_periods,
    period_window,
    opening_balance,
    running_balance,
)
from tallyhouse.policy import PLAN_PRICE, REPORTING_CALENDAR


def reconcile_revenue(raw_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Reconcile raw orders to reported row counts and revenue for each fiscal quarter.

    For both measures: received - replayed - off calendar = reported.
    """
    in_calendar = calendar.covers("order_date")
    row_counts_by_category = {
        "received": F.col("replays") + 1,
        "replayed": F.col("replays"),
        "off_calendar": (~in_calendar).cast("int"),
        "reported": in_calendar.cast("int"),
    }
    aggregates = []
    for category, row_count in row_counts_by_category.items():
        aggregates.append(total(row_count).alias(f"{category}_rows"))
        aggregates.append(
            sum_money(multiply_money(row_count, "revenue")).alias(f"{category}_revenue")
        )
    return (
        count_duplicates(raw_orders)
        .withColumn("revenue", line_revenue())
        .groupBy(F.trunc("order_date", "quarter").alias("fiscal_period"))
        .agg(*aggregates)
        .withColumn("fiscal_period", fiscal_quarter_label("fiscal_period"))
    )


def build_mrr_bridge(
    events: DataFrame, calendar: Calendar, plan_price: Decimal = PLAN_PRICE
) -> DataFrame:
    """Build the monthly MRR bridge: opening + new + churned + mispriced + unclassified = closing.

    New and churned MRR value signups and cancellations at the plan price. Mispriced MRR is the
    booked amount of those events minus that value, and unclassified MRR comes from all other event
    types. Only these last two can make MRR differ from subscriber count times plan price.
    """
    classified_mrr = sum_money(F.when(is_signup() | is_cancel(), F.col("mrr_delta")))
    movements = events.groupBy(month_start("event_date").alias("month_start")).agg(
        *subscription_movement_aggregates(), classified_mrr.alias("of_members")
    )
    new_mrr = multiply_money("new_subscribers", F.lit(plan_price))
    churned_mrr = multiply_money("churned_subscribers", F.lit(-plan_price))
    return fill_missing_periods(movements, calendar.months()).select(
        "month_start",
        to_money(opening_balance("mrr_change", period_window())).alias("opening_mrr"),
        new_mrr.alias("new_mrr"),
        churned_mrr.alias("churned_mrr"),
        to_money(F.col("of_members") - new_mrr - churned_mrr).alias("mispriced_mrr"),
        to_money(F.expr("mrr_change - of_members")).alias("unclassified_mrr"),
        to_money(running_balance("mrr_change", period_window())).alias("closing_mrr"),
    )


def revenue_tie_out(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Reconcile all order rows received so far from the source to reported revenue."""
    staging = Staging(spark, data_dir, with_deliveries=True)
    return reconcile_revenue(staging.as_received("raw_orders"), calendar)


def mrr_tie_out(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Roll MRR forward over all events received so far, breaking out the reconciling items."""
    return build_mrr_bridge(
        Staging(spark, data_dir, with_deliveries=True).events(calendar), calendar
    )
