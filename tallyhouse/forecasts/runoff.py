"""Runoff projection for current members, assuming no new signups or reactivations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar
from tallyhouse.operators.periods import fill_missing_periods, period_window
from tallyhouse.policy import PLAN_PRICE, REPORTING_CALENDAR
from tallyhouse.reports.retention import (
    compute_hazard_curve,
    read_membership_events,
    build_tenure_table,
)

# Default hazard rate for tenure steps with no observations yet.
LONG_TENURE_HAZARD = 0.02


def forecast_surviving_members(tenures: DataFrame, steps_ahead: int) -> DataFrame:
    """Forecast how many active members in ``tenures`` remain after 0 to ``steps_ahead`` steps."""
    forecast_steps = F.sequence(F.lit(0), F.lit(steps_ahead))
    active_members = (
        tenures.groupBy("observed_steps")
        .agg(F.expr("sum(if(cancel_step IS NULL, subscribers, 0)) AS members"))
        .withColumn("round_no", F.explode(forecast_steps))
        .withColumn("step", F.expr("observed_steps + round_no"))
    )
    survival_rate = F.expr(
        f"if(round_no = 0, 1, 1 - coalesce(hazard, {LONG_TENURE_HAZARD}))"
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    tenure_window = period_window("round_no", by=["observed_steps"]).rowsBetween(
        *running_frame
    )
    survivors = (
        active_members.join(compute_hazard_curve(tenures), "step", "left")
        .withColumn(
            "survivors", F.col("members") * F.product(survival_rate).over(tenure_window)
        )
        .groupBy("round_no")
        .agg(F.sum("survivors").alias("survivors"))
    )
    # Keep the curve non-increasing: floating-point error could raise it where the hazard is 0.
    running_min = F.min("survivors").over(
        period_window("round_no").rowsBetween(*running_frame)
    )
    return fill_missing_periods(survivors, forecast_steps, "round_no").select(
        "round_no", running_min.alias("expected_subscribers")
    )


def mrr_runoff_projection(
    spark: SparkSession,
    data_dir: str,
    steps_ahead: int = 12,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Project members and recurring revenue over 30-day steps with the observed churn hazard."""
    tenures = build_tenure_table(
        read_membership_events(spark, data_dir, calendar), calendar.last_day
    )
    mrr = F.col("expected_subscribers") * float(PLAN_PRICE)
    return forecast_surviving_members(tenures, steps_ahead).withColumns(
        {"mrr": mrr, "arr": mrr * 12}
    )
