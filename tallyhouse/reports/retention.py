"""Retention reports: membership spans, churn hazard by tenure and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start, calendar_months_between
from tallyhouse.functions.money import safe_pct
from tallyhouse.models.memberships import (
    get_first_memberships,
    first_signup_date,
    latest_event,
    filter_membership_events,
    build_membership_spans,
)
from tallyhouse.models.staging import Staging, deduplicate_rows
from tallyhouse.operators.periods import (
    fill_missing_periods,
    period_window,
    opening_balance,
    running_balance,
)
from tallyhouse.policy import REPORTING_CALENDAR, TENURE_STEP_DAYS


def build_tenure_table(events: DataFrame, as_of_date: date) -> DataFrame:
    """Count first memberships by ``observed_steps`` and ``cancel_step`` (null if not cancelled).

    Step k covers tenure days 30k - 29 to 30k, and day 0 belongs to step 1. A step is observed if
    it is complete by ``as_of_date``. The output size is bounded by the calendar length.
    """
    step_days = TENURE_STEP_DAYS
    cancel_step = f"greatest((datediff(end_date, start_date) + {step_days - 1}) div {step_days}, 1)"
    return (
        get_first_memberships(events)
        .groupBy(
            F.expr(
                f"int(datediff(DATE '{as_of_date}', start_date) div {step_days}) AS observed_steps"
            ),
            F.expr(f"int(if(end_date IS NULL, NULL, {cancel_step})) AS cancel_step"),
        )
        .agg(F.count("*").alias("subscribers"))
    )


def compute_hazard_curve(tenures: DataFrame) -> DataFrame:
    """Compute a life table (hazard and survival per step) from ``build_tenure_table`` output.

    Subscribers are right-censored at their last observed step. Counting cancellations in an
    incomplete step without also counting its survivors would overstate the hazard.
    """
    last_step = "least(observed_steps, cancel_step)"
    running_window = period_window("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        tenures.filter(f"{last_step} >= 1")
        .selectExpr("*", f"explode(sequence(1, {last_step})) AS step")
        .groupBy("step")
        .agg(
            F.sum("subscribers").alias("at_risk"),
            F.expr("sum(if(step = cancel_step, subscribers, 0)) AS cancels"),
        )
        .withColumn("hazard", F.expr("cancels / at_risk"))
        .withColumn("survival", F.product(F.expr("1 - hazard")).over(running_window))
    )


def compute_month_end_states(events: DataFrame) -> DataFrame:
    """Return opening ``was_active`` and closing ``is_active`` per customer and month with events.

    ``cohort_month`` is the month of the customer's first signup. Events are pre-aggregated by
    month, so the calendar bounds the window partition size even for hot keys.
    """
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("month_start")
    return (
        events.groupBy("customer_id", month_start("event_date").alias("month_start"))
        .agg(
            (~latest_event()["is_cancel"]).alias("is_active"),
            first_signup_date().alias("signup_date"),
        )
        .select(
            "customer_id",
            "month_start",
            month_start(F.min("signup_date").over(customer_window)).alias(
                "cohort_month"
            ),
            F.lag("is_active", default=False).over(ordered_window).alias("was_active"),
            "is_active",
        )
    )


def compute_retention_by_cohort(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute month-end active customers and retention rate per signup cohort and month."""
    changes = (
        compute_month_end_states(events)
        .filter("month_start >= cohort_month")
        .groupBy("cohort_month", "month_start")
        .agg(
            F.expr("count_if(month_start = cohort_month) AS joined"),
            F.expr("sum(int(is_active) - int(was_active)) AS net_change"),
        )
    )
    cohort_window = period_window(by=["cohort_month"])
    return (
        fill_missing_periods(
            changes, calendar.months(since="cohort_month"), by=["cohort_month"]
        )
        .select(
            "cohort_month",
            "month_start",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
            running_balance("joined", cohort_window).alias("cohort_size"),
            running_balance("net_change", cohort_window).alias("active_customers"),
        )
        .withColumn("retention_pct", safe_pct("active_customers", "cohort_size"))
    )


def build_membership_roll_forward(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Roll customer counts forward by month: opening + first-time + returned - lost = closing."""
    is_first = "month_start = cohort_month"
    movements = (
        compute_month_end_states(events)
        .groupBy("month_start")
        .agg(
            F.expr(f"count_if({is_first}) AS first_time"),
            F.expr(
                f"count_if(is_active AND NOT was_active AND NOT {is_first}) AS returned"
            ),
            F.expr(f"count_if(NOT is_active AND (was_active OR {is_first})) AS lost"),
        )
    )
    net_change = F.expr("first_time + returned - lost")
    return fill_missing_periods(movements, calendar.months()).select(
        "month_start",
        opening_balance(net_change, period_window()).alias("opening_members"),
        "first_time",
        "returned",
        "lost",
        running_balance(net_change, period_window()).alias("closing_members"),
    )


def read_membership_events(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> DataFrame:
    """Read membership events within the calendar. Keeps duplicates, which don't affect min/max."""
    events = Staging(spark, data_dir).as_received("raw_subscription_events", calendar)
    return filter_membership_events(events)


def subscription_spans(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report each customer's membership spans, including reactivations."""
    events = deduplicate_rows(read_membership_events(spark, data_dir, calendar))
    return build_membership_spans(events, calendar.last_day)


def churn_hazard(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """The risk of cancelling in each 30-day step of tenure, and the retention curve."""
    events = read_membership_events(spark, data_dir, calendar)
    return compute_hazard_curve(build_tenure_table(events, calendar.last_day))


def cohort_retention(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report monthly retention for each signup cohort, including reactivated members."""
    return compute_retention_by_cohort(
        read_membership_events(spark, data_dir, calendar), calendar
    )


def member_roll_forward(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report monthly members as distinct customers, unaffected by orphan or duplicate events."""
    return build_membership_roll_forward(
        read_membership_events(spark, data_dir, calendar), calendar
    )
