"""Near-term churn risk scoring for active members."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.forecasts.risk import score_risk
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.memberships import latest_event
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR, TENURE_STEP_DAYS
from tallyhouse.reports.retention import read_membership_events
from tallyhouse.sources.store import TableStore

FEATURES = ("tenure_step", "geo_id", "acquisition_channel_id")

# The hazard rate levels off by this tenure step, so later steps share one coefficient.
LAST_TENURE_STEP = 9


def build_member_snapshots(
    events: DataFrame,
    customers: DataFrame,
    snapshot_dates: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """Build one feature row per snapshot date and member active on that date.

    Only the ``churned`` label, a cancellation within the next ``horizon_days``, uses data from
    after the snapshot date.
    """
    days_after_snapshot = F.datediff("event_date", "as_of")
    tenure = F.datediff("as_of", "latest.event_date")
    return (
        events.withColumn("as_of", F.explode(F.lit(list(snapshot_dates))))
        .filter(days_after_snapshot <= horizon_days)
        .groupBy("customer_id", "as_of")
        .agg(
            latest_event(among=days_after_snapshot <= 0).alias("latest"),
            F.bool_or(F.col("is_cancel") & (days_after_snapshot > 0)).alias("churned"),
        )
        .filter("NOT latest.is_cancel")
        .join(customers, "customer_id", "left")
        .withColumns(
            {
                "tenure_days": tenure,
                "tenure_step": F.least(
                    F.floor(tenure / TENURE_STEP_DAYS), F.lit(LAST_TENURE_STEP)
                ),
            }
        )
    )


def score_members(
    events: DataFrame,
    customers: DataFrame,
    cut_off: date,
    horizon_days: int,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Score members active at ``cut_off`` with a model trained on earlier, labelled snapshots.

    Training covers all consecutive horizons between the calendar's first day and the cut-off.
    """
    num_horizons = max((cut_off - calendar.first_day).days // horizon_days, 1)
    training_dates = [
        cut_off - timedelta(horizon_days * n) for n in range(1, num_horizons + 1)
    ]
    training_df = build_member_snapshots(
        events, customers, training_dates, horizon_days
    )
    scoring_df = build_member_snapshots(events, customers, [cut_off], horizon_days)
    predictions = score_risk(training_df, scoring_df, FEATURES, "churned")
    return predictions.select("customer_id", "tenure_days", "churned", "risk")


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut_off: date = date(2025, 9, 30),
    horizon_days: int = 90,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write each member's churn risk as of the cut-off, along with the actual outcome."""
    events = read_membership_events(spark, data_dir, calendar)
    customers = Staging(spark, data_dir).customers()
    scores = score_members(events, customers, cut_off, horizon_days, calendar)
    return TableStore(spark, target).replace("churn_risk", scores)
