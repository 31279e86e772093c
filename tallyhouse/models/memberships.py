"""Per-customer membership state and spans derived from signup and cancel events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.metrics import CANCEL, SIGNUP, is_cancel
from tallyhouse.operators.timeline import Timeline

# Events are ordered by date, then id; if both tie, signups sort before cancels.
EVENT_TIMELINE = Timeline("customer_id", "event_date", "event_id", ties=("is_cancel",))


def filter_membership_events(events: DataFrame) -> DataFrame:
    """Select customer, date, id and ``is_cancel`` for signups and cancels with a customer id."""
    is_membership_event = F.isnotnull("customer_id") & F.col("event_type").isin(
        SIGNUP, CANCEL
    )
    return events.filter(is_membership_event).select(
        "customer_id", "event_date", "event_id", is_cancel().alias("is_cancel")
    )


def latest_event(among: Column | None = None) -> Column:
    """Aggregate membership events to a struct of the latest event's date, id and ``is_cancel``."""
    event = F.struct("event_date", "event_id", "is_cancel")
    return F.max(event if among is None else F.when(among, event))


def first_signup_date() -> Column:
    """Aggregate membership events to the earliest signup date."""
    return F.expr("min(event_date) FILTER (WHERE NOT is_cancel)")


def with_state_change(events: DataFrame) -> DataFrame:
    """Add the ``previous`` event and a ``changes_state`` flag to each membership event.

    Customers start inactive, so a leading cancel is not a state change. Neither is an event of the
    same type as the previous one.
    """
    sequenced = EVENT_TIMELINE.with_previous(EVENT_TIMELINE.cut(events))
    return sequenced.withColumn(
        "changes_state", F.expr("is_cancel != coalesce(previous.is_cancel, true)")
    )


def build_membership_spans(events: DataFrame, observation_end: date) -> DataFrame:
    """Return one row per continuous membership period. ``end_date`` is null while it is active."""
    # State changes alternate and start with a signup, so changes 2n - 1 and 2n make up span n.
    changes = EVENT_TIMELINE.with_position(
        with_state_change(events).filter("changes_state")
    )
    spans = changes.groupBy(
        "customer_id", F.expr("CAST((position + 1) div 2 AS int)").alias("span_no")
    ).agg(
        first_signup_date().alias("start_date"),
        F.expr("max(event_date) FILTER (WHERE is_cancel)").alias("end_date"),
    )
    effective_end_date = F.coalesce("end_date", F.lit(observation_end))
    return spans.withColumn("tenure_days", F.datediff(effective_end_date, "start_date"))


def get_first_memberships(events: DataFrame) -> DataFrame:
    """Return each customer's earliest signup date and the first cancel date on or after it.

    Customers without a signup are excluded. Only distinct cancel dates are collected, so the set
    size is bounded by the number of calendar days, even for high-volume accounts.
    """
    return (
        events.groupBy("customer_id")
        .agg(
            first_signup_date().alias("start_date"),
            F.expr("collect_set(event_date) FILTER (WHERE is_cancel)").alias(
                "cancel_days"
            ),
        )
        .filter("start_date IS NOT NULL")
        .selectExpr(
            "customer_id",
            "start_date",
            "array_min(filter(cancel_days, day -> day >= start_date)) AS end_date",
        )
    )
