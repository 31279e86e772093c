"""Streaming jobs that maintain the governed subscription mart and each customer's status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.models.marts import (
    SUBSCRIPTION_MART,
    build_subscription_mart,
    subscription_movement_aggregates,
)
from tallyhouse.models.memberships import (
    first_signup_date,
    latest_event,
    filter_membership_events,
)
from tallyhouse.models.staging import parse_date_column
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Replace, TableStore, Upsert, Write
from tallyhouse.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream
from tallyhouse.streaming.replays import deduplicate_stream
from tallyhouse.streaming.sink import write_stream_to_store

SUBSCRIBER_STATUS = "subscriber_status"


def track_subscription_mart(
    events: DataFrame, calendar: Calendar, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the subscription mart. A late event restates its month and all later months."""
    movements = (
        deduplicate_stream(parse_date_column(events, calendar))
        .groupBy(month_start("event_date").alias("month_start"))
        .agg(*subscription_movement_aggregates())
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        return [Replace(SUBSCRIPTION_MART, build_subscription_mart(batch_df, calendar))]

    return write_stream_to_store(
        store, SUBSCRIPTION_MART, movements, build_writes, "complete", every
    )


def track_subscriber_status(
    events: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's current membership status.

    The state is a minimum and a maximum per customer, so arrival order and duplicates don't matter.
    """
    statuses = (
        filter_membership_events(parse_date_column(events))
        .groupBy("customer_id")
        .agg(
            first_signup_date().alias("first_signup_date"),
            latest_event().alias("latest"),
        )
        .selectExpr(
            "customer_id",
            "NOT latest.is_cancel AS is_active",
            "first_signup_date",
            "latest.event_date AS last_event_date",
            "latest.event_id AS last_event_id",
        )
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        return [Upsert(SUBSCRIBER_STATUS, batch_df, ["customer_id"])]

    return write_stream_to_store(
        store, SUBSCRIBER_STATUS, statuses, build_writes, "update", every
    )


def stream_subscription_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Stream the initial events and later event deliveries into the subscription mart."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, target)
    initial_load = read_backfill_stream(
        inputs, "raw_subscription_events", store, batches
    )
    deliveries = read_backfill_stream(inputs, "event_deliveries", store, batches)
    events = initial_load.unionByName(deliveries.drop("delivered_at"))
    track_subscription_mart(events, calendar, store).awaitTermination()
    return store.read(SUBSCRIPTION_MART)


def stream_subscriber_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream events, which may arrive out of order, into a table with one status per customer."""
    store = TableStore(spark, target)
    events = read_backfill_stream(
        Inputs(spark, data_dir), "raw_subscription_events", store, batches
    )
    track_subscriber_status(events, store).awaitTermination()
    return store.read(SUBSCRIBER_STATUS)
