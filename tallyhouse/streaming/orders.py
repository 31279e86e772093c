"""Streaming jobs that load orders into the fact table and aggregate monthly revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import gross_margin_pct, sales_totals
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.staging import parse_date_column
from tallyhouse.operators.joins import fits_broadcast, flag_known_keys
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Append, Replace, TableStore, Write
from tallyhouse.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream
from tallyhouse.streaming.replays import deduplicate_stream
from tallyhouse.streaming.sink import write_stream_to_store

INGESTED_ORDERS = "ingested_orders"
CHANNEL_REVENUE = "monthly_channel_revenue"


def ingest_orders(
    orders: DataFrame, customers: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the ``orders`` stream and append it to the store, flagging unknown customers."""

    def build_writes(batch_df: DataFrame) -> list[Write]:
        flagged_orders = flag_known_keys(
            with_amounts(batch_df), customers, "customer_id", "customer_known"
        )
        return [Append(INGESTED_ORDERS, flagged_orders)]

    # If customers is too large to broadcast, the join is salted and reads a batch more than once.
    should_spool = not fits_broadcast(customers)
    staged_orders = deduplicate_stream(parse_date_column(orders))
    return write_stream_to_store(
        store,
        INGESTED_ORDERS,
        staged_orders,
        build_writes,
        every=every,
        spool_batches=should_spool,
    )


def track_channel_revenue(
    orders: DataFrame, calendar: Calendar, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain sales and margin per month and channel. Late lines update their order month."""
    monthly_revenue = (
        deduplicate_stream(parse_date_column(orders, calendar))
        .groupBy(month_start("order_date").alias("month_start"), "channel_id")
        .agg(*sales_totals())
        .withColumn("gross_margin_pct", gross_margin_pct())
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        return [Replace(CHANNEL_REVENUE, batch_df)]

    return write_stream_to_store(
        store, CHANNEL_REVENUE, monthly_revenue, build_writes, "complete", every
    )


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream orders into a fact table, dropping duplicates no matter how late they arrive."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, target)
    orders = read_backfill_stream(inputs, "raw_orders", store, batches)
    ingest_orders(orders, inputs.read("raw_customers"), store).awaitTermination()
    return store.read(INGESTED_ORDERS)


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Aggregate streamed orders into a table of monthly revenue and gross margin per channel."""
    store = TableStore(spark, target)
    orders = read_backfill_stream(Inputs(spark, data_dir), "raw_orders", store, batches)
    track_channel_revenue(orders, calendar, store).awaitTermination()
    return store.read(CHANNEL_REVENUE)
