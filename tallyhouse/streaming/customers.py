"""SCD Type 2 customer history from a stream of customer records that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.dimensions import CUSTOMER_HISTORY
from tallyhouse.models.staging import Staging, extracts_to_history_records
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.store import Replace, TableStore, Upsert, Write
from tallyhouse.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream
from tallyhouse.streaming.sink import write_stream_to_store

HISTORY = "customer_history"
FIRST_LOAD = "first_customer_load"


def initialize_history(initial_load: DataFrame, store: TableStore) -> None:
    """Store the initial snapshot and its history, unless the history table already exists."""
    if not store.has(HISTORY):
        versions = CUSTOMER_HISTORY.versions(initial_load)
        store.commit(Replace(HISTORY, versions), Replace(FIRST_LOAD, initial_load))


def track_history(
    extracts: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Merge the ``extracts`` stream into the stored history.

    The state holds all of a customer's records, at most one per load, because a late-arriving one
    can turn a no-op record into a change. The first micro-batch seeds the state with the initial
    load. Each micro-batch rebuilds the history of its own customers without reading any others.
    """
    schema = store.read(FIRST_LOAD).schema
    folder = store.location(FIRST_LOAD)
    initial_load = store.spark.readStream.schema(schema).parquet(folder)
    record = F.struct(*CUSTOMER_HISTORY.tracked, "valid_from")
    customers = (
        union_by_name(
            [
                initial_load,
                extracts_to_history_records(extracts).withColumn(
                    "is_later", F.lit(True)
                ),
            ]
        )
        .groupBy("customer_id")
        .agg(
            F.collect_set(record).alias("records"),
            F.bool_or("is_later").alias("has_later"),
        )
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        records = batch_df.filter("has_later").select(
            "customer_id", F.inline("records")
        )
        return [Upsert(HISTORY, CUSTOMER_HISTORY.versions(records), ["customer_id"])]

    return write_stream_to_store(
        store, HISTORY, customers, build_writes, "update", every
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Initialize the history from the customer file, stream in later extracts, and return it."""
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    initialize_history(staging.customer_file_records(), store)
    extracts = read_backfill_stream(staging.inputs, "customer_extracts", store, batches)
    track_history(extracts, store).awaitTermination()
    return store.read(HISTORY)
