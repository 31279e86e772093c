"""Match a stream of claims to a stream of orders, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.staging import parse_date_column
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import optional_join
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import TableStore, Upsert, Write
from tallyhouse.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream
from tallyhouse.streaming.sink import write_stream_to_store

CLAIMS = "streamed_claims"
MATCHES = "claimed_order_matches"

_CLAIM_COLUMNS = ("claim_id", "order_id", "claim_date")


def match_claims(
    claims: DataFrame, orders: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert claims immediately, updating a match when its order or an earlier-dated row arrives.

    Spark's stream-stream outer join needs a watermark, emits unmatched claims only after it passes,
    and pairs a claim with every row of its order. So the streams are unioned and aggregated
    instead. The state per order is its earliest date and whether it is claimed. All claims on an
    order share one stored match, so a late order updates one row however many claims reference it.
    """
    claims = parse_date_column(claims.select(*_CLAIM_COLUMNS))
    claim_flags = claims.select("order_id", F.lit(True).alias("is_claimed"))
    orders = parse_date_column(orders.select("order_id", "order_date").dropna())
    # Each claim forms its own group. Rows with null claim_id and claim_date group by order_id.
    changes = (
        union_by_name([claims, claim_flags, orders])
        .groupBy(*_CLAIM_COLUMNS)
        .agg(
            F.min("order_date").alias("order_date"),
            F.bool_or("is_claimed").alias("is_claimed"),
        )
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        new_claims = batch_df.filter("claim_date IS NOT NULL").select(*_CLAIM_COLUMNS)
        matches = batch_df.filter("is_claimed AND order_id IS NOT NULL")
        return [
            Upsert(CLAIMS, new_claims, ["claim_id"]),
            Upsert(MATCHES, matches.select("order_id", "order_date"), ["order_id"]),
        ]

    return write_stream_to_store(
        store, MATCHES, changes, build_writes, "update", every, spool_batches=True
    )


def read_matched_claims(store: TableStore) -> DataFrame:
    """Return every stored claim with its current order match, if any."""
    return optional_join(
        store.read(CLAIMS), store.read(MATCHES), "order_id"
    ).selectExpr(
        *_CLAIM_COLUMNS,
        "order_date IS NOT NULL AS matched",
        "order_date",
        "datediff(claim_date, order_date) AS lag_days",
    )


def stream_claim_matching(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Match streamed claims to orders and order deliveries; return each with its order date."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, target)
    claims, *order_streams = (
        read_backfill_stream(inputs, table, store, batches)
        for table in ("raw_returns_warranty", "raw_orders", "order_deliveries")
    )
    match_claims(claims, union_by_name(order_streams), store).awaitTermination()
    return read_matched_claims(store)
