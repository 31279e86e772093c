"""Streaming data quality checks on each order delivery, before it can affect governed metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.controls.rules import ERROR, PASS, WARN
from tallyhouse.functions.dates import Calendar, wall_clock
from tallyhouse.functions.metrics import INVALID_VALUE_CONDITION
from tallyhouse.models.staging import parse_date_column
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Append, TableStore, Upsert, Write
from tallyhouse.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream
from tallyhouse.streaming.replays import deduplicate_stream
from tallyhouse.streaming.sink import write_stream_to_store

VERDICTS = "delivery_verdicts"
CONFLICTS = "conflicting_order_ids"

_BLOCKING_CHECKS = (
    "null_ids",
    "conflicting_ids",
    "unknown_products",
    "outside_calendar",
)
_WARNING_CHECKS = ("null_geos", "bad_values")


def aggregate_delivery_counts(
    deliveries: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count rows, distinct lines and check failures per delivery, and its lines per ``counted_id``.

    A stream allows only one aggregation, so each line is counted twice: under its order id, and
    under a null id for the delivery total.
    """
    failure_conditions = {
        "null_ids": F.isnull("order_id"),
        "unknown_products": F.expr("product_id IS NOT NULL AND product_known IS NULL"),
        "outside_calendar": ~calendar.covers("order_date"),
        "null_geos": F.isnull("geo_id"),
        "bad_values": F.expr(INVALID_VALUE_CONDITION),
    }
    known_products = products.select(
        "product_id", F.lit(True).alias("product_known")
    ).distinct()
    order_lines = (
        deduplicate_stream(deliveries)
        .join(known_products, "product_id", "left")
        .withColumns({"order_lines": F.lit(True), **failure_conditions})
        .withColumn(
            "counted_id", F.explode(F.expr("array_distinct(array(NULL, order_id))"))
        )
    )
    return (
        union_by_name(
            [
                order_lines,
                deliveries.select("delivered_at", F.lit(True).alias("raw_rows")),
            ]
        )
        .groupBy("delivered_at", "counted_id")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in ("raw_rows", "order_lines", *failure_conditions)
            )
        )
    )


def validate_deliveries(totals: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return one verdict per delivery, from its ``totals`` and the order ids in ``conflicts``."""
    conflict_counts = conflicts.groupBy("delivered_at").agg(
        F.count_distinct("order_id").alias("conflicting_ids")
    )
    verdict_expr = (
        f"CASE WHEN {' + '.join(_BLOCKING_CHECKS)} > 0 THEN '{ERROR}' "
        f"WHEN {' + '.join(_WARNING_CHECKS)} > 0 THEN '{WARN}' ELSE '{PASS}' END AS verdict"
    )
    return (
        drill_across([totals, conflict_counts], ["delivered_at"])
        .fillna({"conflicting_ids": 0})
        .selectExpr(
            "delivered_at",
            "raw_rows",
            "order_lines",
            *_BLOCKING_CHECKS,
            *_WARNING_CHECKS,
            verdict_expr,
        )
    )


def track_verdicts(
    deliveries: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a validation verdict for each delivery in the ``deliveries`` stream.

    A delivery can span micro-batches, so its counts accumulate in the streaming state. The only
    stored rows a micro-batch reads are the conflicting order ids of its own deliveries.
    """

    def build_writes(batch_df: DataFrame) -> list[Write]:
        totals = batch_df.filter("counted_id IS NULL")
        batch_conflicts = batch_df.filter("counted_id IS NOT NULL AND order_lines > 1")
        conflicts = batch_conflicts = batch_conflicts.selectExpr(
            "delivered_at", "counted_id AS order_id"
        )
        if store.has(CONFLICTS):
            delivery_times = [
                wall_clock(ts) for (ts,) in totals.select("delivered_at").collect()
            ]
            conflicts = batch_conflicts.union(
                store.read(CONFLICTS).filter(F.col("delivered_at").isin(delivery_times))
            )
        verdicts = validate_deliveries(totals, conflicts)
        return [
            Append(CONFLICTS, batch_conflicts),
            Upsert(VERDICTS, verdicts, ["delivered_at"]),
        ]

    counts = aggregate_delivery_counts(
        parse_date_column(deliveries), products, calendar
    )
    return write_stream_to_store(
        store, VERDICTS, counts, build_writes, "update", every, spool_batches=True
    )


def stream_delivery_controls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Run data quality checks on the order delivery stream; return one verdict per delivery."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, target)
    deliveries = read_backfill_stream(inputs, "order_deliveries", store, batches)
    track_verdicts(
        deliveries, inputs.read("raw_products"), calendar, store
    ).awaitTermination()
    return store.read(VERDICTS)
