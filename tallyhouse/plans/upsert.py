"""Upsert late-arriving and corrected order lines into the stored order fact without a rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.staging import Staging, deduplicate_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.ledger import LoadLedger
from tallyhouse.session import cached
from tallyhouse.sources.store import Append, Replace, TableStore, Upsert

MERGED_ORDERS = "merged_orders"
QUARANTINE = "rejected_order_lines"


def validate_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Deduplicate each delivery's lines and set ``reject_reason`` on those that can't be merged.

    A line with a null order id has no merge key. Different lines with the same id in one delivery
    are ambiguous, so all of them are rejected.
    """
    lines = deduplicate_rows(deliveries)
    join_keys = ["delivered_at", "order_id"]
    duplicate_keys = lines.groupBy(*join_keys).count().filter("count > 1")
    reject_reason = F.expr(
        "CASE WHEN order_id IS NULL THEN 'null_order_id' "
        "WHEN count IS NOT NULL THEN 'conflicting_order_id' END AS reject_reason"
    )
    return lookup_join(lines, duplicate_keys, join_keys).select(
        *lines.columns, reject_reason
    )


def merge_deliveries(store: TableStore, deliveries: DataFrame) -> list[datetime]:
    """Upsert pending deliveries into the stored fact, oldest first; return their timestamps.

    A delivery's lines, quarantined rows and ledger entry are committed atomically. Only the
    delivered lines are written, regardless of the size of the fact table.
    """
    ledger = LoadLedger(store, MERGED_ORDERS, "delivered_at")
    pending = ledger.pending_times(deliveries)
    with cached(validate_delivery_lines(ledger.pending_rows(deliveries))) as validated:
        accepted = with_amounts(
            validated.filter("reject_reason IS NULL").drop("reject_reason")
        )
        rejected = validated.filter("reject_reason IS NOT NULL")
        for delivered_at in pending:
            store.commit(
                Upsert(
                    MERGED_ORDERS,
                    ledger.rows_of(accepted, delivered_at),
                    ["order_id"],
                    hot_keys=True,
                ),
                Append(QUARANTINE, ledger.rows_of(rejected, delivered_at)),
                state=ledger.after(delivered_at),
            )
    return pending


def fct_orders_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the initial order load if needed, upsert pending deliveries and return the result."""
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    with staging.inputs.bounded_tasks():
        if not store.has(MERGED_ORDERS):
            initial_load = with_amounts(staging.orders()).withColumn(
                "delivered_at", wall_clock(None)
            )
            store.commit(
                Replace(MERGED_ORDERS, initial_load, cluster_by=["order_date"])
            )
        merge_deliveries(store, staging.as_received("order_deliveries"))
    return store.read(MERGED_ORDERS)
