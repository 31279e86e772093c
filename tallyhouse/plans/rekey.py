"""Backfill customer keys on orders that were synced before their customer record."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.dimensions import customer_key, get_earliest_versions
from tallyhouse.models.facts import with_amounts, with_customer_key
from tallyhouse.models.staging import Staging, extracts_to_history_records
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import cached
from tallyhouse.sources.store import Replace, TableStore, Upsert

KEYED_ORDERS = "keyed_orders"
ORPHAN_REPORT = "orphan_orders"


def rekey_orphans(store: TableStore, customer_records: DataFrame) -> None:
    """Backfill the customer key of stored orphan orders whose customer is in ``customer_records``.

    Only those lines are rewritten, and only their keys change. The orphan report marks them as
    resolved. Unmatched orphans stay in the fact table and are reported as open.
    """
    fact = store.read(KEYED_ORDERS)
    orphans = fact.filter("customer_sk IS NULL AND customer_id IS NOT NULL")
    earliest_versions = get_earliest_versions(customer_records).withColumnsRenamed(
        {"geo_id": "customer_geo_id", "valid_from": "customer_valid_from"}
    )
    unkeyed = orphans.drop("customer_sk", "customer_valid_from")
    with cached(lookup_join(unkeyed, earliest_versions, "customer_id")) as joined:
        resolved = (
            joined.filter("customer_valid_from IS NOT NULL")
            .select("*", customer_key("customer_valid_from"))
            .select(*fact.columns)
        )
        report = joined.selectExpr(
            "order_id",
            "customer_id",
            "order_date",
            "if(customer_valid_from IS NULL, 'open', 'resolved') AS status",
            "customer_valid_from AS resolved_at",
            "customer_geo_id",
            "acquisition_channel_id",
            "datediff(CAST(customer_valid_from AS date), order_date) AS days_waiting",
        )
        store.commit(
            Upsert(KEYED_ORDERS, resolved, ["customer_id"], hot_keys=True),
            Upsert(ORPHAN_REPORT, report, ["customer_id"], hot_keys=True),
        )


def late_customer_rekey(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Key orders from the customer file, backfill from later loads and return the orphan report."""
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    if not store.has(KEYED_ORDERS):
        keyed_orders = with_amounts(
            with_customer_key(staging.orders(), staging.customer_file_records())
        )
        # Clustering by customer_valid_from co-locates orphans, so a backfill skips most other rows.
        store.commit(
            Replace(
                KEYED_ORDERS,
                keyed_orders,
                cluster_by=["customer_valid_from", "order_date"],
            )
        )
    rekey_orphans(
        store, extracts_to_history_records(staging.inputs.read("customer_extracts"))
    )
    return store.read(ORPHAN_REPORT)
