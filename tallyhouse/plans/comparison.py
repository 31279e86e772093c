"""Reconcile two builds to the cent after a migration or an incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.money import to_money
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.marts import REVENUE_MART, SUBSCRIPTION_MART, WARRANTY_MART
from tallyhouse.models.staging import Staging
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.reconcile import reconcile_tables
from tallyhouse.plans.kpi_marts import publish_marts
from tallyhouse.plans.upsert import validate_delivery_lines
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.store import TableStore

# Base measures from which each mart's other columns are derived.
RECONCILED_MEASURES = {
    REVENUE_MART: ("revenue", "cogs", "units_sold"),
    SUBSCRIPTION_MART: ("active_subscribers_eom", "mrr"),
    WARRANTY_MART: ("warranty_claims", "return_claims"),
}


def reconcile_marts(store_a: TableStore, store_b: TableStore) -> DataFrame:
    """Compare the marts in two stores, returning one row per mart, month and measure."""

    def unpivot_measures(store: TableStore) -> DataFrame:
        return union_by_name(
            store.read(mart)
            .select("month_start", *(to_money(name).alias(name) for name in measures))
            .unpivot("month_start", list(measures), "measure", "value")
            .withColumn("mart", F.lit(mart))
            for mart, measures in RECONCILED_MEASURES.items()
        )

    join_keys = ["mart", "month_start", "measure"]
    return reconcile_tables(
        unpivot_measures(store_a), unpivot_measures(store_b), join_keys, ["value"]
    ).select(
        *join_keys,
        "value_a",
        "value_b",
        to_money(F.expr("value_b - value_a")).alias("diff"),
        "status"
    )


def reconcile_order_lines(lines_a_df: DataFrame, lines_b_df: DataFrame) -> DataFrame:
    """Return the order ids and months where the two inputs differ in units, revenue or COGS."""

    def add_comparison_columns(lines_df: DataFrame) -> DataFrame:
        return with_amounts(lines_df).withColumns(
            {"month_start": month_start("order_date"), "units": F.col("quantity")}
        )

    comparison_df = reconcile_tables(
        add_comparison_columns(lines_a_df),
        add_comparison_columns(lines_b_df),
        ["order_id", "month_start"],
        ["units", "revenue", "cogs"],
    )
    return comparison_df.filter("status != 'match'")


def migration_reconcile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    target_a: str | None = None,
    target_b: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Publish the marts to two targets, the second with deliveries, and write the comparison."""
    store_a = TableStore(spark, target_a)
    store_b = TableStore(spark, target_b)

    def publish(store: TableStore) -> None:
        publish_marts(
            store, Staging(spark, data_dir, with_deliveries=store is store_b), calendar
        )

    run_concurrently(spark, publish, [store_a, store_b])
    return TableStore(spark, target).replace(
        "mart_reconciliation", reconcile_marts(store_a, store_b)
    )


def reconcile_order_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the order lines before and after merging the deliveries."""
    staging = Staging(spark, data_dir)
    before_df = staging.orders()
    validated_df = validate_delivery_lines(staging.as_received("order_deliveries"))
    accepted_df = validated_df.filter("reject_reason IS NULL").drop("reject_reason")
    after_df = apply_changes(before_df, accepted_df, ["order_id"], "delivered_at")
    with staging.inputs.bounded_tasks():
        return materialize(reconcile_order_lines(before_df, after_df))
