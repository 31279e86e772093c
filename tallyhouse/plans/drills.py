"""Simulate two failure scenarios on real inputs: a blocked rebuild and an interrupted build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_money
from tallyhouse.models.marts import REVENUE_MART, SUBSCRIPTION_MART, WARRANTY_MART
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across, create_single_partition_df
from tallyhouse.plans.build import BUILD_OUTCOME, SKIPPED, WarehouseBuild
from tallyhouse.plans.warehouse import Warehouse

# The measure summed for each table to detect missing or duplicated rows.
CONTROL_TOTALS = {
    "fct_orders": "revenue",
    "fct_subscription_events": "mrr_delta",
    "fct_returns_warranty": "cost_to_company",
    REVENUE_MART: "revenue",
    SUBSCRIPTION_MART: "mrr",
    WARRANTY_MART: "warranty_claims",
}


def warehouse_rebuild_blocked(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, rebuild with all deliveries appended, and report statuses and before/after counts."""
    warehouse = Warehouse(spark, target)
    store = warehouse.store
    WarehouseBuild(Staging(spark, data_dir), warehouse).run()
    before_df = store.read(BUILD_OUTCOME).selectExpr(
        "relation", "row_count AS rows_before"
    )
    WarehouseBuild(Staging(spark, data_dir, with_deliveries=True), warehouse).run()
    outcome_df = store.read(BUILD_OUTCOME)

    # The rebuild records no row count for skipped relations, so count their existing tables.
    skipped_relations = (
        outcome_df.filter(F.col("status") == SKIPPED).select("relation").collect()
    )
    skipped_count_dfs = [
        store.read(name).selectExpr(f"'{name}' AS relation", "count(*) AS rows_after")
        for (name,) in skipped_relations
        if store.has(name)
    ]
    after_df = outcome_df.selectExpr(
        "relation",
        "status",
        "array_size(failed_controls) AS failed_controls",
        "row_count AS rows_after",
    )
    return drill_across([before_df, after_df, *skipped_count_dfs], ["relation"]).select(
        "relation", "status", "failed_controls", "rows_before", "rows_after"
    )


def warehouse_build_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stop a build after the facts, resume it, and report which run wrote each fact and mart."""
    interrupted_warehouse = Warehouse(spark, target)
    WarehouseBuild(Staging(spark, data_dir), interrupted_warehouse).run(
        stop_after="fact"
    )

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.store.root)
    WarehouseBuild(Staging(spark, data_dir), resumed_warehouse).run()

    store = resumed_warehouse.store
    runs_df = store.read(BUILD_OUTCOME).select("relation", "written_in_run")
    empty_totals_df = create_single_partition_df(
        spark, [], "relation string, row_count bigint, total decimal(18,2)"
    )
    totals_dfs = [
        store.read(name).agg(
            F.lit(name).alias("relation"),
            F.count("*").alias("row_count"),
            sum_money(measure).alias("total"),
        )
        for name, measure in CONTROL_TOTALS.items()
        if store.has(name)
    ]
    return drill_across([empty_totals_df, *totals_dfs, runs_df], ["relation"]).filter(
        "row_count IS NOT NULL"
    )
