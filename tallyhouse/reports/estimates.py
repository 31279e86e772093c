"""Approximate metrics that use mergeable sketches to avoid the large shuffles of exact ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import line_revenue
from tallyhouse.functions.money import sum_money
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR

GRAINS = ("month", "quarter", "year")
SPEND_PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers: a standard error of about 0.8% in 8 KiB per sketch.
_HLL_LOG2_REGISTERS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Frequency sketches are pre-merged in this many groups so no single task receives them all.
_SKETCH_MERGE_GROUPS = 256


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per channel at month, quarter and year grain.

    Orders are scanned once into monthly HyperLogLog sketches, which are merged for coarser grains.
    """
    monthly_sketches = (
        orders.dropna(subset="customer_id")
        .groupBy(month_start("order_date").alias("month_start"), "channel_id")
        .agg(F.hll_sketch_agg("customer_id", _HLL_LOG2_REGISTERS).alias("sketch"))
    )
    period_starts = {grain: F.trunc("month_start", grain) for grain in GRAINS}
    return (
        monthly_sketches.withColumns(period_starts)
        .unpivot(["channel_id", "sketch"], list(GRAINS), "grain", "period_start")
        .groupBy("grain", "period_start", "channel_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_spend_quantiles(
    lines: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = SPEND_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of spend per known customer for each acquisition channel."""
    spend = lines.groupBy("customer_id").agg(sum_money(line_revenue()).alias("spend"))
    quantiles = F.percentile_approx(
        "spend", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    spend_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        spend.join(customers, "customer_id")
        .groupBy("acquisition_channel_id")
        .agg(F.count("*").alias("customers"), quantiles.alias("quantiles"))
        .select("*", F.explode(spend_by_percentile).alias("percentile", "spend"))
        .select("acquisition_channel_id", "percentile", "customers", "spend")
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find non-null keys with at least ``share`` of the rows and estimate their ``key_rows``.

    The count error is below ``0.2 * share`` of the total rows. A threshold of ``0.75 * share``
    therefore has no false negatives and returns no key with less than ``0.5 * share`` of the rows.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    sketches = (
        df.dropna(subset=key)
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({key}, {max_items_tracked}) sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input yields no rows; a global combine would fail on it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) sketch"),
        F.sum("n").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * share))
        .selectExpr(f"item AS {key}", "count AS key_rows", "total_rows")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report distinct buyers per channel by month, quarter and year, to within a few percent."""
    return estimate_distinct_buyers(
        Staging(spark, data_dir).as_received("raw_orders", calendar)
    )


def approx_customer_spend_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report customer spend percentiles per channel, which are robust to outlier accounts."""
    staging = Staging(spark, data_dir)
    return estimate_spend_quantiles(staging.orders(calendar), staging.customers())


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Report accounts whose large share of order rows skews the orders-per-customer metric."""
    orders = Staging(spark, data_dir).inputs.read("raw_orders")
    return find_heavy_hitters(orders, "customer_id", share).withColumnRenamed(
        "key_rows", "order_rows"
    )
