"""Customer reports: first orders, customer history, repeat purchases and upgrade paths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import is_signup, line_revenue
from tallyhouse.functions.money import sum_money, safe_pct, safe_ratio
from tallyhouse.models.dimensions import CUSTOMER_HISTORY
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.operators.history import attach_version_as_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.policy import REPORTING_CALENDAR

PURCHASE_TIMELINE = Timeline(
    "customer_id", "order_date", "order_id", ties=("product_id",)
)


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first order, breaking ties by order id, geo, channel (nulls last)."""
    first_order = F.expr(
        "min(struct(order_date, order_id, geo_id IS NULL, geo_id, channel_id IS NULL, channel_id))"
    )
    return (
        orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(first_order.alias("first"))
        .selectExpr(
            "customer_id",
            "first.order_date AS signup_date",
            "first.order_id AS first_order_id",
            "first.geo_id AS geo_id",
            "first.channel_id AS acquisition_channel_id",
        )
    )


def attribute_revenue_to_home_area(
    lines: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Sum yearly revenue by customer geo using the earliest, as-of and current customer versions.

    Sales and ``customer_records`` are unioned and windowed by customer to avoid a join. Sales are
    pre-aggregated by day, so the calendar bounds the window partition size even for hot keys.
    """
    order_ts = F.col("order_date").cast("timestamp_ntz").alias("moment")
    sales = lines.groupBy("customer_id", order_ts).agg(
        sum_money(line_revenue()).alias("revenue")
    )
    geo_history = customer_records.dropna(subset="customer_id").selectExpr(
        "customer_id", "valid_from AS moment", "struct(valid_from, geo_id) AS home"
    )
    running_window = Window.partitionBy("customer_id").orderBy("moment")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    geo_by_basis = {
        "earliest": F.min("home").over(full_window)["geo_id"],
        "as_of": F.max("home").over(running_window)["geo_id"],
        "current": F.max("home").over(full_window)["geo_id"],
    }
    revenue_aggs = (
        sum_money(F.expr(f"if(basis = '{basis}', revenue, 0)")).alias(
            f"revenue_{basis}"
        )
        for basis in geo_by_basis
    )
    return (
        union_by_name([sales, geo_history])
        .withColumns(geo_by_basis)
        .filter("home IS NULL")
        .unpivot(["moment", "revenue"], list(geo_by_basis), "basis", "geo_id")
        .groupBy(F.year("moment").alias("year"), "geo_id")
        .agg(*revenue_aggs)
    )


def count_model_transitions(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count transitions between ring models across each customer's consecutive purchases."""
    deduped = orders.select(
        "customer_id", "order_date", "order_id", "product_id"
    ).distinct()
    models = products.select("product_id", "ring_model")
    purchases = lookup_join(
        deduped.dropna(subset="customer_id"), models, "product_id", "left_semi"
    )
    return (
        PURCHASE_TIMELINE.with_previous(PURCHASE_TIMELINE.cut(purchases))
        .join(
            models.toDF("from_id", "from_model"),
            F.expr("from_id = previous.product_id"),
        )
        .join(models.toDF("to_id", "to_model"), F.expr("to_id = product_id"))
        .groupBy("from_model", "to_model")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(F.datediff("order_date", "previous.order_date")).alias("mean_days"),
        )
    )


def count_repeat_purchases(lines: DataFrame) -> DataFrame:
    """Count monthly order lines with a customer id and the share that are repeat purchases."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    return (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id", month_start("order_date").alias("month_start"))
        .count()
        .withColumn("is_new", F.col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("order_lines"),
            F.count_if("is_new").alias("new_buyers"),
            F.expr("count_if(NOT is_new) AS returning_buyers"),
        )
        .withColumn(
            "repeat_rate_pct",
            safe_pct(F.expr("order_lines - new_buyers"), "order_lines"),
        )
    )


def customers_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's signup date, geo and acquisition channel from their first order."""
    return get_first_orders(Staging(spark, data_dir).as_received("raw_orders"))


def count_facts_per_version(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``order_lines`` and ``subscription_events`` counts to each customer dimension row.

    Facts are aggregated to one row per surrogate key first, so large accounts don't skew the join.
    """
    fact_keys = orders.select("customer_sk", F.lit(True).alias("is_order")).union(
        events.select("customer_sk", F.lit(False))
    )
    counts = fact_keys.groupBy("customer_sk").agg(
        F.count_if("is_order").alias("order_lines"),
        F.count_if(~F.col("is_order")).alias("subscription_events"),
    )
    return customers.join(counts, "customer_sk", "left").fillna(0, counts.columns[1:])


def customer_base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row sanity check of a raw load: row counts, orders per customer, attach rate."""
    inputs = Staging(spark, data_dir).inputs
    tables = {
        "order_rows": "raw_orders",
        "customers": "raw_customers",
        "event_rows": "raw_subscription_events",
        "claim_rows": "raw_returns_warranty",
    }
    counts = [
        inputs.read(table).agg(F.count("*").alias(name))
        for name, table in tables.items()
    ]
    signups = inputs.read("raw_subscription_events").filter(is_signup())
    subscribers = signups.agg(F.count_distinct("customer_id").alias("subscribers"))
    return drill_across([*counts, subscribers]).withColumns(
        {
            "orders_per_customer": safe_ratio("order_rows", "customers"),
            "attach_rate_pct": safe_pct("subscribers", "customers"),
        }
    )


def orders_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the customer version valid as of its order date."""
    staging = Staging(spark, data_dir)
    history = CUSTOMER_HISTORY.versions(staging.customer_records())
    versions = history.withColumnRenamed("geo_id", "customer_geo_id")
    lines = with_amounts(staging.orders())
    return attach_version_as_of(lines, versions, "customer_id", "order_date").select(
        "order_id",
        "customer_id",
        "order_date",
        "revenue",
        *versions.drop("customer_id").columns,
    )


def revenue_by_customer_geo(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compare revenue by customer geo under earliest, as-of and current version attribution."""
    staging = Staging(spark, data_dir)
    return attribute_revenue_to_home_area(
        staging.orders(calendar), staging.customer_records()
    )


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyers' model transitions and the mean days between purchases."""
    staging = Staging(spark, data_dir)
    return count_model_transitions(
        staging.as_received("raw_orders"), staging.products()
    )


def repeat_purchase_rate(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the monthly repeat purchase rate, based on each customer's full order history."""
    monthly = count_repeat_purchases(Staging(spark, data_dir).orders())
    return monthly.filter(F.array_contains(calendar.months(), F.col("month_start")))
