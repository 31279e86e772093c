"""Non-blocking business rule audits that report anomalies for finance to review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import is_return, is_warranty, line_revenue
from tallyhouse.functions.money import (
    exceeds_tolerance,
    to_money,
    multiply_money,
    sum_money,
)
from tallyhouse.models.dimensions import CUSTOMER_HISTORY
from tallyhouse.models.facts import group_claimed_orders
from tallyhouse.models.memberships import filter_membership_events, with_state_change
from tallyhouse.models.staging import Staging
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.store import TableStore


def compute_price_and_cost_variances(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count and sum variances from list price and standard cost by month and product.

    Order lines for unknown products have no reference values and are excluded.
    """
    standards = products.selectExpr(
        "product_id", "list_price", "unit_cost AS standard_cost"
    )
    comparisons = {
        "price": (F.expr("unit_price + discount_amount"), F.col("list_price")),
        "cost": (F.col("unit_cost"), F.col("standard_cost")),
    }
    mismatch_counts = [
        F.count_if(exceeds_tolerance(actual, standard)).alias(f"{name}_mismatches")
        for name, (actual, standard) in comparisons.items()
    ]
    variances = [
        sum_money(multiply_money("quantity", actual - standard)).alias(
            f"{name}_variance"
        )
        for name, (actual, standard) in comparisons.items()
    ]
    return (
        lookup_join(order_lines, standards, "product_id", "inner")
        .groupBy(month_start("order_date").alias("month_start"), "product_id")
        .agg(F.count("*").alias("order_lines"), *mismatch_counts, *variances)
    )


def estimate_claim_costs(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate each claim's cost as the unit cost for a warranty or the unit price for a return.

    Duplicate order ids are aggregated to their maximum values to avoid join fan-out.
    """
    unit_values = group_claimed_orders(orders, claims).agg(
        F.max("unit_cost").alias("unit_cost"),
        F.max("unit_price").alias("unit_price"),
        F.lit(True).alias("order_known"),
    )
    booked_costs = claims.select(
        "claim_id", "order_id", "claim_type", "cost_to_company"
    )
    expected_cost = F.when(is_warranty(), F.col("unit_cost")).when(
        is_return(), F.col("unit_price")
    )
    return lookup_join(booked_costs, unit_values, "order_id").select(
        "claim_id",
        "order_id",
        "claim_type",
        F.isnotnull("order_known").alias("order_known"),
        "cost_to_company",
        expected_cost.alias("expected_cost"),
        to_money(F.col("cost_to_company") - expected_cost).alias("variance"),
    )


def find_out_of_sequence_events(events: DataFrame) -> DataFrame:
    """Return staged signups for active members and cancellations for inactive customers."""
    return (
        with_state_change(filter_membership_events(events))
        .filter("NOT changes_state")
        .selectExpr(
            "customer_id",
            "event_id",
            "event_date",
            "if(is_cancel, 'cancel_while_inactive', 'signup_while_active') AS issue",
            "previous.event_date AS previous_date",
        )
    )


def count_changes_by_load(records: DataFrame) -> DataFrame:
    """Count new, changed and unchanged customers per load, given deduplicated records."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    previous_values = F.lag(F.struct(*CUSTOMER_HISTORY.tracked)).over(customer_window)
    same_geo = "geo_id <=> before.geo_id"
    same_channel = "acquisition_channel_id <=> before.acquisition_channel_id"
    return (
        records.withColumn("before", previous_values)
        .groupBy(F.col("valid_from").alias("loaded_at"))
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(before IS NULL) AS new_customers"),
            F.expr(f"count(before) FILTER (WHERE NOT {same_geo}) AS geo_changes"),
            F.expr(
                f"count(before) FILTER (WHERE NOT {same_channel}) AS channel_changes"
            ),
            F.expr(
                f"count(before) FILTER (WHERE {same_geo} AND {same_channel}) AS unchanged"
            ),
        )
    )


def sample_lines_by_month(order_lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` order lines per month, adding ``month_lines`` for extrapolating findings."""
    with_month = order_lines.withColumn("month_start", month_start("order_date"))
    monthly_counts = with_month.groupBy("month_start").agg(
        F.count("*").alias("month_lines")
    )
    sample = sample_per_group(with_month, ["month_start"], size, seed)
    return sample.join(monthly_counts, "month_start").withColumn(
        "revenue", line_revenue()
    )


def price_cost_audit(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report order line variances from each product's list price and standard cost."""
    staging = Staging(spark, data_dir)
    return compute_price_and_cost_variances(
        staging.orders(calendar), staging.products()
    )


def cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's booked cost with the expected cost from its order line."""
    staging = Staging(spark, data_dir)
    return estimate_claim_costs(staging.claims(), staging.as_received("raw_orders"))


def subscription_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-sequence events, which skew subscriber counts even though MRR reconciles."""
    return find_out_of_sequence_events(Staging(spark, data_dir).events())


def customer_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer history changes per load to help detect faulty bulk updates."""
    return count_changes_by_load(Staging(spark, data_dir).customer_records())


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    size: int = 60,
    seed: int = 0,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write a reproducible monthly sample of full order lines for auditors to trace revenue."""
    sample = sample_lines_by_month(
        Staging(spark, data_dir).orders(calendar), size, seed
    )
    stored_sample = TableStore(spark, target).replace("audit_sample", sample)
    return stored_sample.select(
        "month_start", "draw_no", "month_lines", "order_id", "order_date", "revenue"
    )
