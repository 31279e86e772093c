"""Customer value reports: per-customer contribution, cohort LTV and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total
from tallyhouse.functions.dates import (
    Calendar,
    fiscal_quarter_label,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.metrics import line_revenue
from tallyhouse.functions.money import (
    to_money,
    multiply_money,
    sum_money,
    safe_pct,
    safe_ratio,
)
from tallyhouse.models.facts import group_claimed_orders, with_amounts
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.operators.periods import (
    fill_missing_periods,
    period_window,
    running_balance,
)
from tallyhouse.operators.sampling import top_n_per_group
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize

_CONTRIBUTION_EXPR = "revenue - cogs + subscription_revenue - claim_cost"


def build_customer_activity(
    order_lines: DataFrame, events: DataFrame, claims: DataFrame
) -> DataFrame:
    """Union the three fact tables into rows of customer, ``day`` and each fact's measures.

    A union avoids the fan-out that joining the facts would cause. Each claim is attributed to the
    lowest customer id on its order.
    """
    sales = with_amounts(order_lines).selectExpr(
        "customer_id", "order_date AS day", "1 AS order_lines", "revenue", "cogs"
    )
    mrr_changes = events.selectExpr("customer_id", "event_date AS day", "mrr_delta")
    order_customers = group_claimed_orders(order_lines, claims).agg(
        F.min("customer_id").alias("customer_id")
    )
    claim_costs = (
        claims.groupBy("order_id", F.col("claim_date").alias("day"))
        .agg(sum_money("cost_to_company").alias("claim_cost"))
        .join(order_customers, "order_id")
        .drop("order_id")
    )
    return union_by_name([sales, mrr_changes, claim_costs])


def compute_customer_contribution(
    customers: DataFrame, activity: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute each customer's hardware profit plus subscription revenue, minus claim costs.

    Uses one aggregation and no join, so partial aggregation prevents skew from large accounts.
    """
    # An MRR change applies to every month-end balance from its own month onward.
    months_in_effect = calendar_months_between("day", F.lit(calendar.last_month)) + 1
    enriched_activity = activity.withColumn(
        "subscription_revenue", multiply_money(months_in_effect, "mrr_delta")
    )
    amount_columns = ("revenue", "cogs", "subscription_revenue", "claim_cost")
    return (
        union_by_name(
            [customers.selectExpr("customer_id", "true AS is_known"), enriched_activity]
        )
        .groupBy("customer_id")
        .agg(
            F.bool_or("is_known").alias("is_known"),
            total("order_lines").alias("order_lines"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
        .filter("is_known")
        .drop("is_known")
        .withColumn("contribution", to_money(F.expr(_CONTRIBUTION_EXPR)))
    )


def compute_contribution_by_cohort_age(
    customers: DataFrame, activity: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute contribution and cumulative value per customer by cohort and age in months.

    A customer's cohort is the month of their first purchase. Earlier activity counts at age 0.
    """
    amount_columns = ("revenue", "cogs", "mrr_delta", "claim_cost")
    amount_sums = [sum_money(name).alias(name) for name in amount_columns]
    cohorts = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    # Pre-aggregate by customer and month so that large customers don't skew the join.
    monthly_activity = activity.groupBy(
        "customer_id", month_start("day").alias("active_in")
    ).agg(*amount_sums)
    cohort_totals = (
        union_by_name(
            [
                cohorts.withColumn("joined", F.lit(1)),
                monthly_activity.join(cohorts, "customer_id"),
            ]
        )
        .groupBy(
            "cohort_month", F.greatest("cohort_month", "active_in").alias("month_start")
        )
        .agg(total("joined").alias("joined"), *amount_sums)
    )
    window = period_window(by=["cohort_month"])
    cohort_size = running_balance("joined", window)
    cumulative_contribution = running_balance("contribution", window)
    return (
        fill_missing_periods(
            cohort_totals, calendar.months(since="cohort_month"), by=["cohort_month"]
        )
        .withColumn("subscription_revenue", running_balance("mrr_delta", window))
        .withColumn("contribution", to_money(F.expr(_CONTRIBUTION_EXPR)))
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
            cohort_size.alias("customers"),
            "contribution",
            safe_ratio(cumulative_contribution, cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def compute_revenue_concentration(order_lines: DataFrame, leaders: int) -> DataFrame:
    """Compute the revenue share of the top buyer and top ``leaders`` buyers per fiscal quarter.

    Order lines with a null customer id count toward revenue but are not treated as a buyer.
    """
    customer_spend = order_lines.groupBy(
        F.trunc("order_date", "quarter").alias("quarter"), "customer_id"
    ).agg(sum_money(line_revenue()).alias("spend"))
    quarter_totals = customer_spend.groupBy("quarter").agg(
        F.count("customer_id").alias("buyers"), sum_money("spend").alias("revenue")
    )
    # Rank null customers last instead of filtering first, so both branches reuse the same shuffles.
    sort_order = [F.isnull("customer_id"), F.desc("spend"), "customer_id"]
    top_customer_totals = (
        top_n_per_group(customer_spend, ["quarter"], sort_order, leaders, "place")
        .filter("customer_id IS NOT NULL")
        .groupBy("quarter")
        .agg(
            F.min_by("customer_id", "place").alias("largest_customer_id"),
            F.max("spend").alias("largest"),
            sum_money("spend").alias("leaders"),
        )
    )
    return drill_across([quarter_totals, top_customer_totals], ["quarter"]).select(
        fiscal_quarter_label("quarter").alias("fiscal_period"),
        "buyers",
        "revenue",
        "largest_customer_id",
        safe_pct("largest", "revenue").alias("largest_share_pct"),
        safe_pct("leaders", "revenue").alias("leaders_share_pct"),
    )


def customer_value_to_date(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report contribution to date across all three facts for each row of the customer table."""
    staging = Staging(spark, data_dir)
    contributions = compute_customer_contribution(
        staging.customers(), _load_customer_activity(staging, calendar), calendar
    )
    with staging.inputs.bounded_tasks():
        return materialize(contributions)


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report cumulative value per customer by monthly acquisition cohort and age."""
    staging = Staging(spark, data_dir)
    customers = staging.customers(calendar)
    activity = _load_customer_activity(staging, calendar)
    with staging.inputs.bounded_tasks():
        return materialize(
            compute_contribution_by_cohort_age(customers, activity, calendar)
        )


def revenue_concentration(
    spark: SparkSession,
    data_dir: str,
    leaders: int = 10,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Report the quarterly revenue share of the top customer and top ``leaders`` customers."""
    return compute_revenue_concentration(
        Staging(spark, data_dir).orders(calendar), leaders
    )


def _load_customer_activity(staging: Staging, calendar: Calendar) -> DataFrame:
    return build_customer_activity(
        staging.orders(calendar), staging.events(calendar), staging.claims(calendar)
    )
