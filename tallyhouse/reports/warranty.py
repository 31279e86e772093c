"""Warranty reports: rate maturity, claim lag, rates by cohort and product, and reserves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total
from tallyhouse.functions.dates import Calendar, month_start, calendar_months_between
from tallyhouse.functions.metrics import is_return, is_warranty, warranty_rate_pct
from tallyhouse.functions.money import to_money, sum_money, safe_pct
from tallyhouse.models.facts import group_claimed_orders
from tallyhouse.models.marts import Marts, claim_count_aggregates
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.periods import (
    fill_missing_periods,
    period_window,
    running_balance,
)
from tallyhouse.policy import CLAIM_WINDOW_DAYS, REPORTING_CALENDAR


def with_maturity(
    mart: DataFrame, as_of_date: date, claim_window_days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Flag the sales months whose claim window closes after ``as_of_date``."""
    window_end = F.date_add(F.last_day("month_start"), claim_window_days)
    days_left = F.datediff(window_end, F.lit(as_of_date))
    return mart.withColumns(
        {
            "window_closes": window_end,
            "is_immature": days_left > 0,
            "days_to_mature": F.greatest(days_left, F.lit(0)),
        }
    )


def aggregate_claims_by_cohort(order_lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claim count and cost by sales month (``cohort_month``) and ``claim_month``.

    Each claim is attributed to the earliest line of its order; unmatched claims are dropped.
    Both sides are pre-aggregated by order to avoid join fan-out and skew.
    """
    cohort_month = month_start(F.min("order_date")).alias("cohort_month")
    cohorts = group_claimed_orders(order_lines, claims).agg(cohort_month)
    order_claims = claims.groupBy(
        "order_id", month_start("claim_date").alias("claim_month")
    ).agg(
        F.count("*").alias("claims"), sum_money("cost_to_company").alias("claim_cost")
    )
    return (
        order_claims.join(cohorts, "order_id")
        .groupBy("cohort_month", "claim_month")
        .agg(
            F.sum("claims").alias("claims"), sum_money("claim_cost").alias("claim_cost")
        )
    )


def build_development_triangle(
    order_lines: DataFrame, claims: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute warranty claim count and cost by sales month and age, through the calendar's end.

    ``units_sold`` is the cohort total. A claim dated before its sale counts at age 0.
    """
    observed_claims = claims.filter(
        is_warranty() & (F.col("claim_date") <= F.lit(calendar.last_day))
    )
    cohort_sales = order_lines.groupBy(
        month_start("order_date").alias("cohort_month")
    ).agg(F.sum("quantity").alias("units_sold"))
    cohort_totals = (
        union_by_name(
            [cohort_sales, aggregate_claims_by_cohort(order_lines, observed_claims)]
        )
        .groupBy(
            "cohort_month",
            F.greatest("cohort_month", "claim_month").alias("month_start"),
        )
        .agg(
            total("units_sold").alias("units_sold"),
            total("claims").alias("claims"),
            sum_money("claim_cost").alias("claim_cost"),
        )
    )
    window = period_window(by=["cohort_month"])
    return fill_missing_periods(
        cohort_totals, calendar.months(since="cohort_month"), by=["cohort_month"]
    ).select(
        "cohort_month",
        calendar_months_between("cohort_month", "month_start").alias("age_months"),
        running_balance("units_sold", window).alias("units_sold"),
        "claims",
        running_balance("claims", window).alias("cumulative_claims"),
        "claim_cost",
        to_money(running_balance("claim_cost", window)).alias("cumulative_cost"),
    )


def project_chain_ladder(triangle: DataFrame, last_month: date) -> DataFrame:
    """Project each cohort's ultimate cost using development factors from older cohorts."""
    # The latest diagonal has exactly one cohort per age, so one row holds both factor and cohort.
    is_latest = F.add_months("cohort_month", F.col("age_months")) == F.lit(last_month)
    totals_by_age = triangle.groupBy("age_months").agg(
        F.sum("cumulative_cost").cast("double").alias("reached"),
        F.expr("CAST(sum(cumulative_cost - claim_cost) AS double) AS a_month_earlier"),
        F.max(F.when(is_latest, F.col("cohort_month"))).alias("cohort_month"),
        F.max(F.when(is_latest, F.col("cumulative_cost"))).alias("cost_to_date"),
    )
    development_factor = F.coalesce(
        F.try_divide("reached", "a_month_earlier"), F.lit(1.0)
    )
    later_ages_window = Window.orderBy(F.desc("age_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    factor_to_ultimate = F.coalesce(
        F.product(development_factor).over(later_ages_window), F.lit(1.0)
    )
    return (
        totals_by_age.withColumn(
            "ultimate_cost", F.col("cost_to_date") * factor_to_ultimate
        )
        .filter("cohort_month IS NOT NULL")
        .selectExpr(
            "cohort_month",
            "age_months",
            "cost_to_date",
            "ultimate_cost",
            "ultimate_cost - cost_to_date AS reserve",
        )
    )


def compute_product_claim_rates(
    order_lines: DataFrame, claims: DataFrame, all_orders: DataFrame
) -> DataFrame:
    """Compute the period warranty rate by month and product.

    ``all_orders`` is used to look up each claim's product.
    """
    order_products = group_claimed_orders(all_orders, claims).agg(
        F.min("product_id").alias("product_id")
    )
    order_claims = (
        claims.filter(is_warranty() | is_return())
        .groupBy("order_id", month_start("claim_date").alias("month_start"))
        .agg(
            *claim_count_aggregates(), sum_money("cost_to_company").alias("claim_cost")
        )
        .join(order_products, "order_id", "left")
    )
    sales = order_lines.select(
        month_start("order_date").alias("month_start"), "product_id", "quantity"
    )
    return (
        union_by_name([sales, order_claims])
        .groupBy("month_start", "product_id")
        .agg(
            total("quantity").alias("units_sold"),
            total("warranty_claims").alias("warranty_claims"),
            total("return_claims").alias("return_claims"),
            sum_money("claim_cost").alias("claim_cost"),
        )
        .withColumn("warranty_rate_pct", warranty_rate_pct())
    )


def summarize_claim_lags(
    claims: DataFrame, orders: DataFrame, window_days: int
) -> DataFrame:
    """Summarize claim count, cost and share by type and order-to-claim lag bucket (``timing``)."""
    order_dates = group_claimed_orders(orders, claims).agg(
        F.min("order_date").alias("order_date")
    )
    order_claims = (
        claims.filter(is_warranty() | is_return())
        .groupBy("order_id", "claim_date", "claim_type")
        .agg(
            F.count("*").alias("claims"),
            sum_money("cost_to_company").alias("claim_cost"),
        )
    )
    lag_days = F.datediff("claim_date", "order_date")
    lag_bucket = (
        F.when(lag_days.isNull(), "unknown_order")
        .when(lag_days < 0, "before_order")
        .when(lag_days <= window_days, "within_window")
        .when(lag_days <= 2 * window_days, "late")
        .otherwise("very_late")
    )
    claim_type_total = F.sum("claims").over(Window.partitionBy("claim_type"))
    return (
        order_claims.join(order_dates, "order_id", "left")
        .groupBy("claim_type", lag_bucket.alias("timing"))
        .agg(
            F.sum("claims").alias("claims"), sum_money("claim_cost").alias("claim_cost")
        )
        .withColumn("share_pct", safe_pct("claims", claim_type_total))
    )


def claim_lag_profile(
    spark: SparkSession, data_dir: str, window_days: int = CLAIM_WINDOW_DAYS
) -> DataFrame:
    """Report the claim lag distribution, to validate the window that the maturity flag assumes."""
    staging = Staging(spark, data_dir)
    return summarize_claim_lags(
        staging.claims(), staging.as_received("raw_orders"), window_days
    )


def warranty_maturity(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the governed warranty rate, flagging months understated by an open claim window."""
    mart = Marts(Staging(spark, data_dir), calendar).warranty()
    return with_maturity(mart.drop("return_claims"), calendar.last_day)


def cohort_warranty_rate(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the cumulative warranty claim rate by sales month and age."""
    staging = Staging(spark, data_dir)
    return (
        build_development_triangle(staging.orders(calendar), staging.claims(), calendar)
        .drop("claim_cost", "cumulative_cost")
        .withColumn("cohort_rate_pct", safe_pct("cumulative_claims", "units_sold"))
    )


def warranty_reserve(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Estimate the outstanding warranty cost per sales month using the chain-ladder method."""
    staging = Staging(spark, data_dir)
    triangle = build_development_triangle(
        staging.orders(calendar), staging.claims(), calendar
    )
    return project_chain_ladder(triangle, calendar.last_month)


def warranty_rate_by_product(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the monthly warranty rate per product, to identify which products drive increases."""
    staging = Staging(spark, data_dir)
    return compute_product_claim_rates(
        staging.orders(calendar),
        staging.claims(calendar),
        staging.as_received("raw_orders"),
    )
