"""Breakdowns of the governed gross margin, and alternative margin metrics used by finance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total, zero_if_null
from tallyhouse.functions.dates import Calendar, fiscal_quarter_label, month_start
from tallyhouse.functions.metrics import gross_margin_pct, is_warranty, sales_totals
from tallyhouse.functions.money import to_money, multiply_money, sum_money, safe_pct
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across
from tallyhouse.policy import REPORTING_CALENDAR

GEO_LEVELS = {
    "state": ("country", "region", "state"),
    "region": ("country", "region"),
    "country": ("country",),
    "total": (),
}
CHANNEL_MODEL_LEVELS = {
    "channel_model": ("channel_name", "ring_model"),
    "channel": ("channel_name",),
    "model": ("ring_model",),
    "total": (),
}


def compute_margin_by_level(
    sales: DataFrame, period: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up ``sales_totals`` and compute gross margin per period for each named grouping set.

    Null attributes form their own group, so unattributed sales are kept and all levels reconcile.
    The ``level`` column distinguishes these nulls from the nulls of rolled-up attributes.
    """
    attributes = list(dict.fromkeys(name for cols in levels.values() for name in cols))

    def is_level(cols: Sequence[str]) -> str:
        return " AND ".join(
            f"grouping({name}) = {int(name not in cols)}" for name in attributes
        )

    cases = " ".join(
        f"WHEN {is_level(cols)} THEN '{level}'" for level, cols in levels.items()
    )
    measures = ["order_lines", "units_sold", "revenue", "cogs"]
    return (
        sales.groupingSets(
            [[period, *cols] for cols in levels.values()], period, *attributes
        )
        .agg(
            F.expr(f"CASE {cases} END AS level"),
            total("order_lines").alias("order_lines"),
            total("units_sold").alias("units_sold"),
            sum_money("revenue").alias("revenue"),
            sum_money("cogs").alias("cogs"),
        )
        .select(
            period,
            "level",
            *attributes,
            *measures,
            gross_margin_pct().alias("gross_margin_pct"),
        )
    )


def compute_geo_margins(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Compute monthly margin by sale location at state, region, country and total level."""
    month = month_start("order_date").alias("month_start")
    sales = (
        lines.groupBy(month, "geo_id").agg(*sales_totals()).join(geo, "geo_id", "left")
    )
    return compute_margin_by_level(sales, "month_start", GEO_LEVELS).drop("units_sold")


def compute_channel_and_model_margins(
    lines: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute quarterly margin per channel and model, per channel, per model and in total."""
    sales = (
        lines.groupBy(
            F.trunc("order_date", "quarter").alias("quarter"),
            "channel_id",
            "product_id",
        )
        .agg(*sales_totals())
        .join(channels, "channel_id", "left")
        .join(products, "product_id", "left")
        .withColumn("fiscal_period", fiscal_quarter_label("quarter"))
    )
    return compute_margin_by_level(sales, "fiscal_period", CHANNEL_MODEL_LEVELS).drop(
        "order_lines"
    )


def build_discount_bridge(lines: DataFrame) -> DataFrame:
    """Build the monthly bridge from list-price margin to realized margin after discounts."""
    list_margin = gross_margin_pct("list_revenue")
    realized_margin = gross_margin_pct()
    return (
        lines.groupBy(month_start("order_date").alias("month_start"))
        .agg(
            *sales_totals(),
            sum_money(multiply_money("quantity", "discount_amount")).alias(
                "discount_value"
            ),
            F.expr("count_if(discount_amount > 0) AS discounted_lines"),
        )
        .withColumn("list_revenue", to_money(F.expr("revenue + discount_value")))
        .select(
            "month_start",
            "list_revenue",
            "discount_value",
            "revenue",
            "cogs",
            list_margin.alias("list_margin_pct"),
            realized_margin.alias("realized_margin_pct"),
            (list_margin - realized_margin)
            .cast("decimal(18,2)")
            .alias("margin_gap_points"),
            safe_pct("discounted_lines", "order_lines").alias("discounted_lines_pct"),
        )
    )


def compute_warranty_loaded_margin(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute monthly gross margin before and after warranty costs, assigned by claim date."""
    sales = lines.groupBy(month_start("order_date").alias("month_start")).agg(
        *sales_totals()
    )
    warranty_costs = (
        claims.filter(is_warranty())
        .groupBy(month_start("claim_date").alias("month_start"))
        .agg(sum_money("cost_to_company").alias("warranty_cost"))
    )
    amounts = (
        zero_if_null(name).alias(name) for name in ("revenue", "cogs", "warranty_cost")
    )
    return (
        drill_across([sales, warranty_costs], ["month_start"])
        .select("month_start", *amounts)
        .withColumns(
            {
                "gross_margin_pct": gross_margin_pct(),
                "margin_after_warranty_pct": gross_margin_pct(
                    cogs=F.expr("cogs + warranty_cost")
                ),
            }
        )
    )


def margin_by_geo(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report monthly gross margin by country, region and state; levels reconcile to the total."""
    staging = Staging(spark, data_dir)
    return compute_geo_margins(staging.orders(calendar), staging.geo())


def margin_by_channel_product(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report gross margin per fiscal quarter by channel, by model and by both, with totals."""
    staging = Staging(spark, data_dir)
    lines = staging.orders(calendar)
    return compute_channel_and_model_margins(
        lines, staging.channels(), staging.products()
    )


def discount_margin_bridge(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report how much list-price margin is lost to discounts each month."""
    return build_discount_bridge(Staging(spark, data_dir).orders(calendar))


def margin_after_warranty_cost(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report monthly gross margin with warranty costs included in COGS."""
    staging = Staging(spark, data_dir)
    return compute_warranty_loaded_margin(
        staging.orders(calendar), staging.claims(calendar)
    )
