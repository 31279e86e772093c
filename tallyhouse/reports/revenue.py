"""Hardware revenue reports: segment growth, price-volume-mix, refunds and ship-date recognition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total
from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.metrics import is_return, line_revenue, sales_totals
from tallyhouse.functions.money import to_money, sum_money, safe_pct
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import explode_rows, union_by_name
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.periods import (
    fill_missing_periods,
    growth_pct,
    period_window,
    running_balance,
)
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.reports.warranty import aggregate_claims_by_cohort
from tallyhouse.sources.inputs import Inputs


def compute_calendar_growth(
    lines: DataFrame, segment_cols: list[str], calendar: Calendar
) -> DataFrame:
    """Compute monthly revenue and growth per segment, filling missing months so lags align."""
    monthly = lines.groupBy(
        *segment_cols, month_start("order_date").alias("month_start")
    ).agg(sum_money(line_revenue()).alias("revenue"))
    segment_window = period_window(by=segment_cols)
    ytd_window = period_window(by=[*segment_cols, F.year("month_start")])
    return fill_missing_periods(
        monthly, calendar.months(), by=segment_cols
    ).withColumns(
        {
            "revenue_ytd": to_money(running_balance("revenue", ytd_window)),
            "revenue_mom_pct": growth_pct("revenue", 1, segment_window),
            "revenue_yoy_pct": growth_pct("revenue", 12, segment_window),
        }
    )


def compute_price_volume_mix(lines: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and mix effects.

    Volume is the change in units at the prior-year average price. Price is the effect of each
    product's change in average price, for products sold in both periods. Mix is the residual:
    shifts between products, including new and discontinued ones. Months with zero units in either
    year are omitted.
    """
    sales = lines.groupBy(month_start("order_date").alias("sold_in"), "product_id").agg(
        *sales_totals()
    )
    current_year = ["sold_in", "product_id", "units_sold", "revenue", "NULL", "NULL"]
    prior_year = [
        "add_months(sold_in, 12)",
        "product_id",
        "NULL",
        "NULL",
        "units_sold",
        "revenue",
    ]
    measures = ["units", "revenue", "prior_units", "prior_revenue"]
    measure_aggs = [
        total("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        total("prior_units").alias("prior_units"),
        sum_money("prior_revenue").alias("prior_revenue"),
    ]
    at_prior_price = to_money(F.expr("units * try_divide(prior_revenue, prior_units)"))
    price_effect = F.when(F.col("units") != 0, F.col("revenue") - at_prior_price)
    return (
        explode_rows(
            sales, [current_year, prior_year], ["month_start", "product_id", *measures]
        )
        .groupBy("month_start", "product_id")
        .agg(*measure_aggs)
        .groupBy("month_start")
        .agg(*measure_aggs, sum_money(price_effect).alias("price_effect"))
        .filter("units != 0 AND prior_units != 0")
        .select(
            "month_start",
            "prior_revenue",
            to_money(at_prior_price - F.col("prior_revenue")).alias("volume_effect"),
            "price_effect",
            to_money(F.col("revenue") - at_prior_price - F.col("price_effect")).alias(
                "mix_effect"
            ),
            "revenue",
        )
    )


def compute_revenue_net_of_refunds(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute monthly net revenue, attributing refunds to the month of the original sale."""
    sales = lines.groupBy(month_start("order_date").alias("cohort_month")).agg(
        sum_money(line_revenue()).alias("revenue")
    )
    return (
        union_by_name(
            [sales, aggregate_claims_by_cohort(lines, claims.filter(is_return()))]
        )
        .groupBy(F.col("cohort_month").alias("month_start"))
        .agg(
            sum_money("revenue").alias("revenue"),
            total("claims").alias("refund_claims"),
            sum_money("claim_cost").alias("refunds"),
        )
        .withColumns(
            {
                "net_revenue": to_money(F.expr("revenue - refunds")),
                "refund_rate_pct": safe_pct("refunds", "revenue"),
            }
        )
    )


def compute_revenue_by_recognition_date(
    line_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute monthly revenue by order date and by ship date, and the amount deferred."""
    shipments = (
        line_items.withColumn("amount", F.expr("l_extendedprice * (1 - l_discount)"))
        .filter("l_shipdate IS NOT NULL AND abs(amount) < double('infinity')")
        .select(
            "l_orderkey",
            month_start(F.to_date("l_shipdate")).alias("ship_month"),
            "amount",
        )
    )
    order_months = orders.dropna().select(
        F.col("o_orderkey").alias("l_orderkey"),
        month_start(F.to_date("o_orderdate")).alias("order_month"),
    )
    amount = F.sum("amount").alias("amount")
    if fits_broadcast(order_months):
        order_months = F.broadcast(order_months)
    else:
        # An order has few ship months, so pre-aggregating avoids skew on the join key.
        shipments = shipments.groupBy("l_orderkey", "ship_month").agg(amount)
    totals = (
        shipments.join(order_months, "l_orderkey")
        .groupBy("order_month", "ship_month")
        .agg(amount)
    )
    filters = {
        "order_date_revenue": "month_start = order_month",
        "ship_date_revenue": "month_start = ship_month",
        "deferred_revenue": "month_start = order_month AND ship_month > order_month",
    }
    return (
        totals.selectExpr(
            "*", "explode(array_distinct(array(order_month, ship_month))) month_start"
        )
        .groupBy("month_start")
        .agg(
            *(
                F.expr(f"sum(if({cond}, amount, 0)) AS {name}")
                for name, cond in filters.items()
            )
        )
    )


def segment_revenue_growth(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report calendar month-over-month and year-over-year growth by product and sales geo."""
    lines = Staging(spark, data_dir).orders(calendar)
    return compute_calendar_growth(lines, ["product_id", "geo_id"], calendar)


def price_volume_mix(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report the contribution of volume, price and product mix to year-over-year revenue growth."""
    return compute_price_volume_mix(Staging(spark, data_dir).orders(calendar))


def net_revenue_after_refunds(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report revenue net of refunds by month of sale. Governed revenue is gross of refunds."""
    staging = Staging(spark, data_dir)
    return compute_revenue_net_of_refunds(staging.orders(calendar), staging.claims())


def shipment_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly impact of recognizing revenue on ship date instead of order date."""
    inputs = Inputs(spark, data_dir)
    return compute_revenue_by_recognition_date(
        inputs.read("lineitem"), inputs.read("orders")
    )
