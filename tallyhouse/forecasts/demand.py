"""Demand and revenue forecasting based on compound monthly growth with a holiday uplift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.dates import Calendar, month_start, calendar_months_between
from tallyhouse.functions.metrics import line_revenue
from tallyhouse.functions.money import sum_money
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across
from tallyhouse.policy import PEAK_MONTHS, REPORTING_CALENDAR

# Number of months before the forecast start used to compute each channel's revenue share.
SHARE_MONTHS = 12
# Number of most recent months used to set the forecast's starting level.
LEVEL_MONTHS = 3


def fit_trend(monthly_df: DataFrame, measure: str, origin: date) -> DataFrame:
    """Fit ln(``measure`` per day) = intercept + slope * months since ``origin``; return one row.

    The regression uses off-peak months only. ``log_uplift`` is the mean residual of the peak
    months, and ``log_lead`` is the median residual of the off-peak months just before ``origin``.
    Months without a positive measure are excluded because their logarithm is undefined.
    """
    points = monthly_df.filter(f"{measure} > 0").select(
        calendar_months_between(F.lit(origin), "month_start").alias("t"),
        F.log(F.col(measure).cast("double") / _days_in_month()).alias("y"),
        _is_peak().alias("is_peak"),
    )
    is_recent_off_peak = f"NOT is_peak AND t BETWEEN -{LEVEL_MONTHS} AND -1"
    residuals = (
        "array_sort(transform(latest, point -> point.y - intercept - slope * point.t))"
    )
    return points.selectExpr(
        "int(count_if(NOT is_peak)) AS months_fitted",
        "regr_intercept(y, t) FILTER (WHERE NOT is_peak) AS intercept",
        "regr_slope(y, t) FILTER (WHERE NOT is_peak) AS slope",
        "avg(y) FILTER (WHERE is_peak) AS peak_y",
        "avg(t) FILTER (WHERE is_peak) AS peak_t",
        f"collect_list(struct(t, y)) FILTER (WHERE {is_recent_off_peak}) AS latest",
    ).selectExpr(
        "months_fitted",
        "intercept",
        "slope",
        "peak_y - intercept - slope * peak_t AS log_uplift",
        f"get({residuals}, int(size(latest) / 2)) AS log_lead",
    )


def forecast_channel_revenue(
    orders: DataFrame, channels: DataFrame, horizon: Calendar
) -> DataFrame:
    """Forecast each channel's monthly revenue over ``horizon`` from earlier order lines.

    The trend is fitted to total revenue and allocated by recent channel share, because small
    channels are too noisy to fit individually. It is shifted to the latest level, since changes in
    prices and product mix persist. Order lines within the horizon only supply ``actual_revenue``.
    """
    start_month = F.lit(horizon.first_month)
    monthly_df = orders.groupBy(
        "channel_id", month_start("order_date").alias("month_start")
    ).agg(sum_money(line_revenue()).alias("revenue"))
    months_before = calendar_months_between("month_start", start_month)
    historical_revenue = F.when(months_before >= 1, F.col("revenue"))
    recent_revenue = F.when(
        months_before.between(1, SHARE_MONTHS), F.col("revenue").cast("double")
    )

    totals = monthly_df.groupBy("month_start").agg(
        F.sum(historical_revenue).alias("revenue")
    )
    trend = (
        fit_trend(totals, "revenue", horizon.first_month).select(F.struct("*")).scalar()
    )
    recent_channel_revenue = F.sum(recent_revenue).over(
        Window.partitionBy("channel_id")
    )
    share = F.try_divide(
        recent_channel_revenue, monthly_df.agg(F.sum(recent_revenue)).scalar()
    )

    log_daily_revenue = (
        F.col("trend.intercept")
        + F.col("trend.slope") * calendar_months_between(start_month, "month_start")
        + zero_if_null("trend.log_lead")
        + zero_if_null(F.when(_is_peak(), F.col("trend.log_uplift")))
    )
    forecast = F.greatest(
        F.exp(log_daily_revenue) * _days_in_month() * F.col("share"), F.lit(0.0)
    )
    forecast_spine = channels.select(
        "channel_id",
        F.explode(horizon.months()).alias("month_start"),
        F.lit(True).alias("wanted"),
    )
    return (
        drill_across([forecast_spine, monthly_df], ["channel_id", "month_start"])
        .withColumns({"trend": trend, "share": share})
        .filter("wanted")
        .select(
            "channel_id",
            "month_start",
            zero_if_null("revenue").alias("actual_revenue"),
            F.round(forecast, 2).alias("forecast_revenue"),
        )
    )


def growth_and_seasonality(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Estimate the compound growth of order volume and the holiday uplift over that trend."""
    monthly_volume = (
        Staging(spark, data_dir)
        .orders(calendar)
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("order_lines"))
    )
    return fit_trend(monthly_volume, "order_lines", calendar.first_month).selectExpr(
        "months_fitted",
        "exp(intercept) AS baseline_orders_per_day",
        "exp(slope) AS monthly_growth_factor",
        "exp(12 * slope) AS annual_growth_factor",
        "exp(log_uplift) AS peak_uplift",
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_from: date = date(2025, 10, 1),
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Forecast revenue per channel from ``forecast_from`` to the calendar's end, with actuals."""
    staging = Staging(spark, data_dir)
    horizon = Calendar(forecast_from, calendar.last_day)
    return forecast_channel_revenue(
        staging.orders(calendar), staging.channels(), horizon
    )


def _days_in_month() -> Column:
    return F.dayofmonth(F.last_day("month_start"))


def _is_peak() -> Column:
    return F.month("month_start").isin(*PEAK_MONTHS)
