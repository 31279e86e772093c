"""Return and warranty claim risk per order, to estimate claims for months not yet mature."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.forecasts.risk import score_risk
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.staging import Staging
from tallyhouse.operators.joins import lookup_join
from tallyhouse.policy import CLAIM_WINDOW_DAYS, REPORTING_CALENDAR
from tallyhouse.sources.store import TableStore

# Defect rates depend on the ring model, and return rates on the sales channel.
FEATURES = ("ring_model", "channel_id")


def order_outcomes(
    orders: DataFrame, claims: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one feature row per order id. ``claimed`` marks a claim within the claim window."""
    # Collect only distinct dates to bound the array size, even for orders with many claims.
    claim_dates = claims.groupBy("order_id").agg(
        F.collect_set("claim_date").alias("claim_days")
    )
    in_window = f"day -> datediff(day, order_date) BETWEEN 0 AND {CLAIM_WINDOW_DAYS}"
    labelled_orders = (
        orders.groupBy("order_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("order_date", "product_id", "channel_id")
            )
        )
        .join(claim_dates, "order_id", "left")
        .withColumn(
            "claimed", F.expr(f"coalesce(exists(claim_days, {in_window}), false)")
        )
    )
    return lookup_join(labelled_orders.drop("claim_days"), products, "product_id")


def score_orders(
    labelled_orders: DataFrame, training: Calendar, scoring: Calendar
) -> DataFrame:
    """Score orders in the ``scoring`` period with a model fitted on the ``training`` period."""
    if training.last_day >= scoring.first_day:
        raise ValueError("training must end before scoring starts")
    training_df = labelled_orders.filter(training.covers("order_date"))
    scoring_df = labelled_orders.filter(scoring.covers("order_date"))
    predictions = score_risk(training_df, scoring_df, FEATURES, "claimed")
    return predictions.select("order_id", "order_date", "claimed", "risk")


def claim_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: date = date(2025, 7, 1),
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write claim risk scores for orders from ``score_from`` on whose claim window has closed."""
    staging = Staging(spark, data_dir)
    orders = staging.as_received("raw_orders")
    scores = score_orders(
        order_outcomes(orders, staging.claims(), staging.products()),
        training=Calendar(calendar.first_day, score_from - timedelta(1)),
        scoring=Calendar(score_from, calendar.last_day - timedelta(CLAIM_WINDOW_DAYS)),
    )
    return TableStore(spark, target).replace("claim_risk", scores)
