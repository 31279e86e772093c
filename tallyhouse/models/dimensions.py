"""Date and customer dimensions. Geo, channel and product are just materialized staging views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    Calendar,
    calendar_parts,
    date_key,
    fiscal_quarter_label,
)
from tallyhouse.operators.history import HistorySpec

CUSTOMER_HISTORY = HistorySpec(
    "customer_id", tracked=("geo_id", "acquisition_channel_id")
)


def date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per day of ``calendar``."""
    days = spark.range(1, numPartitions=1).select(
        F.explode(calendar.days()).alias("date_day")
    )
    return days.select(
        date_key("date_day").alias("date_id"),
        "date_day",
        *calendar_parts("date_day"),
        fiscal_quarter_label("date_day").alias("fiscal_period"),
    )


def customer_key(valid_from: str) -> Column:
    """Return the surrogate key of the customer version that starts at ``valid_from``.

    The key is null if ``valid_from`` is null. It depends only on the version, so it is stable
    across reruns and later loads. Unlike a hash it can't collide, and it compresses well.
    """
    return F.expr(f"concat(customer_id, '@', {valid_from}) AS customer_sk")


def customer_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 dimension: one row per customer version, with key and current flag."""
    return history.select(
        customer_key("valid_from"),
        *CUSTOMER_HISTORY.record_columns,
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_earliest_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's earliest version.

    Also accepts customer records, since the first record starts the first version.
    """
    earliest_values = (
        F.min_by(name, "valid_from").alias(name) for name in CUSTOMER_HISTORY.tracked
    )
    return versions.groupBy("customer_id").agg(
        *earliest_values, F.min("valid_from").alias("valid_from")
    )
