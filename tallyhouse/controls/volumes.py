"""Order volume monitoring, since no control catches missing rows or duplicates with new ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar
from tallyhouse.models.staging import Staging
from tallyhouse.operators.periods import fill_missing_periods, period_window
from tallyhouse.policy import REPORTING_CALENDAR

# A channel's baseline is its median daily volume over this many preceding days.
BASELINE_DAYS = 28
# Alert thresholds as multiples of the baseline. The spike factor is well under two so that a
# duplicated feed is caught even on a low-volume day. Large sales events also trigger an alert.
DROP_FACTOR = 0.5
SPIKE_FACTOR = 1.5
# To filter out noise, the difference must also exceed this many Poisson standard deviations.
ALERT_DEVIATIONS = 4


def detect_volume_anomalies(order_lines: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the order line count, baseline and drop or spike ``alert`` per channel and day.

    The baseline and alert are null until a full baseline window falls within the calendar.
    """
    daily_counts = order_lines.groupBy(
        "channel_id", F.col("order_date").alias("date_day")
    ).agg(F.count("*").alias("order_lines"))
    window = period_window("date_day", by=["channel_id"]).rowsBetween(
        -BASELINE_DAYS, -1
    )
    has_baseline = F.datediff("date_day", F.lit(calendar.first_day)) >= BASELINE_DAYS
    actual = F.col("order_lines")
    baseline = F.col("usual_lines")
    is_significant = F.abs(actual - baseline) > ALERT_DEVIATIONS * F.sqrt(
        F.greatest(baseline, F.lit(1))
    )
    direction = F.when(actual < baseline * DROP_FACTOR, "drop").when(
        actual > baseline * SPIKE_FACTOR, "spike"
    )
    return (
        fill_missing_periods(
            daily_counts, calendar.days(), "date_day", by=["channel_id"]
        )
        .withColumn(
            "usual_lines", F.when(has_baseline, F.percentile(actual, 0.5).over(window))
        )
        .withColumn("alert", F.when(is_significant, direction))
    )


def order_volume_monitor(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compare each channel's daily orders with its baseline to flag missing or duplicated feeds."""
    return detect_volume_anomalies(Staging(spark, data_dir).orders(calendar), calendar)
