"""Staging layer jobs: register views, deduplicate replayed rows and censor at a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.plans.warehouse import register_temp_views
from tallyhouse.sources.schemas import RAW_SCHEMAS, date_column
from tallyhouse.sources.store import Replace, TableStore

CENSORED_TABLES = ("raw_orders", "raw_subscription_events", "raw_returns_warranty")


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven staging views and return their row counts, null counts and date ranges."""
    staging = Staging(spark, data_dir)
    staging.inputs.verify(RAW_SCHEMAS)
    views = staging.views()
    register_temp_views(views)

    def count_raw_rows(view: str) -> DataFrame:
        raw = staging.inputs.read(view.replace("stg_", "raw_"))
        return raw.selectExpr(f"'{view}' AS relation", "count(*) AS raw_rows")

    def profile_view(view: str) -> DataFrame:
        df = spark.table(view)
        date_expr = date_column(df.schema) or "CAST(NULL AS date)"
        null_cells = " + ".join(f"count_if({name} IS NULL)" for name in df.columns)
        return df.selectExpr(
            f"'{view}' AS relation",
            "count(*) AS staged_rows",
            f"{null_cells} AS null_cells",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
        )

    return drill_across(
        [
            union_by_name(map(count_raw_rows, views)),
            union_by_name(map(profile_view, views)),
        ],
        ["relation"],
    )


def dedup_order_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all order lines received so far. Conflicting rows with the same id are kept."""
    return Staging(spark, data_dir, with_deliveries=True).orders()


def dedup_event_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all subscription events received so far. Conflicting rows are kept."""
    return Staging(spark, data_dir, with_deliveries=True).events()


def censor(df: DataFrame, date_col: str, observed_to: date) -> DataFrame:
    """Return the rows dated on or before ``observed_to``.

    Later rows are dropped rather than clamped to the cutoff, which would inflate that day's rates.
    """
    return df.filter(F.col(date_col) <= F.lit(observed_to))


def right_censor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    observed_to: date = date(2025, 6, 15),
) -> DataFrame:
    """Write orders, events and claims as of ``observed_to``; return kept and dropped row counts."""
    staging = Staging(spark, data_dir)
    tables = {name: staging.as_received(name) for name in CENSORED_TABLES}
    date_cols = {name: date_column(df.schema) for name, df in tables.items()}
    TableStore(spark, target).commit(
        *(
            Replace(name, censor(df, date_cols[name], observed_to))
            for name, df in tables.items()
        )
    )
    row_dates = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", f"{date_cols[name]} AS day")
        for name, df in tables.items()
    )
    is_observed = F.col("day") <= F.lit(observed_to)
    return row_dates.groupBy("table_name", month_start("day").alias("month_start")).agg(
        F.count_if(is_observed).alias("kept_rows"),
        F.count_if(~is_observed).alias("dropped_rows"),
        F.max(F.when(is_observed, F.col("day"))).alias("last_kept_date"),
    )
