"""Row-level reports of control violations across all data received so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.controls import catalog
from tallyhouse.controls.rules import WARN, Control, NotNull, Relations, Relationship
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.marts import REVENUE_MART, SUBSCRIPTION_MART, Marts
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import union_by_name
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.schemas import date_column

# Required columns that source systems are known to leave null.
NOT_NULL_CONTROLS = (
    NotNull("stg_orders", "order_id"),
    NotNull("stg_orders", "geo_id", severity=WARN),
    NotNull("stg_subscription_events", "event_id"),
    NotNull("stg_customers", "acquisition_channel_id", severity=WARN),
)


def find_duplicate_ids(raw_df: DataFrame, id_column: str) -> DataFrame:
    """Return duplicate ids. ``is_conflict`` flags those still duplicated after dropping replays."""
    return (
        raw_df.dropna(subset=id_column)
        .groupBy(*raw_df.columns)
        .count()
        .groupBy(F.col(id_column).alias("id_value"))
        .agg(F.sum("count").alias("raw_rows"), F.count("*").alias("staged_rows"))
        .filter("raw_rows > 1")
        .withColumn("is_conflict", F.expr("staged_rows > 1"))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required staging column."""
    views = _load_staging_with_deliveries(spark, data_dir).views()

    def list_null_rows(control: Control) -> DataFrame:
        date_col = date_column(views[control.relation].schema)
        return _list_violations(
            control, views, "customer_id", f"{date_col} AS row_date"
        )

    return union_by_name(map(list_null_rows, NOT_NULL_CONTROLS))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order and event ids, flagging conflicts that would be double-counted."""
    inputs = _load_staging_with_deliveries(spark, data_dir).inputs
    duplicate_ids = union_by_name(
        find_duplicate_ids(inputs.read(f"raw_{source}"), id_column).select(
            F.lit(source).alias("source"), "*"
        )
        for source, id_column in (
            ("orders", "order_id"),
            ("subscription_events", "event_id"),
        )
    )
    with inputs.bounded_tasks():
        return materialize(duplicate_ids)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per orphaned customer, product, geo or order foreign key in staging."""
    views = _load_staging_with_deliveries(spark, data_dir).views()
    controls = [c for c in catalog.STAGING_CONTROLS if isinstance(c, Relationship)]

    def list_orphan_rows(control: Control) -> DataFrame:
        return _list_violations(control, views, f"{control.column} AS missing_value")

    return union_by_name(run_concurrently(spark, list_orphan_rows, controls))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts for each event type other than signup and cancel."""
    views = {
        "stg_subscription_events": _load_staging_with_deliveries(
            spark, data_dir
        ).events()
    }
    return catalog.KNOWN_EVENT_TYPES.violations(views).withColumnRenamed(
        "count", "events"
    )


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose quantity or price is zero or negative."""
    views = {"stg_orders": _load_staging_with_deliveries(spark, data_dir).orders()}
    return catalog.POSITIVE_ORDER_VALUES.violations(views)


def check_totals_reconcile(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Return the mart and order fact revenue totals if they differ by over a cent, else no rows."""
    marts = Marts(
        _load_staging_with_deliveries(spark, data_dir), calendar, read_orders_once=True
    )
    relations = {REVENUE_MART: marts.revenue(), "fct_orders": marts.order_total}
    return catalog.REVENUE_RECONCILES.violations(relations)


def check_mrr_ties(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Return the months where MRR differs from closing subscribers times the plan price."""
    marts = Marts(_load_staging_with_deliveries(spark, data_dir), calendar)
    return catalog.MRR_TIES.violations({SUBSCRIPTION_MART: marts.subscriptions()})


def _list_violations(
    control: Control, relations: Relations, *extra_exprs: str
) -> DataFrame:
    """Return violating rows with the control's metadata, using the first column as ``row_id``."""
    violations = control.violations(relations)
    return violations.selectExpr(
        f"'{control.relation}' AS relation",
        f"'{control.column}' AS column_name",
        f"'{control.severity}' AS severity",
        f"{violations.columns[0]} AS row_id",
        *extra_exprs,
    )


def _load_staging_with_deliveries(spark: SparkSession, data_dir: str) -> Staging:
    return Staging(spark, data_dir, with_deliveries=True)
