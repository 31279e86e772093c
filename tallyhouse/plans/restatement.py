"""Update the stored revenue mart with late-arriving orders and log each restatement."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.marts import (
    REVENUE_MART,
    Marts,
    build_revenue_mart,
    sales_aggregates,
)
from tallyhouse.models.staging import Staging, parse_date_column
from tallyhouse.operators.changes import find_new_rows
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.ledger import LoadLedger
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize
from tallyhouse.sources.store import Append, Replace, TableStore

RESTATEMENT_LOG = "revenue_restatements"


def aggregate_late_sales(
    existing_orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate new lines by delivery and month, counting each only in its earliest delivery."""
    deduplicated = deliveries.groupBy(*existing_orders.columns).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    return (
        with_amounts(find_new_rows(deduplicated, existing_orders))
        .groupBy("delivered_at", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("new_lines"), *sales_aggregates())
    )


def restate_mart(mart: DataFrame, late_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mart with one delivery's ``late_sales`` added, and log rows for affected months.

    Monthly sums are additive and all other columns are derived from them, so the result matches a
    full rebuild, including the growth columns.
    """
    # Each side has one row per month, too few to be worth a shuffle.
    by_month = union_by_name([mart, late_sales]).coalesce(1).groupBy("month_start")
    before_and_after = [
        F.expr(
            f"CAST(coalesce(sum({name}) {filter_clause}, 0) AS {MONEY_TYPE}) AS {name}_{suffix}"
        )
        for name in ("revenue", "cogs")
        for suffix, filter_clause in (
            ("before", "FILTER (WHERE new_lines IS NULL)"),
            ("after", ""),
        )
    ]
    log = by_month.agg(
        F.max("delivered_at").alias("delivered_at"),
        F.max("new_lines").alias("new_lines"),
        *before_and_after,
    ).filter("new_lines IS NOT NULL")
    return (
        build_revenue_mart(by_month.agg(*sales_aggregates(units="units_sold"))),
        log.select("delivered_at", *log.drop("delivered_at").columns),
    )


def apply_late_orders(
    store: TableStore, staging: Staging, calendar: Calendar
) -> list[datetime]:
    """Restate the stored mart for each pending delivery, oldest first; return their timestamps."""
    ledger = LoadLedger(store, REVENUE_MART, "delivered_at")
    pending = ledger.pending_times(staging.inputs.read("order_deliveries"))
    if not pending and store.has(RESTATEMENT_LOG):
        return []
    late_sales = materialize(_aggregate_pending_sales(ledger, staging, calendar))
    if not store.has(RESTATEMENT_LOG):
        mart = Marts(staging, calendar).revenue()
        _, empty_log = restate_mart(mart.limit(0), late_sales.limit(0))
        store.commit(Replace(REVENUE_MART, mart), Replace(RESTATEMENT_LOG, empty_log))
    for delivered_at in pending:
        mart, log = restate_mart(
            store.read(REVENUE_MART), ledger.rows_of(late_sales, delivered_at)
        )
        store.commit(
            Replace(REVENUE_MART, mart),
            Append(RESTATEMENT_LOG, log),
            state=ledger.after(delivered_at),
        )
    return pending


def revenue_mart_restatement(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Apply pending deliveries to the stored revenue mart and return the restatement log."""
    store = TableStore(spark, target)
    apply_late_orders(store, Staging(spark, data_dir), calendar)
    return store.read(RESTATEMENT_LOG)


def _aggregate_pending_sales(
    ledger: LoadLedger, staging: Staging, calendar: Calendar
) -> DataFrame:
    """Return ``aggregate_late_sales`` for the pending deliveries.

    Duplicate lines always share an order date, so the pending order dates, which are bounded by the
    calendar, are pushed down as a filter when scanning the existing data.
    """
    pending_rows = ledger.pending_rows(
        staging.as_received("order_deliveries", calendar)
    )
    order_dates = [
        str(day) for (day,) in pending_rows.select("order_date").distinct().collect()
    ]
    orders, deliveries = (
        parse_date_column(
            staging.inputs.read(table).filter(F.col("order_date").isin(order_dates))
        )
        for table in ("raw_orders", "order_deliveries")
    )
    return ledger.pending_rows(aggregate_late_sales(orders, deliveries))
