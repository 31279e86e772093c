"""Jobs that publish the governed marts directly from the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.catalog import get_controls_for_relations
from tallyhouse.controls.evaluation import run_controls, log_and_get_worst_status
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.marts import (
    REVENUE_MART,
    SUBSCRIPTION_MART,
    WARRANTY_MART,
    Marts,
)
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sources.store import Replace, TableStore

log = logging.getLogger(__name__)


def publish_marts(store: TableStore, staging: Staging, calendar: Calendar) -> None:
    """Overwrite all three marts in ``store`` in a single commit, without running controls."""
    marts = Marts(staging, calendar, read_orders_once=True).by_name()
    store.commit(*(Replace(name, mart_df) for name, mart_df in marts.items()))


def read_mart(store: TableStore, mart: str) -> DataFrame:
    """Read a mart from ``store`` in ascending month order."""
    return store.read(mart).orderBy("month_start")


def mart_revenue_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write monthly revenue, cost, margin and growth; report whether it reconciles with orders."""
    store = TableStore(spark, target)
    marts = Marts(Staging(spark, data_dir), calendar, read_orders_once=True)
    store.commit(Replace(REVENUE_MART, marts.revenue()))
    _report_controls(store, REVENUE_MART, fct_orders=marts.order_total)
    return read_mart(store, REVENUE_MART)


def mart_subscription_metrics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write monthly subscribers, MRR, ARR and churn; report if MRR reconciles with subscribers."""
    store = TableStore(spark, target)
    mart_df = Marts(Staging(spark, data_dir), calendar).subscriptions()
    store.commit(Replace(SUBSCRIPTION_MART, mart_df))
    _report_controls(store, SUBSCRIPTION_MART)
    return read_mart(store, SUBSCRIPTION_MART)


def mart_warranty_rate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write the monthly warranty rate: claims filed in a month per unit sold in that month."""
    store = TableStore(spark, target)
    store.commit(
        Replace(WARRANTY_MART, Marts(Staging(spark, data_dir), calendar).warranty())
    )
    return read_mart(store, WARRANTY_MART)


def _report_controls(store: TableStore, mart: str, **related_dfs: DataFrame) -> None:
    """Run a stored mart's controls, log the results and record them under ``controls/<mart>``."""
    results = run_controls(
        get_controls_for_relations([mart]), {mart: store.read(mart), **related_dfs}
    ).collect()
    report = {
        "verdict": log_and_get_worst_status(results),
        "results": [result.asDict() for result in results],
    }
    log.info("controls of %s: %s", mart, report["verdict"])
    store.commit(state={f"controls/{mart}": report})
