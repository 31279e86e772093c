"""Per-layer control reports on all data received, for validating deliveries before a rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.catalog import (
    DIMENSION_CONTROLS,
    FACT_CONTROLS,
    MART_CONTROLS,
    STAGING_CONTROLS,
)
from tallyhouse.controls.evaluation import run_controls
from tallyhouse.controls.rules import Control, Relations
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.dimensions import CUSTOMER_HISTORY, customer_dimension
from tallyhouse.models.facts import claim_fact, order_fact, subscription_fact
from tallyhouse.models.lineage import build_lazy_relations
from tallyhouse.models.marts import Marts
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize


def staging_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and status for the 23 staging controls."""
    staging = Staging(spark, data_dir, with_deliveries=True)
    return _build_report(staging, STAGING_CONTROLS, staging.views())


def dimension_report(dimensions: Relations) -> DataFrame:
    """Report rows checked, failures and status for the 11 key controls on the five dimensions."""
    return run_controls(DIMENSION_CONTROLS, dimensions).drop("layer")


def dimension_key_controls(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report rows checked, failure counts and status for the 11 dimension controls."""
    return dimension_report(
        build_lazy_relations(Staging(spark, data_dir), calendar, "dimension")
    )


def fact_controls(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report failure counts and status for the 14 fact controls."""
    staging = Staging(spark, data_dir, with_deliveries=True)
    customer_records = staging.customer_records()
    relations = {
        "dim_customer": customer_dimension(CUSTOMER_HISTORY.versions(customer_records)),
        "fct_orders": order_fact(staging.orders(), customer_records, calendar),
        "fct_subscription_events": subscription_fact(
            staging.events(), customer_records, calendar
        ),
        "fct_returns_warranty": claim_fact(staging.claims(), calendar),
    }
    return _build_report(staging, FACT_CONTROLS, relations)


def mart_controls(
    spark: SparkSession, data_dir: str, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Report failure counts and status for the 16 mart controls, including both reconciliations."""
    staging = Staging(spark, data_dir, with_deliveries=True)
    marts = Marts(staging, calendar, read_orders_once=True)
    return _build_report(
        staging, MART_CONTROLS, {"fct_orders": marts.order_total, **marts.by_name()}
    )


def _build_report(
    staging: Staging, controls: Sequence[Control], relations: Relations
) -> DataFrame:
    with staging.inputs.bounded_tasks():
        return materialize(
            run_controls(controls, relations).drop("layer", "rows_checked")
        )
