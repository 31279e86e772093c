"""Jobs that publish individual dimension or fact tables without running a full build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.controls.catalog import get_controls_for_relations
from tallyhouse.controls.evaluation import (
    ControlFailure,
    run_controls,
    log_and_get_worst_status,
)
from tallyhouse.controls.rules import ERROR
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.dimensions import (
    CUSTOMER_HISTORY,
    customer_dimension,
    date_dimension,
)
from tallyhouse.models.facts import claim_fact, order_fact, subscription_fact
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import union_by_name
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import spooled
from tallyhouse.sources.store import Replace, TableStore


def lookup_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the geo, channel and product dimensions and return the union of their members."""
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    dimensions = {
        "dim_geo": staging.geo(),
        "dim_channel": staging.channels(),
        "dim_product": staging.products(),
    }
    store.commit(*(Replace(name, df) for name, df in dimensions.items()))

    def read_members(name: str) -> DataFrame:
        dimension = store.read(name)
        key, *attributes = dimension.columns
        return dimension.selectExpr(
            f"'{name}' AS relation", f"{key} AS member_id", *attributes
        )

    return union_by_name(map(read_members, dimensions))


def dim_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Write the date dimension; return it with daily line counts to show days without orders."""
    dates = TableStore(spark, target).replace(
        "dim_date", date_dimension(spark, calendar)
    )
    lines_per_day = (
        Staging(spark, data_dir)
        .orders(calendar)
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(F.count("*").alias("order_lines"))
    )
    return (
        dates.join(lines_per_day, "date_day", "left")
        .select(*dates.columns, "order_lines")
        .fillna({"order_lines": 0})
    )


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension after checking its key is non-null and unique."""
    history = CUSTOMER_HISTORY.versions(Staging(spark, data_dir).customer_records())
    with spooled(history) as versions:
        relations = {"dim_customer": customer_dimension(versions)}
        if (
            log_and_get_worst_status(
                run_controls(get_controls_for_relations(relations), relations).collect()
            )
            == ERROR
        ):
            raise ControlFailure("dim_customer fails its key controls")
        return TableStore(spark, target).replace(
            "dim_customer", relations["dim_customer"]
        )


def fct_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
    partitioned: bool = False,
) -> DataFrame:
    """Write the order fact with keys, revenue and COGS, keeping invalid and orphaned lines."""
    staging = Staging(spark, data_dir)
    fact = order_fact(staging.orders(), staging.customer_records(), calendar)
    return _publish_fact(TableStore(spark, target), "fct_orders", fact, partitioned)


def fct_subscription_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
    partitioned: bool = False,
) -> DataFrame:
    """Write the subscription fact: every staged event with its date and customer keys."""
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    fact = subscription_fact(staging.events(), staging.customer_records(), calendar)
    return _publish_fact(store, "fct_subscription_events", fact, partitioned)


def fct_returns_warranty(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
    partitioned: bool = False,
) -> DataFrame:
    """Write the claims fact: every return or warranty claim, keyed by its filing date."""
    fact = claim_fact(Staging(spark, data_dir).claims(), calendar)
    return _publish_fact(
        TableStore(spark, target), "fct_returns_warranty", fact, partitioned
    )


def _publish_fact(
    store: TableStore, name: str, fact: DataFrame, partitioned: bool
) -> DataFrame:
    """Write a fact table sorted by date within each file, or ``partitioned`` by date."""
    store.commit(Replace(name, fact, ["date_id"], partitioned))
    return store.read(name)
