"""The three fact tables. Every staged row is kept, and unresolved foreign keys are null."""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData

from tallyhouse.functions.dates import Calendar
from tallyhouse.functions.metrics import line_cogs, line_revenue
from tallyhouse.models.dimensions import customer_key, get_earliest_versions
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys

JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]

_CUSTOMER_COLUMNS = ("customer_sk", "customer_id", "customer_valid_from")


def with_amounts(orders: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``cogs`` to each order line."""
    return orders.withColumns({"revenue": line_revenue(), "cogs": line_cogs()})


def with_date_id(df: DataFrame, date_col: str, calendar: Calendar) -> DataFrame:
    """Add ``date_id``, the date dimension key for ``date_col``."""
    return df.withColumn("date_id", calendar.date_id(date_col))


def with_customer_key(
    df: DataFrame, versions: DataFrame, join: JoinFunction = lookup_join
) -> DataFrame:
    """Add the surrogate key and start of the customer's earliest version, regardless of row date.

    History begins when tracking started, which can be after a sale, so the earliest version is the
    only one guaranteed to exist for every known customer. Use ``attach_version_as_of`` for a
    point-in-time join.
    """
    earliest_versions = get_earliest_versions(versions).selectExpr(
        "customer_id", "valid_from AS customer_valid_from"
    )
    joined = join(df, earliest_versions, "customer_id")
    return joined.select("*", customer_key("customer_valid_from"))


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
    join: JoinFunction = lookup_join,
) -> DataFrame:
    """Build one fact row per staged order line. ``customers`` holds customer versions or records."""
    enriched = with_date_id(
        with_customer_key(orders, customers, join), "order_date", calendar
    )
    return with_amounts(enriched).select(
        "order_id",
        "date_id",
        *_CUSTOMER_COLUMNS,
        "product_id",
        "geo_id",
        "channel_id",
        "quantity",
        "unit_price",
        "unit_cost",
        "discount_amount",
        "revenue",
        "cogs",
    )


def subscription_fact(
    events: DataFrame,
    customers: DataFrame,
    calendar: Calendar,
    join: JoinFunction = lookup_join,
) -> DataFrame:
    """Build one fact row per staged subscription event."""
    enriched = with_date_id(
        with_customer_key(events, customers, join), "event_date", calendar
    )
    return enriched.select(
        "event_id",
        "date_id",
        *_CUSTOMER_COLUMNS,
        "event_type",
        "plan_price",
        "mrr_delta",
    )


def claim_fact(claims: DataFrame, calendar: Calendar) -> DataFrame:
    """Build one fact row per return or warranty claim, with the filing date as its date key."""
    return with_date_id(claims, "claim_date", calendar).select(
        "claim_id", "order_id", "date_id", "claim_type", "resolution", "cost_to_company"
    )


def group_claimed_orders(orders: DataFrame, claims: DataFrame) -> GroupedData:
    """Group ``orders`` by id, for aggregation to one row per order before joining to claims.

    Order ids are not unique, so a direct join would fan out the claims. Orders without a claim may
    be filtered out.
    """
    return prefilter_by_keys(orders, claims, "order_id").groupBy("order_id")
