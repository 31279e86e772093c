"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Dates arrive as ISO strings in columns named *_date; staging converts them to dates.
GEO = _build_schema(geo_id=_ID, country=_TEXT, region=_TEXT, state=_TEXT)
CHANNELS = _build_schema(channel_id=_ID, channel_name=_TEXT)
PRODUCTS = _build_schema(
    product_id=_ID, ring_model=_TEXT, color=_TEXT, list_price=_MONEY, unit_cost=_MONEY
)
CUSTOMERS = _build_schema(
    customer_id=_ID, signup_date=_TEXT, geo_id=_ID, acquisition_channel_id=_ID
)
ORDERS = _build_schema(
    order_id=_ID,
    customer_id=_ID,
    product_id=_ID,
    order_date=_TEXT,
    geo_id=_ID,
    channel_id=_ID,
    quantity=IntegerType(),
    unit_price=_MONEY,
    unit_cost=_MONEY,
    discount_amount=_MONEY,
)
SUBSCRIPTION_EVENTS = _build_schema(
    event_id=_ID,
    customer_id=_ID,
    event_date=_TEXT,
    event_type=_TEXT,
    plan_price=_MONEY,
    mrr_delta=_MONEY,
)
CLAIMS = _build_schema(
    claim_id=_ID,
    order_id=_ID,
    claim_date=_TEXT,
    claim_type=_TEXT,
    resolution=_TEXT,
    cost_to_company=_MONEY,
)

# The seven source tables that a warehouse is built from.
RAW_SCHEMAS = {
    "raw_geo": GEO,
    "raw_channels": CHANNELS,
    "raw_products": PRODUCTS,
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_subscription_events": SUBSCRIPTION_EVENTS,
    "raw_returns_warranty": CLAIMS,
}

# The raw tables, later extracts and deliveries, and the shipping system's orders and line items.
INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    "customer_extracts": _build_schema(*CUSTOMERS, extracted_at=_TIME),
    "order_deliveries": _build_schema(*ORDERS, delivered_at=_TIME),
    "event_deliveries": _build_schema(*SUBSCRIPTION_EVENTS, delivered_at=_TIME),
    "order_csv_lines": _build_schema(
        line_id=_ID, file_name=_TEXT, line_no=IntegerType(), line_text=_TEXT
    ),
    "orders": _build_schema(o_orderkey=_ID, o_orderdate=_TIME),
    "lineitem": _build_schema(
        l_orderkey=_ID,
        l_extendedprice=DoubleType(),
        l_discount=DoubleType(),
        l_shipdate=_TIME,
    ),
}

# User-entered names and notes, which may contain line breaks. Dates and event types never do.
FREE_TEXT_COLUMNS = frozenset(
    {"country", "region", "state", "channel_name", "ring_model", "color", "resolution"}
)

# Maps a raw table to the table containing its incremental deliveries.
DELIVERIES = {
    "raw_orders": "order_deliveries",
    "raw_subscription_events": "event_deliveries",
}


def date_column(schema: StructType) -> str | None:
    """Return the name of the first ``*_date`` column, or None if there is none."""
    return next((name for name in schema.names if name.endswith("_date")), None)


def with_typed_date(schema: StructType) -> StructType:
    """Return ``schema`` with its date column as ``DateType``."""
    date_col = date_column(schema)
    return _build_schema(
        **{f.name: DateType() if f.name == date_col else f.dataType for f in schema}
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column as ``StringType``."""
    return _build_schema(**dict.fromkeys(schema.names, _TEXT))
