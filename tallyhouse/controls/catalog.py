"""Definitions of the warehouse's 64 data quality controls.

Known source system defects only raise warnings: affected rows are included in all metrics and
monitored.
"""

from collections.abc import Collection

from tallyhouse.controls.rules import (
    WARN,
    AcceptedValues,
    Control,
    MrrTies,
    NotNull,
    PositiveValues,
    Relationship,
    RevenueReconciles,
    Unique,
)
from tallyhouse.functions.metrics import CANCEL, SIGNUP
from tallyhouse.models.marts import REVENUE_MART, SUBSCRIPTION_MART, WARRANTY_MART


def _key(relation: str, column: str) -> list[Control]:
    return [NotNull(relation, column), Unique(relation, column)]


def _not_null_controls(relation: str, *columns: str) -> list[Control]:
    return [NotNull(relation, column) for column in columns]


POSITIVE_ORDER_VALUES = PositiveValues("stg_orders", severity=WARN)
KNOWN_EVENT_TYPES = AcceptedValues(
    "stg_subscription_events", "event_type", values=(SIGNUP, CANCEL)
)
REVENUE_RECONCILES = RevenueReconciles(REVENUE_MART, fact="fct_orders")
MRR_TIES = MrrTies(SUBSCRIPTION_MART)

STAGING_CONTROLS = (
    *_key("stg_geo", "geo_id"),
    *_key("stg_channels", "channel_id"),
    *_key("stg_products", "product_id"),
    *_key("stg_customers", "customer_id"),
    Relationship("stg_customers", "geo_id", parent="stg_geo"),
    NotNull("stg_customers", "acquisition_channel_id", severity=WARN),
    *_key("stg_orders", "order_id"),
    Relationship("stg_orders", "product_id", parent="stg_products"),
    Relationship("stg_orders", "customer_id", parent="stg_customers", severity=WARN),
    NotNull("stg_orders", "geo_id", severity=WARN),
    POSITIVE_ORDER_VALUES,
    *_key("stg_subscription_events", "event_id"),
    Relationship("stg_subscription_events", "customer_id", parent="stg_customers"),
    KNOWN_EVENT_TYPES,
    *_key("stg_returns_warranty", "claim_id"),
    Relationship(
        "stg_returns_warranty", "order_id", parent="stg_orders", severity=WARN
    ),
)

DIMENSION_CONTROLS = (
    *_key("dim_date", "date_id"),
    *_key("dim_geo", "geo_id"),
    *_key("dim_channel", "channel_id"),
    *_key("dim_product", "product_id"),
    *_key("dim_customer", "customer_sk"),
    *_not_null_controls("dim_customer", "customer_id"),
)

FACT_CONTROLS = (
    *_key("fct_orders", "order_id"),
    *_not_null_controls("fct_orders", "date_id"),
    NotNull("fct_orders", "customer_sk", severity=WARN),
    Relationship("fct_orders", "customer_sk", parent="dim_customer"),
    *_key("fct_subscription_events", "event_id"),
    *_not_null_controls("fct_subscription_events", "date_id", "customer_sk"),
    Relationship("fct_subscription_events", "customer_sk", parent="dim_customer"),
    *_key("fct_returns_warranty", "claim_id"),
    *_not_null_controls("fct_returns_warranty", "date_id"),
    Relationship(
        "fct_returns_warranty", "order_id", parent="fct_orders", severity=WARN
    ),
)

MART_CONTROLS = (
    *_key(REVENUE_MART, "month_start"),
    *_not_null_controls(REVENUE_MART, "revenue", "gross_margin_pct", "units_sold"),
    REVENUE_RECONCILES,
    *_key(SUBSCRIPTION_MART, "month_start"),
    *_not_null_controls(SUBSCRIPTION_MART, "active_subscribers_eom", "mrr", "arr"),
    MRR_TIES,
    *_key(WARRANTY_MART, "month_start"),
    *_not_null_controls(WARRANTY_MART, "units_sold", "warranty_rate_pct"),
)

CONTROLS_BY_LAYER = {
    "staging": STAGING_CONTROLS,
    "dimension": DIMENSION_CONTROLS,
    "fact": FACT_CONTROLS,
    "mart": MART_CONTROLS,
}
ALL_CONTROLS = tuple(
    control for layer in CONTROLS_BY_LAYER.values() for control in layer
)
LAYER_BY_RELATION = {
    control.relation: layer
    for layer, controls in CONTROLS_BY_LAYER.items()
    for control in controls
}


def get_controls_for_relations(relations: Collection[str]) -> list[Control]:
    """Return the controls defined on the given relations."""
    return [control for control in ALL_CONTROLS if control.relation in relations]
