"""Warehouse lineage: the inputs and transformation of each materialized table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar
from tallyhouse.models import facts, marts
from tallyhouse.models.dimensions import (
    CUSTOMER_HISTORY,
    customer_dimension,
    date_dimension,
)
from tallyhouse.models.staging import Staging
from tallyhouse.operators.joins import optional_join, sparse_lookup_join
from tallyhouse.session import materialize

CUSTOMER_SNAPSHOT = "customer_snapshot"


@dataclass(frozen=True)
class Model:
    """A full-refresh table, built by applying ``transform`` to the relations named in ``inputs``."""

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame] = lambda df: df
    cluster_by: tuple[str, ...] = ()

    def rows(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        return self.transform(*(relations[name] for name in self.inputs))


def get_models_by_layer(
    spark: SparkSession, calendar: Calendar, as_views: bool = False
) -> dict[str, list[Model]]:
    """Return the models by layer. A layer reads only staging, the snapshot and earlier layers.

    With ``as_views``, nothing is computed eagerly and a query runs only the joins it needs.
    """
    materialize_sales = cache(lambda orders: materialize(marts.monthly_sales(orders)))
    sales_lock = Lock()

    def build_fact(
        fact_builder: Callable[..., DataFrame],
        df: DataFrame,
        customers: DataFrame,
        calendar: Calendar,
    ) -> DataFrame:
        """Build a fact table with the appropriate customer join.

        Initial-load customers share one ``valid_from``, so table builds look up only the others.
        """
        if as_views:
            return fact_builder(df, customers, calendar, optional_join)
        initial_valid_from = customers.agg(F.min("valid_from")).scalar()
        return fact_builder(
            df,
            customers,
            calendar,
            partial(sparse_lookup_join, usual=initial_valid_from),
        )

    def get_monthly_sales(orders: DataFrame) -> DataFrame:
        """Return monthly sales. Table builds compute them once for the two concurrent marts."""
        with sales_lock:
            return (
                marts.monthly_sales(orders) if as_views else materialize_sales(orders)
            )

    return {
        "dimension": [
            Model("dim_geo", ("stg_geo",)),
            Model("dim_channel", ("stg_channels",)),
            Model("dim_product", ("stg_products",)),
            Model("dim_date", (), partial(date_dimension, spark, calendar)),
            Model("dim_customer", (CUSTOMER_SNAPSHOT,), customer_dimension),
        ],
        "fact": [
            Model(
                name,
                inputs,
                partial(transform, calendar=calendar),
                cluster_by=("date_id",),
            )
            for name, inputs, transform in (
                (
                    "fct_orders",
                    ("stg_orders", "dim_customer"),
                    partial(build_fact, facts.order_fact),
                ),
                (
                    "fct_subscription_events",
                    ("stg_subscription_events", "dim_customer"),
                    partial(build_fact, facts.subscription_fact),
                ),
                ("fct_returns_warranty", ("stg_returns_warranty",), facts.claim_fact),
            )
        ],
        "mart": [
            Model(
                marts.REVENUE_MART,
                ("fct_orders",),
                lambda orders: marts.build_revenue_mart(get_monthly_sales(orders)),
            ),
            Model(
                marts.SUBSCRIPTION_MART,
                ("fct_subscription_events",),
                lambda events: marts.build_subscription_mart(
                    marts.aggregate_monthly_movements(events), calendar
                ),
            ),
            Model(
                marts.WARRANTY_MART,
                ("fct_orders", "fct_returns_warranty"),
                lambda orders, claims: marts.build_warranty_mart(
                    get_monthly_sales(orders), claims
                ),
            ),
        ],
    }


def build_lazy_relations(
    staging: Staging, calendar: Calendar, last_layer: str = "mart"
) -> dict[str, DataFrame]:
    """Build the relations through ``last_layer`` as lazy plans, without data quality checks."""
    relations = staging.views()
    relations[CUSTOMER_SNAPSHOT] = CUSTOMER_HISTORY.versions(staging.customer_records())
    for layer, models in get_models_by_layer(
        staging.inputs.spark, calendar, as_views=True
    ).items():
        relations.update({model.name: model.rows(relations) for model in models})
        if layer == last_layer:
            break
    return relations
