"""Incrementally refresh a built warehouse's facts and marts, one delivery at a time.

A delivery is accepted if a full build that included it would pass every error-severity control.
Deliveries are append-only, so this can be determined without a full build:

* An error control that already fails on staging, dimensions or facts will keep failing.
* New failures can only come from the delivered rows, or from existing rows with the same ids.
* The marts are derived from monthly sums, which can be updated with the new rows.

Stored rows are scanned once per run. After that, each delivery's cost depends on the backlog size.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.controls.catalog import get_controls_for_relations
from tallyhouse.controls.evaluation import format_control_label, run_controls
from tallyhouse.controls.rules import ERROR, Relations
from tallyhouse.functions.dates import Calendar, wall_clock
from tallyhouse.functions.money import MONEY_TYPE, money_sum, sum_money
from tallyhouse.models import facts, marts
from tallyhouse.models.marts import (
    MARTS,
    REVENUE_MART,
    SUBSCRIPTION_MART,
    WARRANTY_MART,
)
from tallyhouse.models.staging import Staging, deduplicate_rows
from tallyhouse.operators.frames import (
    drill_across,
    create_single_partition_df,
    union_by_name,
)
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.operators.periods import period_window
from tallyhouse.plans.build import (
    BUILD_DATABASE_KEY,
    CONTROL_RESULTS,
    UNFINISHED_BUILD_KEY,
    WarehouseBuild,
)
from tallyhouse.plans.ledger import LoadRefused
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import run_concurrently, spooled
from tallyhouse.sources.schemas import DELIVERIES
from tallyhouse.sources.store import Append, Replace, TableStore

log = logging.getLogger(__name__)

VERDICTS = "delivery_verdicts"
METRICS_HISTORY = "delivery_figures"

_VERDICT_SCHEMA = (
    "delivered_at timestamp_ntz, accepted boolean, failed_controls array<string>"
)
# State key that holds the latest verdict until its metrics are appended to the history table.
_UNREPORTED_VERDICT_KEY = "refresh/unreported"
_MEASURES = {
    REVENUE_MART: ("revenue", "gross_margin_pct", "revenue_mom_pct"),
    SUBSCRIPTION_MART: ("active_subscribers_eom", "mrr", "churn_rate_pct"),
    WARRANTY_MART: ("warranty_rate_pct",),
}


@dataclass(frozen=True)
class Verdict:
    delivered_at: datetime
    failed_controls: list[str]

    @property
    def accepted(self) -> bool:
        return not self.failed_controls


@dataclass(frozen=True)
class _FeedSpec:
    """Maps a feed's raw table to its key, staging view and fact table."""

    raw: str
    key: str
    view: str
    fact: str
    to_fact: Callable[[DataFrame, DataFrame, Calendar], DataFrame]


_ORDERS_FEED = _FeedSpec(
    "raw_orders", "order_id", "stg_orders", "fct_orders", facts.order_fact
)
_EVENTS_FEED = _FeedSpec(
    "raw_subscription_events",
    "event_id",
    "stg_subscription_events",
    "fct_subscription_events",
    facts.subscription_fact,
)
_FEEDS = (_ORDERS_FEED, _EVENTS_FEED)


def process_pending_deliveries(warehouse: Warehouse) -> Iterator[Verdict]:
    """Accept or reject each pending delivery, oldest first, and yield each committed verdict.

    A delivery's fact rows, the three marts and its verdict are committed atomically, so readers
    only see accepted deliveries and an interrupted run resumes with the next one.
    """
    if reason := _get_rebuild_reason(warehouse):
        raise LoadRefused(f"{warehouse.store.root} needs a full build: {reason}")
    _update_catalog(warehouse)
    inputs = warehouse.staging().inputs
    delivery_times = union_by_name(
        inputs.read(table).select("delivered_at") for table in DELIVERIES.values()
    )
    if pending := warehouse.judged.pending_times(delivery_times):
        with ExitStack() as stack:
            with inputs.bounded_tasks():
                backlog = _DeliveryBacklog(warehouse, stack)
            for delivered_at in pending:
                with inputs.bounded_tasks():
                    verdict = backlog.decide(delivered_at)
                yield verdict


def update_marts_incrementally(
    stored_marts: Relations,
    orders: DataFrame,
    events: DataFrame,
    claims: DataFrame,
    calendar: Calendar,
) -> dict[str, DataFrame]:
    """Return the marts updated with new fact rows. ``claims`` holds all claims, by month."""
    sales = (
        union_by_name([stored_marts[REVENUE_MART], marts.monthly_sales(orders)])
        .groupBy("month_start")
        .agg(*marts.sales_aggregates(units="units_sold"))
    )
    mrr_change = F.col("mrr") - F.lag("mrr", default=0).over(period_window())
    existing_movements = stored_marts[SUBSCRIPTION_MART].withColumn(
        "mrr_change", mrr_change
    )
    counts = (
        F.sum(name).alias(name) for name in ("new_subscribers", "churned_subscribers")
    )
    movements = (
        union_by_name([existing_movements, marts.aggregate_monthly_movements(events)])
        .groupBy("month_start")
        .agg(*counts, sum_money("mrr_change").alias("mrr_change"))
    )
    return {
        REVENUE_MART: marts.build_revenue_mart(sales),
        SUBSCRIPTION_MART: marts.build_subscription_mart(movements, calendar),
        WARRANTY_MART: marts.with_monthly_claims(
            sales.select("month_start", "units_sold"), claims
        ),
    }


def read_monthly_metrics(store: TableStore) -> DataFrame:
    """Return order and event fact row counts and the main mart measures per calendar month."""
    fact_by_metric = {
        "order_lines": _ORDERS_FEED.fact,
        "subscription_events": _EVENTS_FEED.fact,
    }
    months = marts.aggregate_by_month(store.read("dim_date"))
    counts = [
        marts.aggregate_by_month(store.read(fact), F.count("*").alias(name))
        for name, fact in fact_by_metric.items()
    ]
    measures = [
        store.read(mart).select("month_start", *names)
        for mart, names in _MEASURES.items()
    ]
    return drill_across([months, *counts, *measures], ["month_start"]).fillna(
        0, list(fact_by_metric)
    )


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Load valid deliveries into the warehouse and return the monthly metrics after each verdict.

    Runs a full build first if the warehouse is missing, incomplete or built from other raw files.
    The metrics are read back from the stored tables for auditing. This requires a scan of the
    facts' date keys, which calling ``process_pending_deliveries`` directly avoids.
    """
    staging = Staging(spark, data_dir)
    warehouse = Warehouse(spark, target)
    input_path = staging.inputs.options()["path"]
    if _get_rebuild_reason(warehouse) or warehouse.staging().inputs.path != input_path:
        database = warehouse.store.state(BUILD_DATABASE_KEY)
        WarehouseBuild(
            staging, warehouse, calendar, database=database, gated=False
        ).run()

    store = warehouse.store
    if not warehouse.judged.merged() or not store.has(METRICS_HISTORY):
        empty_metrics = _get_metrics_after_delivery(store, None, 0).limit(0)
        store.commit(
            Replace(METRICS_HISTORY, empty_metrics),
            state={_UNREPORTED_VERDICT_KEY: None},
        )
    _append_metrics_history(store)
    for _ in process_pending_deliveries(warehouse):
        _append_metrics_history(store)
    return store.read(METRICS_HISTORY)


class _DeliveryBacklog:
    """Pending deliveries and the subset of warehouse data needed to validate them."""

    def __init__(self, warehouse: Warehouse, stack: ExitStack) -> None:
        self._warehouse = warehouse
        self._store = warehouse.store
        self._accepted: list[datetime] = []
        staging = warehouse.staging()
        read = warehouse.store.read
        date_range = read("dim_date").agg(F.min("date_day"), F.max("date_day")).first()
        self._calendar = Calendar(*date_range)
        self._fact_revenue = _compute_total_revenue(read(_ORDERS_FEED.fact))

        def read_pending_rows(feed: _FeedSpec) -> DataFrame:
            delivered = staging.as_received(DELIVERIES[feed.raw])
            return deduplicate_rows(warehouse.judged.pending_rows(delivered))

        def find_existing_ids(feed: _FeedSpec) -> DataFrame:
            """Find delivered ids that already exist. Most are new, so these may fit a broadcast."""
            ids = pending_rows[feed.view].select(feed.key)
            existing = prefilter_by_keys(
                staging.as_received(feed.raw).select(feed.key), ids, feed.key
            )
            return existing.distinct().join(ids.distinct(), feed.key, "left_semi")

        def union_with_matching_rows(feed: _FeedSpec) -> DataFrame:
            existing = staging.as_received(feed.raw)
            matched = lookup_join(
                existing, existing_ids[feed.view], feed.key, "left_semi"
            )
            return union_by_name(
                [pending_rows[feed.view], matched, existing.filter(F.isnull(feed.key))]
            )

        pending_rows = _materialize_all(
            stack, {feed.view: read_pending_rows(feed) for feed in _FEEDS}
        )
        existing_ids = _materialize_all(
            stack, {feed.view: find_existing_ids(feed) for feed in _FEEDS}
        )
        # Existing rows have a null ``delivered_at`` in the union.
        self._rows = _materialize_all(
            stack, {feed.view: union_with_matching_rows(feed) for feed in _FEEDS}
        )
        referenced_ids = union_by_name(
            df.select("customer_id") for df in self._rows.values()
        ).distinct()
        referenced_ids = stack.enter_context(spooled(referenced_ids))
        customer_ids = staging.customers().select("customer_id")
        lookups = {
            "stg_products": staging.products(),
            "stg_customers": lookup_join(
                customer_ids, referenced_ids, "customer_id", "left_semi"
            ),
            "dim_customer": lookup_join(
                read("dim_customer"), referenced_ids, "customer_id", "left_semi"
            ),
            "claims": marts.aggregate_monthly_claims(read("fct_returns_warranty")),
        }
        self._lookups = _materialize_all(stack, lookups)
        self._standing_failures = _get_failed_controls(
            read(CONTROL_RESULTS).filter("layer != 'mart'")
        )

    def decide(self, delivered_at: datetime) -> Verdict:
        """Validate the delivery at ``delivered_at`` and commit the outcome."""
        warehouse = self._warehouse
        with ExitStack() as stack:
            staged = _materialize_all(
                stack,
                {feed.view: self._touched_rows(feed, delivered_at) for feed in _FEEDS},
            )
            affected = {feed: staged[feed.view] for feed in _FEEDS}
            new_facts = {
                feed.fact: self._as_fact(feed, affected[feed].filter("is_new"))
                for feed in _FEEDS
            }
            new_facts = _materialize_all(stack, new_facts)
            stored_marts = {mart: self._store.read(mart) for mart in MARTS}
            orders = new_facts[_ORDERS_FEED.fact]
            events = new_facts[_EVENTS_FEED.fact]
            claims = self._lookups["claims"]
            updated_marts = _materialize_all(
                stack,
                update_marts_incrementally(
                    stored_marts, orders, events, claims, self._calendar
                ),
            )
            revenue = self._fact_revenue.union(orders.select("revenue"))
            verdict = Verdict(
                delivered_at, self._failed_controls(affected, updated_marts, revenue)
            )

            verdict_row = (delivered_at, verdict.accepted, verdict.failed_controls)
            write_cls = Append if warehouse.judged.merged() else Replace
            writes = [
                write_cls(
                    VERDICTS,
                    create_single_partition_df(
                        warehouse.spark, [verdict_row], _VERDICT_SCHEMA
                    ),
                )
            ]
            state = warehouse.judged.after(delivered_at)
            state |= {
                _UNREPORTED_VERDICT_KEY: [
                    delivered_at.isoformat(),
                    len(verdict.failed_controls),
                ]
            }
            if not verdict.accepted:
                log.error(
                    "holding back %s: %s",
                    delivered_at,
                    ", ".join(verdict.failed_controls),
                )
                self._store.commit(*writes, state=state)
                return verdict
            writes += [
                Append(fact, new_facts[fact].sortWithinPartitions("date_id"))
                for fact in new_facts
            ]
            writes += [Replace(mart, df) for mart, df in updated_marts.items()]
            self._store.commit(
                *writes, state=state | warehouse.staging_with(delivered_at)
            )
            self._accepted.append(delivered_at)
            self._fact_revenue = _compute_total_revenue(revenue)
        _update_catalog(warehouse)
        return verdict

    def _touched_rows(self, feed: _FeedSpec, delivered_at: datetime) -> DataFrame:
        """Return the distinct affected rows that staging would contain, with an ``is_new`` flag."""
        df = self._rows[feed.view]
        delivery_col = F.col("delivered_at")
        return (
            df.filter(
                delivery_col.isNull()
                | delivery_col.isin(*map(wall_clock, [*self._accepted, delivered_at]))
            )
            .groupBy(*df.drop("delivered_at").columns)
            .agg(
                F.every(delivery_col.eqNullSafe(wall_clock(delivered_at))).alias(
                    "is_new"
                )
            )
        )

    def _as_fact(self, feed: _FeedSpec, staged: DataFrame) -> DataFrame:
        return feed.to_fact(staged, self._lookups["dim_customer"], self._calendar)

    def _failed_controls(
        self,
        affected: Mapping[_FeedSpec, DataFrame],
        updated_marts: Relations,
        revenue: DataFrame,
    ) -> list[str]:
        """List failed controls. ``revenue`` sums to the order fact total, to reconcile the mart."""
        relations = {feed.view: staged for feed, staged in affected.items()}
        relations |= {
            feed.fact: self._as_fact(feed, staged) for feed, staged in affected.items()
        }
        reports = [
            _run_error_controls(relations, beside=self._lookups),
            _run_error_controls(updated_marts, beside={_ORDERS_FEED.fact: revenue}),
        ]
        failures = run_concurrently(
            self._warehouse.spark, _get_failed_controls, reports
        )
        return sorted(self._standing_failures.union(*failures))


def _get_rebuild_reason(warehouse: Warehouse) -> str | None:
    """Return why a full build is required before deliveries can be validated, or None."""
    store = warehouse.store
    if store.state(UNFINISHED_BUILD_KEY) or not store.has(CONTROL_RESULTS):
        return "no build has finished"
    if store.read(CONTROL_RESULTS).isEmpty():
        return "the last build ran no controls"
    if warehouse.staging().inputs.with_deliveries:
        return "the last build took deliveries unjudged"
    if warehouse.raw_tables_changed():
        return "the raw tables have changed"
    return None


def _run_error_controls(relations: Relations, beside: Relations) -> DataFrame:
    controls = [
        control
        for control in get_controls_for_relations(relations)
        if control.severity == ERROR
    ]
    return run_controls(controls, {**beside, **relations})


def _get_failed_controls(report: DataFrame) -> set[str]:
    return {
        format_control_label(result)
        for result in report.collect()
        if result.status == ERROR
    }


def _compute_total_revenue(orders: DataFrame) -> DataFrame:
    total = orders.agg(money_sum("revenue")).first()
    return create_single_partition_df(
        orders.sparkSession, [total], f"revenue {MONEY_TYPE}"
    )


def _materialize_all(stack: ExitStack, relations: Relations) -> dict[str, DataFrame]:
    spark = next(iter(relations.values())).sparkSession
    materialized = run_concurrently(
        spark, lambda df: stack.enter_context(spooled(df)), relations.values()
    )
    return dict(zip(relations, materialized))


def _update_catalog(warehouse: Warehouse) -> None:
    if database := warehouse.store.state(BUILD_DATABASE_KEY):
        warehouse.define_views(database, warehouse.staging().view_definitions())
        warehouse.register(database, [_ORDERS_FEED.fact, _EVENTS_FEED.fact, *MARTS])


def _append_metrics_history(store: TableStore) -> None:
    if unreported_verdict := store.state(_UNREPORTED_VERDICT_KEY):
        delivered_at, n_failed = unreported_verdict
        metrics = _get_metrics_after_delivery(
            store, datetime.fromisoformat(delivered_at), n_failed
        )
        store.commit(
            Append(METRICS_HISTORY, metrics), state={_UNREPORTED_VERDICT_KEY: None}
        )


def _get_metrics_after_delivery(
    store: TableStore, delivered_at: datetime | None, n_failed: int
) -> DataFrame:
    metrics = read_monthly_metrics(store)
    return metrics.select(
        wall_clock(delivered_at).alias("delivered_at"),
        "month_start",
        F.lit(n_failed == 0).alias("accepted"),
        F.lit(n_failed).alias("failed_controls"),
        *metrics.drop("month_start").columns,
    )
