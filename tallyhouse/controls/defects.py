"""Profile known source system defects and inject synthetic ones to test the controls."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total, deterministic_uniform
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.metrics import (
    INVALID_VALUE_CONDITION,
    is_signup,
    line_revenue,
)
from tallyhouse.functions.money import to_money, sum_money, safe_pct
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import flag_known_keys
from tallyhouse.sources.store import Replace, TableStore

log = logging.getLogger(__name__)

_PROFILED_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_subscription_events",
    "raw_returns_warranty",
)
_CHANNEL_COLUMN = "acquisition_channel_id"
# Predicates on the output of ``profile_orders``.
_NULL_GEO_CONDITION = "geo_id IS NULL"
_ORPHAN_CONDITION = "customer_id IS NOT NULL AND NOT customer_known"


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the number of extra copies of each in ``replays``."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) - 1 AS replays"))


def profile_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct order lines with ``replays`` and ``customer_known`` columns."""
    return flag_known_keys(
        count_duplicates(raw_orders), customers, "customer_id", "customer_known"
    )


def defect_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affected and total row counts for each of the seven known defect types."""
    return count_defects(*map(Staging(spark, data_dir).inputs.read, _PROFILED_TABLES))


def count_defects(
    orders: DataFrame, customers: DataFrame, events: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute defect counts and rates for the given tables, such as corrupted test copies."""
    signups = events.filter(is_signup())
    claims = claims.select("claim_id", "order_id")
    counts = union_by_name(
        [
            _summarize_defects(
                profile_orders(orders, customers),
                orders_null_geo=f"count_if({_NULL_GEO_CONDITION})",
                orders_orphan_customer=f"count_if({_ORPHAN_CONDITION})",
                orders_bad_value=f"count_if({INVALID_VALUE_CONDITION})",
                orders_duplicated="sum(replays)",
            ),
            _summarize_defects(
                customers,
                customers_null_channel="count_if(acquisition_channel_id IS NULL)",
            ),
            _summarize_defects(
                count_duplicates(signups),
                subscriptions_duplicated_signup="sum(replays)",
            ),
            _summarize_defects(
                flag_known_keys(claims, orders, "order_id", "order_known"),
                claims_orphan_order="count_if(order_id IS NOT NULL AND NOT order_known)",
            ),
        ]
    )
    return counts.withColumn("rate_pct", safe_pct("affected", "population"))


def defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-blocking order defects and the affected revenue by month and channel."""
    staging = Staging(spark, data_dir)
    has_defect = F.expr(
        f"({_NULL_GEO_CONDITION}) OR ({_ORPHAN_CONDITION}) OR ({INVALID_VALUE_CONDITION})"
    )
    return (
        profile_orders(staging.as_received("raw_orders"), staging.customers())
        .groupBy(month_start("order_date").alias("month_start"), "channel_id")
        .agg(
            F.count("*").alias("order_lines"),
            total("replays").alias("replayed_rows"),
            F.count_if(F.expr(_NULL_GEO_CONDITION)).alias("null_geo_lines"),
            F.count_if(F.expr(_ORPHAN_CONDITION)).alias("orphan_lines"),
            F.count_if(F.expr(INVALID_VALUE_CONDITION)).alias("bad_value_lines"),
            F.count_if(has_defect).alias("flagged_lines"),
            sum_money(F.when(has_defect, line_revenue())).alias("flagged_revenue"),
        )
        .withColumn("flagged_pct", safe_pct("flagged_lines", "order_lines"))
    )


@dataclass(frozen=True)
class DefectRates:
    """Probability of injecting each defect type into an order line."""

    null_geo: float = 0.01
    orphaned: float = 0.003
    zeroed: float = 0.002
    replayed: float = 0.005

    def __post_init__(self) -> None:
        if not all(0 <= rate <= 1 for rate in asdict(self).values()):
            raise ValueError(f"rates must lie between 0 and 1: {self}")


def inject_order_defects(
    order_lines: DataFrame, customers: DataFrame, rates: DefectRates, seed: int
) -> DataFrame:
    """Inject defects into deduplicated ``order_lines``, adding a flag column per defect type.

    Defects are sampled independently and depend only on the seed and the row's values.
    """

    def uniform(salt: str) -> Column:
        return deterministic_uniform(order_lines.columns, f"{seed}/{salt}")

    flags = {defect: uniform(defect) < rate for defect, rate in asdict(rates).items()}
    flagged = order_lines.withColumns(
        {**flags, "_zero_quantity": uniform("zeroed field") < 0.5}
    )
    orphan_id = find_unused_id(customers, "customer_id")
    corrupted_columns = {
        "geo_id": F.expr("if(null_geo, NULL, geo_id)"),
        "customer_id": F.when(F.col("orphaned"), orphan_id).otherwise(
            F.col("customer_id")
        ),
        "quantity": F.expr("if(zeroed AND _zero_quantity, 0, quantity)"),
        "unit_price": to_money(
            F.expr("if(zeroed AND NOT _zero_quantity, 0, unit_price)")
        ),
    }
    return flagged.withColumns(corrupted_columns).drop("_zero_quantity")


def inject_null_channels(customers: DataFrame, rate: float, seed: int) -> DataFrame:
    """Set each customer's acquisition channel to null with probability ``rate``."""
    keep_channel = ~_should_null_channel(customers, rate, seed)
    return customers.withColumn(
        _CHANNEL_COLUMN, F.when(keep_channel, F.col(_CHANNEL_COLUMN))
    )


def inject_duplicate_signups(events: DataFrame, rate: float, seed: int) -> DataFrame:
    """Append exactly one duplicate of each distinct signup with probability ``rate``."""
    return events.union(
        events.filter(_should_duplicate_signup(events, rate, seed)).distinct()
    )


def inject_orphan_claims(
    claims: DataFrame, orders: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Assign each claim a nonexistent order id with probability ``rate``."""
    is_selected = _should_orphan_claim(claims, rate, seed)
    order_id = F.when(is_selected, find_unused_id(orders, "order_id")).otherwise(
        F.col("order_id")
    )
    return claims.withColumn("order_id", order_id)


def find_unused_id(df: DataFrame, id_column: str) -> Column:
    """Return an id not present in ``df``: max + 1, or min - 1 if that overflows."""
    above_max = f"try_add(max({id_column}), 1)"
    below_min = f"try_subtract(min({id_column}), 1)"
    id_sql = f"coalesce({above_max}, {below_min}, if(count({id_column}) = 0, 1, raise_error('no free id')))"
    return df.agg(F.expr(id_sql)).scalar()


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rates: DefectRates = DefectRates(),
    seed: int = 0,
) -> DataFrame:
    """Write a corrupted copy of the orders to verify that the controls detect the defects.

    ``damaged_orders`` holds the copy, in which replayed lines appear twice. ``planted_defects``,
    which is returned, is the ground truth: one row per order line with its defect flags.
    """
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    ground_truth = store.replace(
        "planted_defects",
        inject_order_defects(staging.orders(), staging.customers(), rates, seed),
    )
    store.replace(
        "damaged_orders",
        ground_truth.union(ground_truth.filter("replayed")).drop(*asdict(rates)),
    )
    return ground_truth


def inject_source_defects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    null_channel_rate: float = 0.005,
    double_signup_rate: float = 0.01,
    orphan_claim_rate: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write corrupted copies of the customers, events and claims, along with their defect counts.

    The tables are ``damaged_customers``, ``damaged_events``, ``damaged_claims`` and
    ``damaged_census``. Returns the ground truth: each eligible row, whether it was selected for
    injection, and its state in the stored copy.
    """
    rates = (null_channel_rate, double_signup_rate, orphan_claim_rate)
    if not all(0 <= rate <= 1 for rate in rates):
        raise ValueError(f"rates must lie between 0 and 1: {rates}")
    read = Staging(spark, data_dir).inputs.read
    store = TableStore(spark, target)
    orders, customers, events, claims = map(read, _PROFILED_TABLES)
    writes = [
        Replace(
            "damaged_customers",
            inject_null_channels(customers, null_channel_rate, seed),
        ),
        Replace(
            "damaged_events", inject_duplicate_signups(events, double_signup_rate, seed)
        ),
        Replace(
            "damaged_claims",
            inject_orphan_claims(claims, orders, orphan_claim_rate, seed),
        ),
    ]
    store.commit(*writes)
    customers, events, claims = (store.read(write.table) for write in writes)
    defect_counts = store.replace(
        "damaged_census", count_defects(orders, customers, events, claims)
    )
    for row in defect_counts.collect():
        log.info("%s: %d of %d rows", row.defect, row.affected, row.population)

    signups = events.filter(is_signup())
    is_duplicated = _should_duplicate_signup(events, double_signup_rate, seed)
    injections = {
        "customers_null_channel": (
            customers,
            _should_null_channel(customers, null_channel_rate, seed),
        ),
        "subscriptions_duplicated_signup": (signups, is_duplicated),
        "claims_orphan_order": (
            claims,
            _should_orphan_claim(claims, orphan_claim_rate, seed),
        ),
    }
    ground_truth = union_by_name(
        _build_ground_truth(defect, *injection)
        for defect, injection in injections.items()
    )
    return ground_truth.select(
        "defect", "row_id", "hit", "copies", _CHANNEL_COLUMN, "order_id"
    )


def _build_ground_truth(
    defect: str, corrupted: DataFrame, is_selected: Column
) -> DataFrame:
    """Label each distinct row with its copy count and whether it was selected for injection.

    Sampling never depends on the column being corrupted, so the selection can be recomputed from
    the corrupted copy alone.
    """
    return (
        corrupted.groupBy(*corrupted.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "defect": F.lit(defect),
                "row_id": F.col(corrupted.columns[0]),
                "hit": is_selected,
            }
        )
    )


def _should_null_channel(customers: DataFrame, rate: float, seed: int) -> Column:
    return (
        deterministic_uniform(
            customers.drop(_CHANNEL_COLUMN).columns, f"{seed}/null channel"
        )
        < rate
    )


def _should_duplicate_signup(events: DataFrame, rate: float, seed: int) -> Column:
    return is_signup() & (
        deterministic_uniform(events.columns, f"{seed}/double signup") < rate
    )


def _should_orphan_claim(claims: DataFrame, rate: float, seed: int) -> Column:
    return (
        deterministic_uniform(claims.drop("order_id").columns, f"{seed}/orphan claim")
        < rate
    )


def _summarize_defects(df: DataFrame, **defect_exprs: str) -> DataFrame:
    """Return one row per defect. Each keyword maps a defect to a SQL count of affected rows."""
    counts = (
        f"coalesce({expr}, 0) AS {defect}" for defect, expr in defect_exprs.items()
    )
    return (
        df.selectExpr("count(*) AS population", *counts)
        .unpivot("population", list(defect_exprs), "defect", "affected")
        .select("defect", "affected", "population")
    )
