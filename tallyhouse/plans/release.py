"""Release gate for the governed gross margin metric: validate each candidate before publishing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Calendar, month_start, wall_clock
from tallyhouse.functions.metrics import INVALID_VALUE_CONDITION
from tallyhouse.functions.money import CENT, money_sum
from tallyhouse.models.facts import with_amounts
from tallyhouse.models.marts import REVENUE_MART, build_revenue_mart, sales_aggregates
from tallyhouse.models.staging import Staging, deduplicate_rows
from tallyhouse.operators.changes import find_new_rows
from tallyhouse.operators.frames import drill_across, union_by_name
from tallyhouse.operators.joins import flag_known_keys
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import materialize
from tallyhouse.sources.store import Replace, TableStore

VERDICTS = "release_verdicts"

_SERVED_COLUMNS = ("month_start", "revenue", "gross_margin_pct", "units_sold")
_LINE_CHECKS = {
    "unknown_product": "product_id IS NOT NULL AND NOT product_known",
    "bad_value": INVALID_VALUE_CONDITION,
    "null_geo": "geo_id IS NULL",
}

# The nine controls that protect the gross margin.
BLOCKING_CHECKS = (
    "repeated_order_id",
    "unknown_product",
    "revenue_gap",
    *(f"null_{column}" for column in _SERVED_COLUMNS),
)
WARNING_CHECKS = ("bad_value", "null_geo")


def compute_candidate_totals(
    base: DataFrame,
    deliveries: DataFrame,
    products: DataFrame,
    delivery_times: Sequence[datetime],
    calendar: Calendar,
) -> DataFrame:
    """Aggregate sales and line-level check failures by candidate and month.

    Lines outside the calendar are grouped under a null month. Candidate 0 is the ``base`` lines,
    and candidate n adds only the nth delivery. The base is aggregated once and only its monthly
    totals are copied to each candidate, so validating many deliveries costs about as much as one.
    """
    new_lines = materialize(find_new_rows(deliveries, base))
    month = F.when(calendar.covers("order_date"), month_start("order_date"))
    totals = (
        flag_known_keys(
            with_amounts(union_by_name([base, new_lines])),
            products,
            "product_id",
            "product_known",
        )
        .groupBy("delivered_at", month.alias("month_start"))
        .agg(
            *sales_aggregates(),
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for name, condition in _LINE_CHECKS.items()
            ),
        )
    )
    times_array = F.array(*map(wall_clock, delivery_times)).cast("array<timestamp_ntz>")
    candidate_ids = F.when(
        F.isnull("delivered_at"), F.sequence(F.lit(0), F.size(times_array))
    ).otherwise(
        F.array(F.array_position(times_array, F.col("delivered_at")).cast("int"))
    )
    return (
        union_by_name([totals, _find_deliveries_with_duplicate_ids(base, new_lines)])
        .withColumn("candidate", F.explode(candidate_ids))
        .groupBy("candidate", "month_start")
        .agg(
            *sales_aggregates(units="units_sold"),
            *(
                F.bool_or(name).alias(name)
                for name in (*_LINE_CHECKS, "repeated_order_id")
            ),
        )
    )


def build_candidate_marts(totals: DataFrame) -> DataFrame:
    """Build the revenue mart that each candidate would publish."""
    return build_revenue_mart(
        totals.filter("month_start IS NOT NULL"), by=["candidate"]
    )


def validate_candidates(totals: DataFrame, n_candidates: int) -> DataFrame:
    """Return each candidate's mart revenue, failed controls and whether it can be published."""
    candidate_ids = totals.sparkSession.range(n_candidates).selectExpr(
        "CAST(id AS int) AS candidate"
    )
    line_summary = totals.groupBy("candidate").agg(
        money_sum("revenue").alias("line_revenue"),
        *(F.bool_or(name).alias(name) for name in (*_LINE_CHECKS, "repeated_order_id")),
    )
    mart_summary = (
        build_candidate_marts(totals)
        .groupBy("candidate")
        .agg(
            money_sum("revenue").alias("mart_revenue"),
            *(
                F.expr(f"bool_or({name} IS NULL) AS null_{name}")
                for name in _SERVED_COLUMNS
            ),
        )
    )

    def build_failed_checks_sql(checks: Sequence[str]) -> str:
        names = ", ".join(f"if({check}, '{check}', NULL)" for check in checks)
        return f"array_compact(array({names}))"

    return (
        drill_across([candidate_ids, line_summary, mart_summary], ["candidate"])
        .withColumn("revenue_gap", F.expr(f"abs(mart_revenue - line_revenue) > {CENT}"))
        .selectExpr(
            "candidate",
            "mart_revenue",
            f"{build_failed_checks_sql(BLOCKING_CHECKS)} AS errors",
            f"{build_failed_checks_sql(WARNING_CHECKS)} AS warnings",
        )
        .withColumn("published", F.size("errors") == 0)
    )


def gross_margin_gate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Validate the base orders alone and with each delivery, and publish the marts that pass.

    All verdicts are stored before any mart is published. A blocked candidate leaves the published
    mart unchanged.
    """
    staging = Staging(spark, data_dir)
    store = TableStore(spark, target)
    deliveries = deduplicate_rows(staging.as_received("order_deliveries"))
    delivery_times = sorted(
        time for (time,) in deliveries.select("delivered_at").distinct().collect()
    )
    totals = materialize(
        compute_candidate_totals(
            staging.orders(), deliveries, staging.products(), delivery_times, calendar
        )
    )
    verdicts = store.replace(
        VERDICTS, validate_candidates(totals, len(delivery_times) + 1)
    )
    marts = build_candidate_marts(totals)
    for (candidate,) in sorted(
        verdicts.filter("published").select("candidate").collect()
    ):
        mart = marts.filter(F.col("candidate") == candidate).drop("candidate")
        store.commit(Replace(REVENUE_MART, mart), state={"served_candidate": candidate})
    return verdicts.selectExpr(
        "candidate",
        "mart_revenue",
        "size(errors) AS failed_errors",
        "size(warnings) AS failed_warnings",
        "published",
    )


def _find_deliveries_with_duplicate_ids(
    base: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Find deliveries that cause duplicate order ids. A null ``delivered_at`` denotes the base."""
    base_counts = base.groupBy("order_id").agg(F.count("order_id").alias("in_base"))
    delivery_counts = new_lines.groupBy("order_id", "delivered_at").agg(
        F.count("order_id").alias("added")
    )
    return (
        base_counts.join(delivery_counts, "order_id", "full")
        .filter("coalesce(in_base, 0) + coalesce(added, 0) > 1")
        .selectExpr("if(in_base > 1, NULL, delivered_at) AS delivered_at")
        .distinct()
        .withColumn("repeated_order_id", F.lit(True))
    )
