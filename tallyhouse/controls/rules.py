"""Data quality control types.

Each control can list its ``violations`` for remediation. To count failures, it instead declares
the count metrics it needs (``probes``), so multiple controls can share one pass over the data.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from decimal import Decimal
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import text_literal
from tallyhouse.functions.metrics import INVALID_VALUE_CONDITION
from tallyhouse.functions.money import (
    CENT,
    exceeds_tolerance,
    to_money,
    multiply_money,
    money_sum,
)
from tallyhouse.operators.frames import drill_across
from tallyhouse.operators.joins import find_orphans
from tallyhouse.policy import PLAN_PRICE

# Failures with error severity block all downstream steps; warnings are only reported.
ERROR = "error"
WARN = "warn"
PASS = "pass"

WHOLE_ROW = "*"

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class CountMetric:
    """Count of rows in ``relation`` that match the SQL ``condition``, grouped by ``column``."""

    relation: str
    condition: str = "true"
    column: str | None = None

    @classmethod
    def of_values(cls, relation: str, column: str) -> Self:
        return cls(relation, f"{column} IS NOT NULL", column)


@dataclass(frozen=True)
class Control(ABC):
    relation: str
    column: str = WHOLE_ROW
    _: KW_ONLY
    severity: str = ERROR

    name: ClassVar[str]
    # SQL aggregate template for the failure count; {n} is the nth metric's count for each value.
    tally: ClassVar[str] = "sum({0})"

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return one row per failure."""

    def probes(self) -> list[CountMetric]:
        """Return the metrics for the shared aggregation. If empty, ``violations`` are counted."""
        return []


class RowControl(Control):
    """Base class for controls that validate each row independently."""

    @property
    @abstractmethod
    def fault(self) -> str:
        """SQL predicate that matches invalid rows."""

    def violations(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(self.fault)

    def probes(self) -> list[CountMetric]:
        return [CountMetric(self.relation, self.fault)]


class NotNull(RowControl):
    """Checks that the column contains no nulls."""

    name = "not_null"

    @property
    def fault(self) -> str:
        return f"{self.column} IS NULL"


class PositiveValues(RowControl):
    """Checks that an order line's quantity and price are positive. Nulls are ignored."""

    name = "positive_values"
    fault = INVALID_VALUE_CONDITION


@dataclass(frozen=True, kw_only=True)
class MrrTies(RowControl):
    """Checks that MRR equals month-end active subscribers times the plan price.

    The two are derived from different columns of the same events, so this detects drift in either.
    """

    plan_price: Decimal = PLAN_PRICE
    tolerance: Decimal = CENT

    name = "mrr_ties"

    @property
    def fault(self) -> str:
        return (
            f"abs(mrr - {self.plan_price} * active_subscribers_eom) > {self.tolerance}"
        )

    def violations(self, relations: Relations) -> DataFrame:
        expected_mrr = multiply_money("active_subscribers_eom", F.lit(self.plan_price))
        mismatched_months = super().violations(relations)
        return mismatched_months.select(
            "month_start",
            "mrr",
            "active_subscribers_eom",
            expected_mrr.alias("expected_mrr"),
        )


class Unique(Control):
    """Checks that the column has no duplicate values. Nulls are ignored."""

    name = "unique"
    tally = "count_if({0} > 1)"

    def violations(self, relations: Relations) -> DataFrame:
        non_null_rows = relations[self.relation].dropna(subset=self.column)
        return non_null_rows.groupBy(self.column).count().filter("count > 1")

    def probes(self) -> list[CountMetric]:
        return [CountMetric.of_values(self.relation, self.column)]


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(Control):
    """Checks that each value in the column exactly matches one of ``values``. Nulls are ignored."""

    values: tuple[str, ...]

    name = "accepted_values"
    tally = "count_if({0} > 0)"

    def violations(self, relations: Relations) -> DataFrame:
        return (
            relations[self.relation].filter(self._unlisted).groupBy(self.column).count()
        )

    def probes(self) -> list[CountMetric]:
        return [CountMetric(self.relation, self._unlisted, self.column)]

    @property
    def _unlisted(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(text_literal, self.values))})"


@dataclass(frozen=True, kw_only=True)
class Relationship(Control):
    """Checks referential integrity against the same column in ``parent``. Nulls are ignored."""

    parent: str

    name = "relationships"
    tally = "sum(if({1} = 0, {0}, 0))"

    def violations(self, relations: Relations) -> DataFrame:
        return find_orphans(
            relations[self.relation], relations[self.parent], self.column
        )

    def probes(self) -> list[CountMetric]:
        return [
            CountMetric.of_values(name, self.column)
            for name in (self.relation, self.parent)
        ]


@dataclass(frozen=True, kw_only=True)
class RevenueReconciles(Control):
    """Checks that the mart's total revenue reconciles with ``fact``. A null total passes."""

    fact: str
    tolerance: Decimal = CENT

    name = "revenue_reconciles"

    def violations(self, relations: Relations) -> DataFrame:
        mart_total = relations[self.relation].agg(
            money_sum("revenue").alias("mart_revenue")
        )
        fact_total = relations[self.fact].agg(money_sum("revenue").alias("fct_revenue"))
        return (
            drill_across([mart_total, fact_total])
            .filter(exceeds_tolerance("mart_revenue", "fct_revenue", self.tolerance))
            .withColumn("diff", to_money(F.expr("mart_revenue - fct_revenue")))
        )
