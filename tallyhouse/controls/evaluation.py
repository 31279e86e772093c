"""Evaluate multiple controls in a single pass over the data."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.controls.catalog import LAYER_BY_RELATION
from tallyhouse.controls.rules import ERROR, PASS, WARN, Control, CountMetric, Relations
from tallyhouse.functions.columns import typed_group_key_sql, text_literal
from tallyhouse.operators.frames import explode_rows, union_by_name

log = logging.getLogger(__name__)

_CONTROL_KEY_COLUMNS = ("layer", "relation", "control", "column_name", "severity")
REPORT_SCHEMA = (
    "layer string, relation string, control string, column_name string, severity string, "
    "rows_checked bigint, failures bigint, status string"
)


class ControlFailure(RuntimeError):
    """Raised when a control with error severity fails."""


def run_controls(controls: Sequence[Control], relations: Relations) -> DataFrame:
    """Evaluate ``controls`` on ``relations`` and return one ``REPORT_SCHEMA`` row per control.

    Each relation is scanned once regardless of the number of controls, and a single aggregation
    counts the occurrences of each key per relation. This checks both uniqueness and referential
    integrity without a join, so hot keys are partially aggregated before the shuffle.
    """
    relations = dict(relations)
    aggregator = _SinglePassAggregator()
    report_rows = []
    for control in controls:
        metrics = control.probes()
        if not metrics:
            relations[repr(control)] = control.violations(relations)
            metrics = [CountMetric(repr(control))]
        layer = LAYER_BY_RELATION.get(control.relation, "other")
        control_key = (
            layer,
            control.relation,
            control.name,
            control.column,
            control.severity,
        )
        rows_checked = aggregator.request(
            Control.tally, [CountMetric(control.relation)]
        )
        failures = aggregator.request(control.tally, metrics)
        report_rows.append([*map(text_literal, control_key), rows_checked, failures])

    aggregates = aggregator.run(relations)
    report = explode_rows(
        aggregates, report_rows, [*_CONTROL_KEY_COLUMNS, "rows_checked", "failures"]
    )
    return report.selectExpr("*", f"if(failures = 0, '{PASS}', severity) AS status")


def log_and_get_worst_status(results: Iterable[Row]) -> str:
    """Log the failing controls of a collected report, and return its worst status."""
    statuses = set()
    for result in results:
        statuses.add(result.status)
        if result.status != PASS:
            level = logging.ERROR if result.status == ERROR else logging.WARNING
            log.log(
                level, "%s: %d failures", format_control_label(result), result.failures
            )
    return next((status for status in (ERROR, WARN) if status in statuses), PASS)


def format_control_label(result: Row) -> str:
    """A report row's control in one word, such as unique(stg_orders.order_id)."""
    return f"{result.control}({result.relation}.{result.column_name})"


class _SinglePassAggregator:
    """Collects the count metrics that controls need and computes them in one aggregation.

    Metrics on the same column name share a group, and each has its own slot (count column) within
    it. A metric without a column gets its own group.
    """

    def __init__(self) -> None:
        self._groups: dict[str | CountMetric, int] = {}
        self._places: dict[CountMetric, tuple[int, int]] = {}
        self._aggregates: dict[str, int] = {}

    def request(self, agg_template: str, metrics: Sequence[CountMetric]) -> str:
        """Register an aggregate and return the SQL that reads it from the result of ``run``."""
        groups, slots = zip(*map(self._place, metrics))
        aggregate = agg_template.format(*(f"n{slot}" for slot in slots))
        index = self._aggregates.setdefault(aggregate, len(self._aggregates))
        return f"coalesce(try_element_at(tallies, {groups[0]})[{index}], 0)"

    def run(self, relations: Relations) -> DataFrame:
        """Return one row whose ``tallies`` column maps each group to its array of aggregates."""
        relation_names = dict.fromkeys(metric.relation for metric in self._places)
        slots = sorted({slot for _, slot in self._places.values()})
        return (
            union_by_name(
                self._observe(name, relations[name]) for name in relation_names
            )
            .groupBy("group_no", "number", "text")
            .agg(*(F.expr(f"count_if(slot = {slot}) AS n{slot}") for slot in slots))
            .groupBy("group_no")
            .agg(F.expr(f"array({', '.join(self._aggregates)}) AS counts"))
            .selectExpr(
                "map_from_entries(collect_list(struct(group_no, counts))) AS tallies"
            )
        )

    def _place(self, metric: CountMetric) -> tuple[int, int]:
        group = self._groups.setdefault(metric.column or metric, len(self._groups))
        next_slot = sum(
            assigned_group == group for assigned_group, _ in self._places.values()
        )
        return self._places.setdefault(metric, (group, next_slot))

    def _observe(self, relation: str, df: DataFrame) -> DataFrame:
        """Explode each input row into one row per metric whose condition it matches."""
        row_exprs = []
        for metric, (group, slot) in self._places.items():
            if metric.relation == relation:
                key_exprs = typed_group_key_sql(
                    df.schema[metric.column] if metric.column else None
                )
                row_exprs.append(
                    [f"if({metric.condition}, {group}, NULL)", str(slot), *key_exprs]
                )
        exploded = explode_rows(df, row_exprs, ["group_no", "slot", "number", "text"])
        return exploded.filter("group_no IS NOT NULL")
