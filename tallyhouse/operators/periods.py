"""Time series operators for aggregates with one row per group and period.

Each group has at most one row per calendar period, so window partitions stay small regardless of
the size of the underlying fact tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, zero_if_null
from tallyhouse.functions.money import pct_change


def fill_missing_periods(
    totals: DataFrame,
    periods: Column,
    period_col: str = "month_start",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and element of the ``periods`` array, with 0 for missing measures.

    ``totals`` has one row per ``by`` and ``period_col``; its other columns are the measures. Rows
    outside ``periods`` are dropped. Without ``by``, all periods appear even if the input is empty.
    """
    measures = [
        (name, dtype) for name, dtype in totals.dtypes if name not in (*by, period_col)
    ]
    entry = F.struct(period_col, F.struct(*(name for name, _ in measures)))
    measures_by_period = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull(period_col), entry))
    )
    fill_exprs = [
        f"CAST(coalesce(try_element_at(_by_period, {period_col}).{name}, 0) AS {dtype}) AS {name}"
        for name, dtype in measures
    ]
    return (
        totals.groupBy(*by)
        .agg(measures_by_period.alias("_by_period"))
        .withColumn(period_col, F.explode(periods))
        .selectExpr(*by, period_col, *fill_exprs)
    )


def period_window(
    period_col: ColumnOrName = "month_start", by: Sequence[ColumnOrName] = ()
) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(period_col)


def running_balance(change: ColumnOrName, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``change`` up to and including the current period."""
    return F.sum(change).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def opening_balance(change: ColumnOrName, window: WindowSpec) -> Column:
    """Return the sum of ``change`` over all prior periods, or 0 for the first period."""
    return zero_if_null(
        F.sum(change).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def growth_pct(measure: str, offset: int, window: WindowSpec) -> Column:
    """Return the percentage change from the value ``offset`` rows earlier.

    Fill missing periods first if the offset should correspond to calendar periods.
    """
    return pct_change(measure, F.lag(measure, offset).over(window))
