"""Reconciliation of two builds of a table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.money import CENT, MONEY_TYPE, exceeds_tolerance, money_sum


def reconcile_tables(
    df_a: DataFrame,
    df_b: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Return a ``status`` and the sums ``<measure>_a`` and ``<measure>_b`` per key in either table.

    The status is ``only_a`` or ``only_b`` if the key is missing from the other table, ``differs``
    if a sum differs by more than ``tolerance`` or is null on only one side, and ``match``
    otherwise. Key matching is null-safe. Both tables go through a single aggregation, so hot keys
    are partially aggregated before the shuffle.
    """

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, *measures, F.lit(side == "a").alias("_in_a"))

    def sum_for_side(name: str, side: str) -> Column:
        sum_func = (
            money_sum
            if df_a.schema[name].dataType.simpleString() == MONEY_TYPE
            else F.sum
        )
        return sum_func(F.when(F.col("_in_a") == (side == "a"), F.col(name)))

    sums = {
        f"{name}_{side}": sum_for_side(name, side) for name in measures for side in "ab"
    }
    has_mismatch = any_of(
        exceeds_tolerance(f"{name}_a", f"{name}_b", tolerance)
        | (F.isnull(f"{name}_a") != F.isnull(f"{name}_b"))
        for name in measures
    )
    status = (
        F.when(F.col("_all_a"), "only_a")
        .when(~F.col("_any_a"), "only_b")
        .when(has_mismatch, "differs")
        .otherwise("match")
    )
    aggregated = (
        tag_side(df_a, "a")
        .union(tag_side(df_b, "b"))
        .groupBy(*keys)
        .agg(
            F.bool_and("_in_a").alias("_all_a"),
            F.bool_or("_in_a").alias("_any_a"),
            *(expr.alias(name) for name, expr in sums.items()),
        )
    )
    return aggregated.select(*keys, status.alias("status"), *sums)
