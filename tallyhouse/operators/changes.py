"""Operators for applying incremental changes and detecting new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version_col: str,
    hot_keys: bool = True,
) -> DataFrame:
    """Upsert ``changes`` into ``base``, keeping the rows with the highest ``version_col`` per key.

    Keys without changes keep their ``base`` rows, whose version is null. A key may have multiple
    rows on either side; pass ``hot_keys=False`` to skip salting if the keys are not skewed.
    """
    latest = changes.groupBy(*key).agg(F.max(version_col).alias("_latest"))
    df = union_by_name([base, changes])
    joined = (
        lookup_join(df, latest, key) if hot_keys else df.join(latest, list(key), "left")
    )
    return joined.filter(f"_latest IS NULL OR _latest = {version_col}").select(
        *df.columns
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows with no null-safe match on all columns of ``existing``.

    An anti join can't broadcast its left side, so on its own it would shuffle all of ``existing``
    to check a few incoming rows. A semi join first reduces ``existing`` to the matching rows.
    """

    def null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        condition = " AND ".join(f"l.{name} <=> r.{name}" for name in existing.columns)
        return left.alias("l").join(right.alias("r"), F.expr(condition), how)

    return null_safe_join(
        incoming, null_safe_join(existing, incoming, "left_semi"), "left_anti"
    )
