"""Skew-resistant window calculations that avoid processing all of a hot key's rows in one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.operators.skew import SLICE_COUNT_COLUMN, hot_keys

# A high-volume day's serial numbers are divided at sampled split points, which limits the impact
# of gaps and outliers. Each interval between split points is subdivided into equal-width ranges.
SERIAL_SPLIT_POINTS = 16
MAX_RANGES_PER_SPLIT_POINT = 128

_IS_HOT_COLUMN = "_is_hot"
_RANGE_COLUMN = "_stretch"


@dataclass(frozen=True)
class Timeline:
    """Orders each key's rows by ``day``, then ``serial`` (a numeric id), then the ``ties`` columns.

    A plain window would sort all rows of a key in one task. ``cut`` instead partitions hot keys
    into contiguous ranges: one per day, or several for a high-volume day. Windows run within each
    range, and one summary row per range passes state to the next. Other keys are not split.
    """

    key: str
    day: str
    serial: str
    ties: Sequence[str] = ()

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign the range ids the other methods require. The result may be filtered afterwards."""
        hot_keys_df = hot_keys(df, [self.key]).select(
            self.key, F.lit(True).alias(_IS_HOT_COLUMN)
        )
        hot_days_df = hot_keys(df, [self.key, self.day], self._marks.alias("_marks"))
        split_index_sql = " + ".join(
            f"int({self.serial} >= get(_marks, {i}))"
            for i in range(SERIAL_SPLIT_POINTS)
        )
        serial_bucket = F.expr(
            f"width_bucket({self.serial}, get(_marks, _passed - 1), get(_marks, _passed), "
            f"least({SLICE_COUNT_COLUMN}, {MAX_RANGES_PER_SPLIT_POINT}))"
        )
        # Encode a single range id that sorts by day, then split point index, then bucket.
        range_id = F.unix_date(self.day).cast("long") * (
            SERIAL_SPLIT_POINTS + 1
        ) + zero_if_null("_passed")
        range_id = range_id * (MAX_RANGES_PER_SPLIT_POINT + 2) + zero_if_null(
            serial_bucket
        )
        range_id = zero_if_null(F.when(F.col(_IS_HOT_COLUMN), range_id))
        return (
            df.join(hot_keys_df, self.key, "left")
            .join(hot_days_df, [self.key, self.day], "left")
            .withColumn("_passed", F.expr(split_index_sql))
            .select(*df.columns, _IS_HOT_COLUMN, range_id.alias(_RANGE_COLUMN))
        )

    def with_previous(self, ranged_df: DataFrame) -> DataFrame:
        """Add ``previous``: a struct of the preceding row's ordering columns."""
        sort_key = F.struct(*self._order)
        boundary_rows = self._stretches(ranged_df).agg(
            F.lag(F.max(sort_key)).over(self._across_stretches).alias("_handover")
        )
        previous = F.coalesce(F.lag(sort_key).over(self._within_stretch), "_handover")
        joined = ranged_df.join(boundary_rows, [self.key, _RANGE_COLUMN], "left")
        return joined.select(*ranged_df.columns, previous.alias("previous"))

    def with_position(self, ranged_df: DataFrame) -> DataFrame:
        """Add ``position``: the 1-based row number within each key."""
        window = self._across_stretches.rowsBetween(Window.unboundedPreceding, -1)
        offsets = self._stretches(ranged_df).agg(
            F.sum(F.count("*")).over(window).alias("_offset")
        )
        position = zero_if_null("_offset") + F.row_number().over(self._within_stretch)
        joined = ranged_df.join(offsets, [self.key, _RANGE_COLUMN], "left")
        return joined.select(*ranged_df.columns, position.alias("position"))

    @property
    def _marks(self) -> Column:
        """Aggregate serial numbers to sorted split points: min, max and a deterministic sample."""
        serial = self.serial
        samples = (
            f"min_by({serial}, xxhash64({i}, {serial}))"
            for i in range(SERIAL_SPLIT_POINTS - 2)
        )
        return F.expr(
            f"sort_array(array(min({serial}), max({serial}), {', '.join(samples)}))"
        )

    @property
    def _order(self) -> list[str]:
        return [self.day, self.serial, *self.ties]

    @property
    def _within_stretch(self) -> WindowSpec:
        return Window.partitionBy(self.key, _RANGE_COLUMN).orderBy(*self._order)

    @property
    def _across_stretches(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_RANGE_COLUMN)

    def _stretches(self, ranged_df: DataFrame) -> GroupedData:
        # Filtering on the range id would inline its expression, generating code too large to JIT.
        return ranged_df.filter(_IS_HOT_COLUMN).groupBy(self.key, _RANGE_COLUMN)
