"""SCD Type 2 history: record versions valid over the half-open interval [valid_from, valid_to)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import SALT_COLUMN, add_join_salt


@dataclass(frozen=True)
class HistorySpec:
    """Defines the business ``key`` and the ``tracked`` columns whose changes create a new version.

    A record consists of the key, the tracked columns and ``valid_from``, its load timestamp. A key
    has at most one record per load, which bounds the size of the window partitions below.
    """

    key: str
    tracked: Sequence[str]

    @property
    def record_columns(self) -> list[str]:
        return [self.key, *self.tracked, "valid_from"]

    def versions(self, records: DataFrame) -> DataFrame:
        """Build the version history from ``records``.

        Change detection is null-safe, and each key's latest version is open (null ``valid_to``).
        """
        window = Window.partitionBy(self.key).orderBy("valid_from")
        values = F.struct(*self.tracked)
        return (
            records.withColumn(
                "_unchanged", values.eqNullSafe(F.lag(values).over(window))
            )
            .filter("NOT _unchanged")
            .select(
                *self.record_columns,
                F.lead("valid_from").over(window).alias("valid_to"),
            )
        )

    def affected_versions(self, history: DataFrame, records: DataFrame) -> DataFrame:
        """Return the versions that newer ``records`` match unchanged, close or open.

        Upsert them into the history by key and valid_from. Only the open versions of the keys in
        ``records`` are considered, so versions of absent keys stay open.
        """
        open_versions = history.filter("valid_to IS NULL").join(
            records, self.key, "left_semi"
        )
        return self.versions(
            open_versions.select(*self.record_columns).union(
                records.select(*self.record_columns)
            )
        )

    def written_between(
        self, versions: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        """Return the versions opened or closed by loads in ``[start, end]``, as of ``end``."""
        opened, closed = (
            F.col(name).between(wall_clock(start), wall_clock(end))
            for name in ("valid_from", "valid_to")
        )
        valid_to = F.when(closed, F.col("valid_to"))
        return versions.filter(opened | closed).withColumn("valid_to", valid_to)

    def loads(self, records: DataFrame) -> DataFrame:
        """Count ``faulty_keys`` per load time: keys that are null or have conflicting records."""
        conflict_conditions = (
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
            for name in self.tracked
        )
        is_invalid = " OR ".join([f"{self.key} IS NULL", *conflict_conditions])
        return (
            records.groupBy(self.key, "valid_from")
            .agg(F.expr(is_invalid).alias("faulty"))
            .groupBy("valid_from")
            .agg(F.count_if("faulty").alias("faulty_keys"))
        )


def attach_version_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each row to the version that was valid at 00:00 on its ``date_col`` date.

    The added columns are null if no version covers that time. A range join would compare each row
    with every version of its key. Instead, rows and versions are unioned and sorted, and the most
    recent version is forward-filled.
    """
    attributes = [name for name in versions.columns if name != key]
    first_midnight = F.expr(
        "CAST(date_add(CAST(valid_from - INTERVAL 1 MICROSECOND AS date), 1) AS timestamp_ntz)"
    )
    # Versions that don't span a midnight can't match, which leaves at most one per key and day.
    version_starts = (
        versions.withColumn("_since", first_midnight)
        .filter("valid_to IS NULL OR _since < valid_to")
        .select(
            key,
            F.to_date("_since").alias(date_col),
            F.struct(*attributes).alias("_version"),
        )
    )
    fill_window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy(date_col, F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_valid = F.expr(
        f"_last.valid_to IS NULL OR CAST({date_col} AS timestamp_ntz) < _last.valid_to"
    )
    return (
        union_by_name(add_join_salt(df, version_starts, [key]))
        .withColumn("_last", F.last("_version", ignorenulls=True).over(fill_window))
        .filter("_version IS NULL")
        .withColumn("_last", F.when(is_valid, F.col("_last")))
        .select(*df.columns, "_last.*")
    )
