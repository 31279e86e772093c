"""Track which timestamped loads or deliveries have been merged into a table."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.sources.store import TableStore


class LoadRefused(ValueError):
    """Raised when merging a load would corrupt the stored table."""


@dataclass(frozen=True)
class LoadLedger:
    """Tracks the load timestamps in ``time_column`` that have been merged into ``table``."""

    store: TableStore
    table: str
    time_column: str

    def merged(self) -> list[datetime]:
        return [datetime.fromisoformat(ts) for ts in self.store.state(self._key, [])]

    def pending_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows from loads that have not been merged yet."""
        merged_literals = ", ".join(f"TIMESTAMP_NTZ '{ts}'" for ts in self.merged())
        if not merged_literals:
            return df
        return df.filter(
            f"{self.time_column} IS NULL OR {self.time_column} NOT IN ({merged_literals})"
        )

    def pending_times(self, df: DataFrame) -> list[datetime]:
        """Return the timestamps of the unmerged loads in ``df``, oldest first."""
        timestamp_rows = (
            self.pending_rows(df).select(self.time_column).distinct().collect()
        )
        return self.in_order(ts for (ts,) in timestamp_rows)

    def in_order(self, pending: Iterable[datetime | None]) -> list[datetime]:
        """Sort pending timestamps. Merges are forward-only, so out-of-order loads are rejected."""
        pending, merged = list(pending), self.merged()
        if None in pending:
            raise LoadRefused(f"rows for {self.table} have no {self.time_column}")
        if pending and merged and min(pending) < max(merged):
            raise LoadRefused(
                f"{self.table} is at {max(merged)}, past the load of {min(pending)}"
            )
        return sorted(pending)

    def rows_of(
        self, df: DataFrame, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows loaded at ``start``, or between ``start`` and ``end`` inclusive."""
        time_col = F.col(self.time_column)
        return df.filter(time_col.between(wall_clock(start), wall_clock(end or start)))

    def after(self, *timestamps: datetime) -> dict[str, list[str]]:
        """Return the state marking ``timestamps`` as merged, to be committed with their rows."""
        return {self._key: [ts.isoformat() for ts in (*self.merged(), *timestamps)]}

    def cleared(self) -> dict[str, list[str]]:
        """Return the state to commit when the table is reset and has no merged loads."""
        return {self._key: []}

    @property
    def _key(self) -> str:
        return f"merged/{self.table}"
