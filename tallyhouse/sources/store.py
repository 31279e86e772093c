"""Named Parquet tables under a root folder, with atomic commits so a job can safely fail anytime.

Overwriting a Parquet folder in place exposes partial writes to readers, and loses the old data if
the job fails. Instead, every write goes to a new folder under ``data/``, and a numbered manifest
under ``commits/`` then lists the folders that make up each table. The manifest also holds the
job's progress state, so tables and progress are updated atomically.

A store supports one writer process at a time and any number of readers. It never deletes files.
"""

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import apply_changes
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, create_scratch_folder

# Upserts are merged on read, which costs a join, so a table is compacted once it exceeds this many.
MAX_PENDING_UPSERTS = 32

_CHANGE_NO_COLUMN = "_change_no"


@dataclass(frozen=True)
class Replace:
    """Overwrite ``table`` with ``rows``.

    ``cluster_by`` sorts within each file, so that Parquet statistics enable data skipping on these
    columns. It needs no shuffle. ``partitioned`` partitions the table by these columns instead,
    which costs a shuffle but enables partition pruning.
    """

    table: str
    rows: DataFrame
    cluster_by: Sequence[str] = ()
    partitioned: bool = False


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to ``table``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` into ``table``, replacing all existing rows with a matching key.

    Only ``rows`` are written. Set ``hot_keys`` if the keys may be heavily skewed.
    """

    table: str
    rows: DataFrame
    key: Sequence[str]
    hot_keys: bool = False


Write = Replace | Append | Upsert


class TableStore:
    """Reads and writes tables under ``root``, or under a new scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark)).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/commits")
        self._lock = threading.RLock()
        commit_numbers = [
            int(name[:-5]) for name in self._commits.names() if name.endswith(".json")
        ]
        self._commit_no = max(commit_numbers, default=1) - 1
        self._manifest: dict[str, dict] = {"tables": {}, "state": {}}

    def tables(self) -> list[str]:
        return sorted(self._latest()["tables"])

    def has(self, table: str) -> bool:
        return table in self._latest()["tables"]

    def state(self, key: str, default: Any = None) -> Any:
        """Return the latest committed state value for ``key``."""
        return self._latest()["state"].get(key, default)

    def read(self, table: str) -> DataFrame:
        """Read the table's latest snapshot. Later commits don't affect the returned DataFrame."""
        return self._read(self._entry(table))

    def location(self, table: str) -> str:
        """Return the Parquet path of a single-folder table with no upserts, for other readers."""
        entry = self._entry(table)
        if len(entry["folders"]) > 1 or entry["upserts"]:
            raise ValueError(
                f"{table} spans several folders; read it through the store"
            )
        return f"{self.root}/data/{entry['folders'][0]}"

    def locations(self, table: str) -> list[str]:
        """Return all Parquet folder paths of a table with no pending upserts."""
        entry = self._entry(table)
        if entry["upserts"]:
            raise ValueError(f"{table} has pending upserts; compact it first")
        return [f"{self.root}/data/{folder}" for folder in entry["folders"]]

    def is_plain(self, table: str) -> bool:
        """Return whether the table is a single unpartitioned Parquet folder with no upserts."""
        entry = self._entry(table)
        return len(entry["folders"]) == 1 and not (
            entry["upserts"] or entry["partitioned"]
        )

    def replace(
        self, table: str, df: DataFrame, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored table."""
        self.commit(Replace(table, df, cluster_by))
        return self.read(table)

    def commit(self, *writes: Write, state: Mapping[str, Any] | None = None) -> None:
        """Atomically apply all ``writes`` and record ``state`` (JSON-serializable values)."""
        table_names = [write.table for write in writes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit takes one write per table, got {table_names}")
        entries = run_concurrently(self.spark, self._write, writes)
        with self._lock:
            latest = self._latest()
            manifest = {
                "tables": {**latest["tables"], **dict(zip(table_names, entries))},
                "state": {**latest["state"], **(state or {})},
            }
            manifest_json = json.dumps(manifest)
            self._commits.create_text(
                _commit_file_name(self._commit_no + 1), manifest_json
            )
            self._commit_no, self._manifest = self._commit_no + 1, json.loads(
                manifest_json
            )

    def compact(self, table: str) -> None:
        """Compact a table into one folder without changing its rows or the progress state."""
        self.commit(self._rewrite(table, self._entry(table)))

    def unused_folders(self) -> list[str]:
        """List folders left by overwritten tables and uncommitted writes, for cleanup."""
        entries = self._latest()["tables"].values()
        in_use = {
            name for entry in entries for name in entry["folders"] + entry["upserts"]
        }
        data_folder = Folder(self.spark, f"{self.root}/data")
        return [
            data_folder / name for name in data_folder.names() if name not in in_use
        ]

    def _latest(self) -> dict[str, dict]:
        with self._lock:
            cached_commit_no = self._commit_no
            while self._commits.has(_commit_file_name(self._commit_no + 1)):
                self._commit_no += 1
            if self._commit_no > cached_commit_no:
                self._manifest = json.loads(
                    self._commits.read_text(_commit_file_name(self._commit_no))
                )
            return self._manifest

    def _entry(self, table: str) -> dict:
        entry = self._latest()["tables"].get(table)
        if entry is None:
            raise KeyError(f"no table {table} in {self.root}")
        return entry

    def _read(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        df = self._scan(entry["folders"], schema)
        if entry["partitioned"]:
            df = df.select(*schema.names)
        if not entry["upserts"]:
            return df
        changes = self._scan(
            entry["upserts"], StructType([*schema]).add(_CHANGE_NO_COLUMN, "integer")
        )
        merged = apply_changes(
            df, changes, entry["key"], _CHANGE_NO_COLUMN, entry["hot_keys"]
        )
        return merged.drop(_CHANGE_NO_COLUMN)

    def _write(self, write: Write) -> dict:
        """Write the data files for ``write`` and return the table's new manifest entry."""
        entry = self._latest()["tables"].get(write.table)
        if isinstance(write, Replace):
            return self._write_whole(write)
        if entry is None:
            return self._write_whole(Replace(write.table, write.rows))
        _validate_write(write, entry)
        if isinstance(write, Upsert):
            return self._write_upsert(write, entry)
        folder = self._write_folder(write.table, write.rows)
        return {**entry, "folders": [*entry["folders"], folder]}

    def _write_whole(self, write: Replace) -> dict:
        df = write.rows
        cluster_columns = list(write.cluster_by)
        partition_by = cluster_columns if write.partitioned else []
        if partition_by:
            # Unlike repartitioning, rebalancing splits a skewed partition across tasks.
            df = df.hint("rebalance", *map(F.col, cluster_columns))
        elif cluster_columns:
            df = df.sortWithinPartitions(*cluster_columns)
        return {
            "schema": df.schema.jsonValue(),
            "cluster_by": cluster_columns,
            "partitioned": bool(partition_by),
            "folders": [self._write_folder(write.table, df, partition_by)],
            "upserts": [],
        }

    def _write_upsert(self, write: Upsert, entry: dict) -> dict:
        changes = write.rows.withColumn(
            _CHANGE_NO_COLUMN, F.lit(len(entry["upserts"]) + 1)
        )
        upserts = [*entry["upserts"], self._write_folder(write.table, changes)]
        entry = {
            **entry,
            "upserts": upserts,
            "key": list(write.key),
            "hot_keys": write.hot_keys,
        }
        if len(upserts) > MAX_PENDING_UPSERTS:
            return self._write_whole(self._rewrite(write.table, entry))
        return entry

    def _rewrite(self, table: str, entry: dict) -> Replace:
        return Replace(
            table, self._read(entry), entry["cluster_by"], entry["partitioned"]
        )

    def _write_folder(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{table}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/data/{folder}")
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)


def _validate_write(write: Append | Upsert, entry: dict) -> None:
    """Raise if ``write`` conflicts with the table's schema, pending upserts or partitioning."""
    stored_types = {
        field.name: field.dataType for field in StructType.fromJson(entry["schema"])
    }
    if stored_types != {field.name: field.dataType for field in write.rows.schema}:
        raise ValueError(
            f"rows for {write.table} don't have its columns: {write.rows.dtypes}"
        )
    if entry["upserts"] and (
        isinstance(write, Append) or entry["key"] != list(write.key)
    ):
        raise ValueError(f"{write.table} is maintained by upserts on {entry['key']}")
    if entry["partitioned"] and isinstance(write, Append):
        raise ValueError(
            f"{write.table} is partitioned, so it can only be replaced or upserted"
        )


def _commit_file_name(commit_no: int) -> str:
    return f"{commit_no:010d}.json"
