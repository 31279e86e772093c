"""Locate, read and validate input tables."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.session import bounded_tasks, run_concurrently
from tallyhouse.sources.csv_files import load_csv, load_csv_sql
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import DELIVERIES, INPUT_SCHEMAS, RAW_SCHEMAS

_FORMATS = ("parquet", "csv")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


@dataclass(frozen=True)
class Inputs:
    """A folder with one file or sub-folder per table, named ``<table>.parquet`` or ``<table>.csv``.

    If ``with_deliveries`` is set, the raw order and event tables include all incremental
    deliveries received so far. Otherwise, they include only the deliveries whose ISO timestamps
    are listed in ``accepted``.

    ``elsewhere`` overrides the folder for individual tables; a value of None excludes the table.
    ``database`` is the catalog namespace in which the raw tables are registered, if any.
    """

    spark: SparkSession
    path: str
    with_deliveries: bool = False
    accepted: Sequence[str] = ()
    elsewhere: Mapping[str, str | None] = field(default_factory=dict)
    database: str | None = None

    def has(self, table: str) -> bool:
        return self._entry(table) is not None

    def location(self, table: str) -> str:
        entry = self._entry(table)
        if entry is None:
            raise FileNotFoundError(
                f"{self.path} holds neither {table}.parquet nor {table}.csv"
            )
        return self._folder(table) / entry

    def is_parquet_folder(self, table: str) -> bool:
        return self.has(table) and self._folder(table).has_folder(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema."""
        location = self.location(table)
        schema = INPUT_SCHEMAS[table]
        if location.endswith(".csv"):
            df = load_csv(self.spark, location, schema)
        else:
            df = self.spark.read.schema(schema).parquet(location)
        if delivery_filter := self._delivered_to(table):
            deliveries_df = self.read(DELIVERIES[table]).filter(delivery_filter)
            df = df.unionByName(deliveries_df.drop("delivered_at"))
        return df

    def read_sql(self, table: str) -> str:
        """Return a session-independent SQL query equivalent to ``read``."""
        location = Folder(self.spark, self.location(table)).uri()
        schema = INPUT_SCHEMAS[table]
        select_prefix = f"SELECT {', '.join(schema.names)} FROM"
        if self.database and table in RAW_SCHEMAS:
            query = f"{select_prefix} {self.database}.{table}"
        elif location.endswith(".csv"):
            query = load_csv_sql(location, schema)
        else:
            query = f"{select_prefix} parquet.{quote_identifier(location)}"
        if delivery_filter := self._delivered_to(table):
            query += f" UNION ALL {select_prefix} ({self.read_sql(DELIVERIES[table])}) WHERE {delivery_filter}"
        return query

    def options(self) -> dict:
        """Return JSON-serializable options for recreating these inputs in any session."""
        return {
            "path": Folder(self.spark, self.path).uri(),
            "with_deliveries": self.with_deliveries,
            "accepted": list(self.accepted),
            "database": self.database,
            "elsewhere": {
                table: path and self._folder(table).uri()
                for table, path in self.elsewhere.items()
            },
        }

    def verify(self, tables: Iterable[str]) -> None:
        """Validate the tables' files against their declared schemas before processing starts.

        A declared column missing from a Parquet file would otherwise be read as all nulls. CSV
        headers are validated by the reader itself.
        """
        run_concurrently(self.spark, self._verify_table, tables)

    def signature(self, tables: Iterable[str] = INPUT_SCHEMAS) -> dict[str, list[int]]:
        """Return a fingerprint for detecting added, replaced or removed files in ``tables``."""
        entries = ((table, self._entry(table)) for table in tables)
        return {
            entry: self._folder(table).signature(entry)
            for table, entry in entries
            if entry
        }

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the raw tables, customer extracts and deliveries."""
        signatures = self.signature(
            [*RAW_SCHEMAS, "customer_extracts", *DELIVERIES.values()]
        )
        return sum(size for _, size, _ in signatures.values())

    def bounded_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that sizes Spark tasks for these inputs."""
        return bounded_tasks(self.spark, self.stored_bytes())

    @cached_property
    def _folders(self) -> dict[str, Folder]:
        paths = filter(None, [self.path, *self.elsewhere.values()])
        return {path: Folder(self.spark, path) for path in paths}

    def _folder(self, table: str) -> Folder | None:
        return self._folders.get(self.elsewhere.get(table, self.path))

    def _entry(self, table: str) -> str | None:
        folder = self._folder(table)
        candidates = (f"{table}.{suffix}" for suffix in _FORMATS)
        return folder and next(filter(folder.has, candidates), None)

    def _delivered_to(self, table: str) -> str | None:
        """Return the SQL predicate selecting the deliveries to include in ``table``, if any."""
        if table not in DELIVERIES or not (self.with_deliveries or self.accepted):
            return None
        timestamp_literals = ", ".join(
            f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in self.accepted
        )
        return (
            "true"
            if self.with_deliveries
            else f"delivered_at IN ({timestamp_literals})"
        )

    def _verify_table(self, table: str) -> None:
        location = self.location(table)
        if location.endswith(".csv"):
            return
        actual_types = dict(self.spark.read.parquet(location).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[table]
        }
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in expected_types.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
