"""Access to a stored warehouse's tables, staging views and catalog entries."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.controls.rules import Relations
from tallyhouse.functions.columns import quote_identifier, text_literal
from tallyhouse.models.staging import Staging
from tallyhouse.plans.ledger import LoadLedger
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.store import TableStore

_STAGING_SOURCE = "staging_source"
_RAW_FILES = "raw_files"


def register_temp_views(relations: Relations) -> None:
    """Register each relation as a temporary view in the session. No data is materialized."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


class Warehouse:
    """The namespace at ``target``: stored tables, and staging views over its latest inputs."""

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        self.spark = spark
        self.store = TableStore(spark, target)
        # Tracks the deliveries accepted or rejected since the last full build.
        self.judged = LoadLedger(self.store, "warehouse", "delivered_at")

    def point_staging_at(self, staging: Staging) -> None:
        """Record the staging views' inputs so that any session can recreate the views.

        Called at the start of a full build. The build replaces the facts, so all deliveries are
        reset to pending.
        """
        inputs = staging.inputs
        source_state = {
            _STAGING_SOURCE: inputs.options(),
            _RAW_FILES: inputs.signature(RAW_SCHEMAS),
        }
        self.store.commit(state=source_state | self.judged.cleared())

    def staging_with(self, delivered_at: datetime) -> dict[str, dict]:
        """Return the state to commit with a delivery's fact rows so that staging includes them."""
        source_options = self.staging().inputs.options()
        source_options["accepted"].append(delivered_at.isoformat())
        return {_STAGING_SOURCE: source_options}

    def staging(self) -> Staging:
        source_options = self.store.state(_STAGING_SOURCE)
        if source_options is None:
            raise FileNotFoundError(f"no warehouse has been built in {self.store.root}")
        return Staging(self.spark, **source_options)

    def raw_tables_changed(self) -> bool:
        """Return whether the raw files have changed since the last build read them."""
        return self.staging().inputs.signature(RAW_SCHEMAS) != self.store.state(
            _RAW_FILES
        )

    def relations(self) -> dict[str, DataFrame]:
        """Return the staging views and all stored tables, keyed by name."""
        views = self.staging().views()
        return {
            **views,
            **{name: self.store.read(name) for name in self.store.tables()},
        }

    def register(self, database: str, tables: Iterable[str]) -> None:
        """Register the current versions of ``tables`` in a catalog database for BI tools to query.

        A table stored as one plain Parquet directory becomes an external table. Any other table
        becomes a view over its directories.
        """
        for table in tables:
            uris = [
                Folder(self.spark, location).uri()
                for location in self.store.locations(table)
            ]
            if self.store.is_plain(table):
                self.define_table(
                    database, table, uris[0], self.store.read(table).schema
                )
            else:
                scans = (
                    f"SELECT * FROM parquet.{quote_identifier(uri)}" for uri in uris
                )
                self.define_views(database, {table: " UNION ALL ".join(scans)})

    def define_table(
        self, database: str, name: str, location: str, schema: StructType
    ) -> None:
        """Create an external Parquet table, or update an existing table's location in one step."""
        full_name, table_type = self._catalog_entry(database, name)
        if table_type == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {text_literal(location)}"
            )
            return
        if table_type == "VIEW":
            self.spark.sql(f"DROP VIEW {full_name}")
        self.spark.catalog.createTable(full_name, location, "parquet", schema)

    def define_views(self, database: str, queries: Mapping[str, str]) -> None:
        """Create or replace views in a catalog database so that other sessions can query them."""
        for name, query in queries.items():
            full_name, table_type = self._catalog_entry(database, name)
            # Dropping an external table only removes metadata. Dropping a managed table would
            # delete its files, so let Spark raise an error in that case.
            if table_type == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {full_name}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")

    def _catalog_entry(self, database: str, name: str) -> tuple[str, str | None]:
        """Return the qualified name and table type (None if absent). Creates a missing database."""
        catalog = self.spark.catalog
        full_name = f"{database}.{name}"
        if not catalog.databaseExists(database):
            database_location = text_literal(
                Folder(self.spark, f"{self.store.root}/catalog").uri()
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
            )
        if not catalog.tableExists(full_name):
            return full_name, None
        return full_name, catalog.getTable(full_name).tableType
