"""Staging layer: one typed view per raw table. Only exact duplicate rows are removed."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.columns import blank_to_null
from tallyhouse.functions.dates import Calendar, wall_clock
from tallyhouse.functions.parsing import parse_date_or_fail, parse_or_fail_sql
from tallyhouse.models.dimensions import CUSTOMER_HISTORY
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.policy import FIRST_LOAD_AT
from tallyhouse.session import spooled
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import DELIVERIES, RAW_SCHEMAS, date_column


def parse_date_column(df: DataFrame, date_range: Calendar | None = None) -> DataFrame:
    """Parse the table's date column from a string. An invalid date fails the job.

    If given, ``date_range`` filters the rows. ISO dates sort lexicographically, so a cheap string
    comparison handles most rows. The rest are parsed before being filtered out, so an invalid date
    is never silently dropped.
    """
    date_col = date_column(df.schema)
    parsed_date = parse_date_or_fail(date_col)
    if date_range:
        in_string_range = df[date_col].between(
            str(date_range.first_day), str(date_range.last_day)
        )
        df = df.filter(in_string_range | date_range.covers(parsed_date))
    return df.withColumn(date_col, parsed_date)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows.

    Differing rows that share an id are all kept, since picking one would hide the conflict from the
    uniqueness control. Duplicates are combined map-side, and shuffling on all columns avoids skew.
    """
    return rows.distinct()


@contextmanager
def spooled_without_replays(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a spooled copy of ``deduplicate_rows(rows)``, shuffling as little data as possible.

    Duplicate rows share a ``key``, so duplicate keys are found first, using only that column. If
    they can be broadcast, only rows with a duplicate or null key are shuffled in full.
    """
    key_counts = rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("_copies"))
    with spooled(key_counts.filter("_copies > 1")) as duplicate_keys:
        if fits_broadcast(duplicate_keys):
            joined = rows.join(F.broadcast(duplicate_keys), key, "left")
            is_unique = F.isnotnull(key) & F.isnull("_copies")
            unique = joined.filter(is_unique).select(*rows.columns)
            deduped = unique.union(
                deduplicate_rows(joined.filter(~is_unique).select(*rows.columns))
            )
        else:
            deduped = deduplicate_rows(rows)
        with spooled(deduped) as spooled_df:
            yield spooled_df


class Staging:
    """Staging views over an input directory. ``options`` are passed to ``Inputs``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        with_deliveries: bool = False,
        **options: Any,
    ) -> None:
        self.inputs = Inputs(spark, str(path), with_deliveries, **options)

    def geo(self) -> DataFrame:
        return self.inputs.read("raw_geo").withColumn("state", blank_to_null("state"))

    def channels(self) -> DataFrame:
        return self.inputs.read("raw_channels")

    def products(self) -> DataFrame:
        return self.inputs.read("raw_products")

    def customers(self, date_range: Calendar | None = None) -> DataFrame:
        return self.as_received("raw_customers", date_range)

    def orders(self, date_range: Calendar | None = None) -> DataFrame:
        return deduplicate_rows(self.as_received("raw_orders", date_range))

    def events(self, date_range: Calendar | None = None) -> DataFrame:
        return deduplicate_rows(self.as_received("raw_subscription_events", date_range))

    def claims(self, date_range: Calendar | None = None) -> DataFrame:
        return self.as_received("raw_returns_warranty", date_range)

    def as_received(self, table: str, date_range: Calendar | None = None) -> DataFrame:
        """Read an input table and parse its date column, without deduplicating."""
        return parse_date_column(self.inputs.read(table), date_range)

    def views(self) -> dict[str, DataFrame]:
        """Return all seven staging views, keyed by name."""
        return {
            "stg_geo": self.geo(),
            "stg_channels": self.channels(),
            "stg_products": self.products(),
            "stg_customers": self.customers(),
            "stg_orders": self.orders(),
            "stg_subscription_events": self.events(),
            "stg_returns_warranty": self.claims(),
        }

    def view_definitions(self) -> dict[str, str]:
        """Return the staging views as SQL over the input files, for registration in a catalog."""
        definitions = {}
        for table, schema in RAW_SCHEMAS.items():
            col_exprs = {"state": "nullif(state, '')"}
            if date_col := date_column(schema):
                col_exprs[date_col] = parse_or_fail_sql(date_col, DateType())
            columns = ", ".join(
                f"{col_exprs.get(name, name)} AS {name}" for name in schema.names
            )
            select = "SELECT DISTINCT" if table in DELIVERIES else "SELECT"
            source = self.inputs.read_sql(table)
            definitions[table.replace("raw_", "stg_")] = (
                f"{select} {columns} FROM ({source})"
            )
        return definitions

    def customer_file_records(self, as_of: datetime = FIRST_LOAD_AT) -> DataFrame:
        """Return the customer file as a single load of history records, valid from ``as_of``."""
        snapshot = self.inputs.read("raw_customers").withColumn(
            "valid_from", wall_clock(as_of)
        )
        return snapshot.select(*CUSTOMER_HISTORY.record_columns)

    def customer_records(self, file_as_of: datetime = FIRST_LOAD_AT) -> DataFrame:
        """Return history records from the customer file and any subsequent extracts."""
        records = self.customer_file_records(file_as_of)
        if not self.inputs.has("customer_extracts"):
            return records
        return records.union(
            deduplicate_rows(
                extracts_to_history_records(self.inputs.read("customer_extracts"))
            )
        )


def extracts_to_history_records(extracts: DataFrame) -> DataFrame:
    """Convert rows from subsequent customer extracts to history records."""
    renamed = extracts.withColumnRenamed("extracted_at", "valid_from")
    return renamed.select(*CUSTOMER_HISTORY.record_columns)
