"""Lookup joins for large tables: a broadcast join if the lookup is small, else a salted join."""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import SALT_COLUMN, add_join_salt
from tallyhouse.session import materialize
from tallyhouse.sources.folders import parquet_row_counts

# Session config: the maximum on-disk size, in bytes, of a broadcast lookup.
MAX_BROADCAST_SETTING = "spark.tallyhouse.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 10 * 2**20
# Parquet can compress hundreds of keys into a byte, so a size limit alone is not enough.
MAX_BROADCAST_ROWS = 2_000_000

_CSV_FILE = re.compile(r"\.csv(/[^/]*)?$")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, without triggering a Spark job.

    Size and row count are both estimated from the input files, assuming that filters and
    aggregations remove no rows.
    """
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    if int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > int(
        max_bytes
    ):
        return False
    files = [uri for uri in df.inputFiles() if not _CSV_FILE.search(uri)]
    cumulative_counts = accumulate(parquet_row_counts(df.sparkSession, files))
    return all(row_count <= MAX_BROADCAST_ROWS for row_count in cumulative_counts)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup``, which has few rows per key.

    ``how`` must be left, inner, left_semi or left_anti.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(lookup):
        joined = rows.join(F.broadcast(lookup), key, how)
    else:
        salted_rows, salted_lookup = add_join_salt(rows, lookup, key)
        joined = salted_rows.join(salted_lookup, [*key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )
    lookup_cols = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*rows.columns, *lookup_cols)


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, usual: Column
) -> DataFrame:
    """Left join to a lookup of one value per key, where most keys map to the ``usual`` value.

    Keys with a different or missing value are found first, using only the key column. If they can
    be broadcast, the full rows are never shuffled. ``usual`` affects performance, not the result.
    """
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, key)
    (name,) = lookup.drop(key).columns
    key_values = rows.select(key).dropna().distinct().join(lookup, key, "left")
    overrides = key_values.withColumn(
        "_unusual", ~F.col(name).eqNullSafe(usual)
    ).filter("_unusual")
    value = F.when(F.isnotnull(key) & F.isnull("_unusual"), usual).otherwise(
        F.col(name)
    )
    return lookup_join(rows, materialize(overrides), key).select(
        *rows.columns, value.alias(name)
    )


def optional_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a ``lookup`` grouped by ``key``, for views whose queries may not need it.

    Catalyst eliminates the join if no lookup column is used, which it can't do with a salted join.
    Otherwise, the rebalance hint separates the join from the aggregation so that adaptive query
    execution can split skewed partitions.
    """
    return rows.join(lookup.hint("rebalance"), key, "left")


def prefilter_by_keys(rows: DataFrame, key_source: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``key_source`` to reduce the shuffle in a later join.

    This is best effort: non-matching rows are dropped at the scan if the keys can be broadcast.
    Otherwise, ``rows`` is returned unfiltered.
    """
    keys = key_source.select(key)
    if not fits_broadcast(keys):
        return rows
    return rows.join(F.broadcast(keys), key, "left_semi").select(*rows.columns)


def flag_known_keys(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``parents``."""
    keys = parents.select(key, F.lit(True).alias(flag_col))
    parent_keys = (
        keys if fits_broadcast(keys) else prefilter_by_keys(keys, rows, key)
    ).distinct()
    return lookup_join(rows, parent_keys, key).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def find_orphans(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null key is missing from ``parents``.

    If the parent keys are too large to broadcast, missing keys are found first, using only the key
    columns. There are usually few, in which case the full rows are scanned but never shuffled.
    """
    children = rows.dropna(subset=key)
    parent_keys = parents.select(key).distinct()
    if fits_broadcast(parent_keys):
        return lookup_join(children, parent_keys, key, "left_anti")
    missing_keys = materialize(
        children.select(key).distinct().join(parent_keys, key, "left_anti")
    )
    return lookup_join(children, missing_keys, key, "left_semi")
