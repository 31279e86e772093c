"""Salting for skewed data, where one key, such as a marketplace account, dominates a table.

Adaptive query execution can't split a skewed partition when the other side of the join comes
directly from an aggregation, as lookups usually do. This module detects hot keys by sampling and
salts them instead. Which keys are classified as hot affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, deterministic_uniform

# Session config: the target number of rows per slice (salt bucket) of a hot key.
ROWS_PER_SLICE_SETTING = "spark.tallyhouse.skew.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 10_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 65_536

SLICE_COUNT_COLUMN = "_slices"
SALT_COLUMN = "_salt"

_SAMPLED_ROWS_PER_SLICE = 10


def hot_keys(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return keys that need multiple slices, with slice counts and ``aggregates`` over the sample.

    The result has at most ``MAX_HOT_KEYS`` rows and is marked for broadcast. Sampling depends only
    on the row values, so every evaluation and retry produces the same keys.
    """
    setting = df.sparkSession.conf.get(
        ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
    )
    rows_per_slice = int(setting)
    sampled_per_slice = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    slice_count = F.expr(f"least(count(*) div {sampled_per_slice}, {MAX_SLICES})")
    return F.broadcast(
        df.filter(
            deterministic_uniform(df.columns, "hot keys")
            < sampled_per_slice / rows_per_slice
        )
        .groupBy(*key)
        .agg(slice_count.alias(SLICE_COUNT_COLUMN), *aggregates)
        .filter(f"{SLICE_COUNT_COLUMN} > 1")
        .orderBy(F.desc(SLICE_COUNT_COLUMN), *key)
        .limit(MAX_HOT_KEYS)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    )


def add_join_salt(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both DataFrames so that a join on key and salt is not skewed.

    Rows of a hot key are distributed across its slices by a hash of their values, so deduplicate
    them first. That key's lookup rows are replicated to every slice. Rows with a null key never
    match and are always distributed across slices.
    """
    key = list(key)
    hot_keys_df = hot_keys(df, key)
    has_null_key = any_of(F.isnull(name) for name in key)
    slice_count = F.coalesce(
        SLICE_COUNT_COLUMN, F.when(has_null_key, MAX_SLICES), F.lit(1)
    )
    salted_df = df.join(hot_keys_df, key, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), slice_count).alias(SALT_COLUMN)
    )
    salts = F.expr(
        f"explode(sequence(0, coalesce({SLICE_COUNT_COLUMN}, 1) - 1)) AS {SALT_COLUMN}"
    )
    non_null_lookup = lookup.dropna(subset=key)
    return salted_df, non_null_lookup.join(hot_keys_df, key, "left").select(
        *lookup.columns, salts
    )
