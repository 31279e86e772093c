"""Hash bucketing of rows into evenly sized buckets, with handling for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total

_DUPLICATES_PER_STEP = 1000


def assign_buckets(
    df: DataFrame,
    by: Sequence[str],
    size: Column,
    bucket_size: int,
    min_buckets: int = 1,
    seed: int = 0,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``bucket`` column added, and the number of buckets.

    Buckets are assigned by a seeded hash of ``by``, so task retries are deterministic and rows with
    the same key are colocated. The exception is a hot key, whose rows would fill over half a
    bucket: it is salted across all buckets. There are at most two hot keys per bucket, which
    bounds the list of them embedded in the query plan.
    """
    key_hash = F.xxhash64(F.lit(seed), *by)
    key_stats = df.groupBy(key_hash.alias("draw")).agg(
        F.sum(size).alias("size"), F.count("*").alias("n")
    )
    is_hot = (F.col("n") > 1) & (F.col("size") > bucket_size / 2)
    total_size, hot_hashes = key_stats.agg(
        total("size"), F.collect_list(F.when(is_hot, F.col("draw")))
    ).first()
    n_buckets = max(min_buckets, math.ceil(total_size / bucket_size))

    def with_bucket(subset: DataFrame, hash_col: Column) -> DataFrame:
        return subset.select(
            *df.columns, F.pmod(hash_col, n_buckets).cast("int").alias("bucket")
        )

    if not hot_hashes:
        return with_bucket(df, key_hash), n_buckets
    serialized_row = F.struct(*df.columns).cast("string")
    hot_rows = _number_duplicates(df.filter(key_hash.isin(hot_hashes)), n_buckets)
    salted_rows = with_bucket(hot_rows, F.xxhash64(F.lit(seed), serialized_row, "copy"))
    return (
        with_bucket(df.filter(~key_hash.isin(hot_hashes)), key_hash).unionByName(
            salted_rows
        ),
        n_buckets,
    )


def _number_duplicates(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a ``copy`` index that distinguishes identical rows, splitting large groups across tasks."""
    last_index = F.col("count") - 1
    chunk_start = F.col("first")
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_DUPLICATES_PER_STEP))
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _DUPLICATES_PER_STEP - 1, last_index)
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("first", F.explode(chunk_starts))
        .repartition(n_partitions, F.struct(*df.columns).cast("string"), "first")
        .select(*df.columns, F.explode(copy_indices).alias("copy"))
    )
