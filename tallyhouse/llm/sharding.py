"""Sharding by a two-pass external shuffle, using only DataFrame functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. In the second,
one task per bucket applies a Fisher-Yates shuffle and writes the result. The concatenated buckets
form a uniformly random permutation of all records, which is split into shards of equal row count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.scatter import assign_buckets

# Estimated bytes of memory per record, excluding its text. Also bounds a bucket's row count.
_RECORD_OVERHEAD = 256


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = 24,
    seed: int = 0,
    bucket_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to the new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition. Reading its files in name order gives rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    sorted_rows = shuffled.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = 24, seed: int = 0, bucket_bytes: int = 64 * 2**20
) -> DataFrame:
    """Return ``docs`` with each row's ``shard`` and its position in that shard, ``slot``.

    Slots are contiguous from 0, and shard row counts differ by at most one. The order depends on
    the rows and the parameters, not on how the input is partitioned.

    Nulls, empty texts and duplicate rows are all kept, and each gets its own slot. A text larger
    than a bucket is not split. Input columns named ``shard`` or ``slot`` are replaced. Empty input
    returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    records, n_buckets = assign_buckets(
        docs.drop("shard", "slot").select(F.struct("*").alias("record")),
        by=["record.doc_id", "record.text"],
        size=F.octet_length(text_or_empty("record.text")) + _RECORD_OVERHEAD,
        bucket_size=bucket_bytes,
        min_buckets=n_shards,
        seed=seed,
    )
    # One row per bucket. Each permutation is computed in the task that processes that bucket.
    buckets = (
        records.groupBy("bucket")
        .count()
        .withColumn(
            "rows_before",
            F.sum("count").over(Window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("all_rows", F.sum("count").over(Window.partitionBy()))
        .repartitionById(n_buckets, "bucket")
        .withColumn(
            "places", fisher_yates(F.col("count"), F.xxhash64(F.lit(seed), "bucket"))
        )
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "record.doc_id", F.xxhash64(F.col("record").cast("string"))
    )
    position = F.col("rows_before") + F.element_at("places", F.col("number"))
    shard_start = F.expr(f"(shard * all_rows + {n_shards - 1}) div {n_shards}")
    return (
        records.repartitionById(n_buckets, "bucket")
        .withColumn("number", F.row_number().over(bucket_window))
        .join(buckets.hint("merge"), "bucket")
        .select("record", "all_rows", position.alias("position"))
        .withColumn("shard", F.expr(f"int(position * {n_shards} div all_rows)"))
        .select("record.*", (F.col("position") - shard_start).alias("slot"), "shard")
    )


def swap_index(step: Column, seed: Column) -> Column:
    """Return the index, from 0 to ``step`` inclusive, to swap with at this step of the shuffle."""
    return F.pmod(F.xxhash64(seed, step.cast("long")), step + 1)


def fisher_yates(n: Column, seed: Column) -> Column:
    """Return the final positions of ``n`` items, where step i swaps index i with ``swap_index``.

    Spark arrays are immutable, so replaying the swaps would be O(n^2). Each item is traced instead.
    Step i moves item i to its swap index. It stays there until a later step j selects that index,
    then moves to index j, and so on. Sorting the index accesses gives each move, and pointer
    doubling finds the end of each chain of moves, in O(n log n).
    """
    n = n.cast("long")
    steps = F.sequence(F.lit(0), n - 1)

    def decode_position(access: Column) -> Column:
        return F.call_function("div", access, n)

    def build_moves(sorted_accesses: Column) -> Column:
        def build_move(access: Column, index: Column) -> Column:
            next_access = F.get(sorted_accesses, index + 1)
            return F.struct(
                (access % n).alias("step"),
                decode_position(access).alias("place"),
                F.when(
                    decode_position(next_access) == decode_position(access),
                    next_access % n,
                ).alias("next_step"),
            )

        return F.transform(sorted_accesses, build_move)

    def resolve_positions(moves: Column) -> Column:
        own_index_moves = F.filter(moves, lambda move: move.place == move.step)
        chain_ends = F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(n))),
            F.transform(
                own_index_moves, lambda move: F.coalesce(move.next_step, move.place)
            ),
            lambda pointers, _: F.transform(
                pointers, lambda position: pointers[position]
            ),
        )
        swaps = F.filter(moves, lambda move: move.place == swap_index(move.step, seed))
        return _bind_once(
            chain_ends,
            lambda ends: F.transform(
                F.sort_array(swaps),
                lambda move: F.coalesce(ends[move.next_step], move.place),
            ),
        )

    # An access is encoded as position * n + step. Each step accesses its swap index and its own.
    accesses = F.array_union(
        F.transform(steps, lambda step: swap_index(step, seed) * n + step),
        F.transform(steps, lambda step: step * n + step),
    )
    return _bind_once(
        _bind_once(F.sort_array(accesses), build_moves), resolve_positions
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]
