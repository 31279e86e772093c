"""An extendible hash index of content values, stored as Parquet files in a shared folder.

The leading bits of a value's hash key select a *directory* slot, which points to a *bucket*. While
any bucket exceeds its capacity, the directory doubles and the overflowing buckets split on one more
bit; the others are then referenced by multiple slots. Each partition (``owner``) covers a range of
buckets, and therefore of keys. Values with the same key are compared byte for byte, and hash
collisions are resolved by chaining.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import total
from tallyhouse.llm.corpus import CheckpointFn, workspace

KEY_BITS = 63
# Caps the broadcast directory at a million slots. At this depth, buckets may exceed their capacity.
MAX_DEPTH = 20

# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000
_HOT_KEY_ROWS = 100
_BYTES_PER_PARTITION = 128 * 2**20


def hash_key(content: Column, bits: int = KEY_BITS) -> Column:
    """Return a non-negative key whose leading ``bits`` are a hash of the content."""
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(content), 64 - bits), KEY_BITS - bits
    )


def digest(content: Column) -> Column:
    return F.sha2(content, 256)


@dataclass(frozen=True)
class HashIndex:
    """A hash index located at ``path``. It stores digests rather than the content itself."""

    spark: SparkSession
    path: str

    def directory(self) -> DataFrame:
        """Read each ``slot`` with its ``bucket`` (the bucket's first slot) and ``local_depth``."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def buckets(self) -> DataFrame:
        """Read each ``bucket`` and ``key`` with its collision ``chain``.

        A chain has one (digest, first, copies) entry per distinct content value.
        """
        return self.spark.read.parquet(f"{self.path}/buckets")

    def build(
        self, contents: DataFrame, sizes: DataFrame, bucket_capacity: int
    ) -> None:
        """Index ``contents`` (key, content, rank), recording each value's count and minimum rank.

        ``sizes`` (key, n_bytes) describes the same rows and is cheap to read. The directory is
        built from it, so that the contents are read and shuffled only once.
        """
        with workspace(self.spark) as checkpoint:
            stats = checkpoint(
                sizes.groupBy("key").agg(F.count("*").alias("n"), _sum("n_bytes"))
            )
            n_keys, n_bytes = stats.agg(F.count("*"), total("n_bytes")).first()
            directory = _grow_directory(stats, n_keys, bucket_capacity, checkpoint)
            directory.write.parquet(f"{self.path}/directory")

            parallelism = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            n_partitions = max(parallelism, math.ceil(n_bytes / _BYTES_PER_PARTITION))
            hot_keys = (
                stats.filter(F.col("n") > _HOT_KEY_ROWS)
                .orderBy(F.desc("n"))
                .limit(_MAX_HOT_KEYS)
            )
            self._chains(contents, hot_keys, n_partitions).write.parquet(
                f"{self.path}/buckets"
            )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add the matching index ``entry`` to ``df`` (key, digest, ...), or null if there is none.

        The digest is only used to select an entry within a chain. If two different values in a
        chain share that digest, the lookup fails rather than returning an ambiguous match.
        """
        matches = F.filter("chain", lambda entry: entry.digest == F.col("digest"))
        collision = F.raise_error(
            F.concat(F.lit("different contents share the digest "), "digest")
        )
        entry = F.when(F.size(matches) > 1, collision).otherwise(F.get(matches, 0))
        bucketed, _ = self._addressed(df)
        joined = bucketed.join(self.buckets(), ["bucket", "key"], "left")
        return joined.select(*df.columns, entry.alias("entry"))

    def _addressed(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return ``df`` with each key's ``bucket`` added, and the number of directory slots."""
        directory = self.directory().select("slot", "bucket")
        n_slots = directory.count()
        with_slot = df.withColumn("slot", _directory_slot(n_slots.bit_length() - 1))
        return with_slot.join(F.broadcast(directory), "slot").drop("slot"), n_slots

    def _chains(
        self, contents: DataFrame, hot_keys: DataFrame, n_partitions: int
    ) -> DataFrame:
        """Deduplicate the contents within each partition and build the collision chains.

        Hot keys would cause partition skew, so their rows are salted across all partitions and
        pre-aggregated to one row per value. The key's own partition then merges the results.
        """
        bucketed, n_slots = self._addressed(contents)
        n_partitions = min(n_partitions, n_slots)
        partition = F.expr(f"int(bucket * {n_partitions} div {n_slots})")
        salt = F.pmod(F.xxhash64("rank", F.spark_partition_id()), n_partitions).cast(
            "int"
        )
        hot_key_flags = F.broadcast(hot_keys.select("key", F.lit(True).alias("is_hot")))
        pre_aggregated = (
            bucketed.join(hot_key_flags, "key", "left")
            .withColumn("owner", F.when(F.col("is_hot"), salt).otherwise(partition))
            .repartitionById(n_partitions, "owner")
            .groupBy("key", "owner", "bucket", "is_hot", "content")
            .agg(F.min("rank").alias("first"), F.count("*").alias("copies"))
            .withColumn("digest", digest(F.col("content")))
            .withColumns(
                {
                    "owner": partition,
                    "content": F.when(F.col("is_hot"), F.col("content")),
                }
            )
        )
        return (
            pre_aggregated.repartitionById(n_partitions, "owner")
            .groupBy("key", "owner", "bucket", "digest", "content")
            .agg(F.min("first").alias("first"), _sum("copies"))
            .groupBy("key", "owner", "bucket")
            .agg(F.collect_list(F.struct("digest", "first", "copies")).alias("chain"))
            .select("bucket", "key", F.sort_array("chain").alias("chain"))
            .sortWithinPartitions("key")
        )


def _grow_directory(
    keys: DataFrame, n_keys: int, capacity: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Double the directory until no bucket overflows or ``MAX_DEPTH`` is reached.

    Starts from a depth at which most buckets are still expected to overflow.
    """
    depth = min(MAX_DEPTH, max(1, n_keys // capacity).bit_length() - 1)
    slots = keys.sparkSession.range(2**depth, numPartitions=1)
    directory = slots.select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while depth < MAX_DEPTH:
        # Buckets with a smaller local depth are known to fit, so any that overflows has one slot.
        slot_counts = keys.groupBy(_directory_slot(depth).alias("slot")).count()
        overflowing = checkpoint(slot_counts.filter(F.col("count") > capacity))
        if overflowing.isEmpty():
            break
        directory = directory.join(F.broadcast(overflowing), "slot", "left").select(
            F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"),
            (F.col("local_depth") + F.isnotnull("count").cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    first_slot = F.expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    return directory.withColumn("bucket", first_slot)


def _directory_slot(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth)


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
