"""Partition a corpus into size-limited blocks and count text-derived keys across all blocks.

Each text has hundreds of shingles or minimizers, most of which occur only once. Counting them as
rows would shuffle many times the size of the corpus. Instead, each block pre-aggregates its keys
and sends them in packets, at about four bytes per key, to hash partitions called *cells*. Each cell
sums the counts and returns the keys that occur more than once. This limits skew, since even a hot
key is sent only once per block.

Keys are truncated to a cell ID plus 32 bits, and colliding keys are counted together. A count may
therefore be an overestimate, but it is consistent across lookups, and a count of 1 guarantees that
the key is unique.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    dictionary_encode,
    lengths_to_offsets,
    pack_binary,
    find_run_starts,
    unpack_binary,
)
from tallyhouse.llm.corpus import select_keyed_text
from tallyhouse.llm.scatter import assign_buckets

# A task needs about 30 times this much memory. Larger blocks produce fewer, larger packets.
BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD = 64
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "cell": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


class Block:
    """Task-local view of one block. Its layout does not depend on input row order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["bucket"][0].as_py()
        # Distinct texts ordered by their smallest doc_id, and each row's index into them.
        self.texts, self.text_of_row = dictionary_encode(
            self.rows["text"].combine_chunks()
        )
        self.first_rows = np.unique(self.text_of_row, return_index=True)[1]
        # Rank by doc_id, nulls last.
        self.ranks = pc.fill_null(
            self.rows["doc_id"], np.iinfo(np.int64).max
        ).to_numpy()


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks.

    Identical texts go to the same block unless they would make it too large.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        texts = select_keyed_text(docs).select(
            "document.doc_id", "document.text_hash", F.col("text").cast("binary")
        )
        row_bytes = F.octet_length("text") + _ROW_OVERHEAD
        return cls(*assign_buckets(texts, ["text"], row_bytes, block_bytes))

    def count_keys(self, key_fn: Callable[[pa.BinaryArray], np.ndarray]) -> DataFrame:
        """Count the 64-bit keys of each block's distinct texts, as input to ``BlockFrequencies``."""
        n_cells = self.count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block = Block(rows)
            keys, counts = np.unique(
                _compact_keys(key_fn(block.texts), n_cells), return_counts=True
            )
            starts = find_run_starts(keys >> 32)
            offsets = np.append(starts, len(keys))
            packed = [
                pack_binary(values.astype(np.uint32), offsets)
                for values in (keys, counts)
            ]
            block_ids = np.full(len(starts), block.number, np.int32)
            return pa.table(
                [block_ids, keys[starts] >> 32, *packed], schema=_MESSAGE_SCHEMA
            )

        packets = self.rows.groupBy("bucket").applyInArrow(
            count_block_keys, from_arrow_schema(_MESSAGE_SCHEMA)
        )
        return packets.groupBy("cell").applyInArrow(
            _aggregate_key_counts, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def receive(
        self,
        messages: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` by ``bucket`` and apply ``block_fn`` to each group.

        Within a query, Spark reuses a single shuffle of the texts for all passes over the blocks.
        """

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return block_fn(Block(rows), block_messages)

        cogrouped = self.rows.groupBy("bucket").cogroup(messages.groupBy("bucket"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


class BlockFrequencies:
    """Lookup of corpus-wide frequencies for the keys in one block."""

    def __init__(self, key_counts: pa.Table, n_cells: int) -> None:
        key_counts = key_counts.sort_by("cell")
        low_bits, offsets = unpack_binary(
            key_counts["keys"].combine_chunks(), np.uint32
        )
        cells = np.repeat(key_counts["cell"].to_numpy(), np.diff(offsets))
        levels, _ = unpack_binary(key_counts["counts"].combine_chunks())
        self._n_cells = n_cells
        self._keys = np.append(cells << 32 | low_bits, np.iinfo(np.int64).max)
        self._levels = np.append(levels, np.uint8(0))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return ``ceil(log2(count))`` for each key, which is 0 for a unique key."""
        keys = _compact_keys(keys, self._n_cells)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._levels[indices], 0)


def _compact_keys(keys: np.ndarray, n_cells: int) -> np.ndarray:
    """Encode each key as its cell ID (high 32 bits) and a truncated hash (low 32 bits)."""
    hashes = (keys ^ keys >> 32) * HASH_MULTIPLIER
    return ((hashes >> 32) % n_cells << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _aggregate_key_counts(packets: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(packets["keys"].combine_chunks(), np.uint32)
    counts, _ = unpack_binary(packets["counts"].combine_chunks(), np.uint32)
    _, key_index = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_index, counts)[key_index]
    is_duplicate = totals > 1
    levels = np.ceil(np.log2(totals[is_duplicate])).astype(np.uint8)
    offsets = lengths_to_offsets(is_duplicate)[offsets]
    packed = pack_binary(keys[is_duplicate], offsets), pack_binary(levels, offsets)
    key_counts = pa.table(
        [packets["bucket"], packets["cell"], *packed], schema=_MESSAGE_SCHEMA
    )
    return key_counts.filter(np.diff(offsets) > 0)
