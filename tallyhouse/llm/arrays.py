"""Helpers for processing Arrow batches in UDFs. Lists are stored as flat values plus offsets."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.corpus import text_or_empty

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio. It is odd and mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    text: ColumnOrName,
    batch_fn: Callable[[pa.StringArray], Iterable[pa.Array]],
    result_type: pa.DataType,
    batch_bytes: int,
) -> Column:
    """Apply ``batch_fn`` to size-limited batches of a text column using an Arrow UDF.

    ``batch_fn`` yields one or more arrays per batch. Texts are never split, so a batch can exceed
    ``batch_bytes`` by at most one text. Nulls are passed as empty strings, and invalid UTF-8 bytes
    as replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in split_by_weight(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield from batch_fn(texts[start:stop].cast(pa.string()))

    udf = F.arrow_udf(process_batches, from_arrow_type(result_type))
    return udf(F.make_valid_utf8(text_or_empty(text)))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each weighing at most ``limit`` plus its last item."""
    batch_ids = lengths_to_offsets(weights)[:-1] // limit
    return pairwise([*find_run_starts(batch_ids).tolist(), len(weights)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order and each input value's dictionary index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric list into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_binary`` output into values and offsets, or strings into bytes and offsets."""
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
