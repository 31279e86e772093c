"""Substring deduplication using longest-previous-factor arrays over a partitioned suffix array.

1. Split texts into fragments by minimizer and count minimizers across the corpus. A fragment whose
   minimizer occurs only once cannot have a match and is filtered out.
2. Shuffle the remaining fragments by minimizer, so suffixes with the same prefix are colocated.
3. Build a suffix array per partition. The nearest suffix from an earlier document on either side
   gives each suffix's longest earlier match. Mark the matches that are long enough.
4. Join the markers back to the texts and remove the bytes they cover.

Even a passage found in a third of the corpus causes no partition skew: each block emits a distinct
fragment only once, and the fragments of a hot minimizer are partitioned by individual window.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    unpack_binary,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, Block, Blocks, BlockFrequencies
from tallyhouse.llm.fragments import WORD_BYTES, Fragments, WindowedTexts
from tallyhouse.llm.suffix_arrays import longest_previous_factors

_PARTS_PER_BLOCK = 4

# A marker flags ``count`` windows from ``start`` in a block as occurring in an earlier document.
# If it has a ``source``, they instead inherit the flags of the windows starting at that offset.
_NO_SOURCE = -1
_MARKER_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "start": pa.int32(),
        "count": pa.int32(),
        "source": pa.int32(),
    }
)
# A row with null ``bytes`` is a marker created within its block and is passed through unchanged.
_FRAGMENT_SCHEMA = pa.schema(
    [
        *_MARKER_SCHEMA,
        ("part", pa.int32()),
        ("rank", pa.int64()),
        ("bytes", pa.binary()),
    ]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id, so the first occurrence is kept. Matches are found on the original input and never
    span documents. A span boundary may split a character, which is why ``kept`` is binary.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Rows with the same id are not deduplicated against each other, nor are
    repeats within a text. Null ids sort last. Other columns are ignored, and empty input returns no
    rows. ``block_bytes`` affects performance only, never the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    blocks = Blocks.of(docs, block_bytes)
    n_cells = blocks.count
    n_partitions = blocks.count * _PARTS_PER_BLOCK
    # Above this frequency level, a single minimizer's windows could fill an entire partition.
    hot_level = math.log2(block_bytes / _PARTS_PER_BLOCK / min_bytes)

    def emit_fragments(block: Block, key_frequencies: pa.Table) -> pa.Table:
        return _extract_candidate_fragments(
            block,
            BlockFrequencies(key_frequencies, n_cells),
            min_bytes,
            hot_level,
            n_partitions,
        )

    def mark_duplicates(fragments: pa.Table) -> pa.Table:
        return _marks(fragments, min_bytes)

    key_frequencies = blocks.count_keys(
        lambda texts: WindowedTexts(texts, min_bytes).fragments().keys
    )
    fragments = blocks.receive(key_frequencies, emit_fragments, _FRAGMENT_SCHEMA)
    markers = fragments.groupBy("part").applyInArrow(
        mark_duplicates, from_arrow_schema(_MARKER_SCHEMA)
    )
    return blocks.receive(
        markers,
        lambda block, block_markers: _remove_marked_spans(
            block, block_markers, min_bytes
        ),
        _RESULT_SCHEMA,
    )


def _extract_candidate_fragments(
    block: Block,
    frequencies: BlockFrequencies,
    window_size: int,
    hot_level: float,
    n_partitions: int,
) -> pa.Table:
    """Return the block's distinct fragments that may have a match, plus markers for duplicates."""
    texts = WindowedTexts(block.texts, window_size)
    offsets = lengths_to_offsets(pc.binary_length(block.texts).to_numpy())
    text_ranks = block.ranks[block.first_rows]

    def get_ranks(fragments: Fragments) -> np.ndarray:
        return text_ranks[np.searchsorted(offsets, fragments.starts, "right") - 1]

    def build_table(
        fragments: Fragments, keys: np.ndarray, sources: np.ndarray, *extra_columns
    ) -> pa.Table:
        block_ids = np.full(len(keys), block.number)
        partition_ids = (keys * HASH_MULTIPLIER >> 32) % n_partitions
        columns = [
            block_ids,
            fragments.starts,
            fragments.counts,
            sources,
            partition_ids,
            *extra_columns,
        ]
        return pa.table(columns, schema=_FRAGMENT_SCHEMA)

    def serialize(fragments: Fragments) -> pa.Table:
        sources = np.full(len(fragments.keys), _NO_SOURCE)
        content = texts.bytes_of(fragments)
        return build_table(
            fragments, fragments.keys, sources, get_ranks(fragments), content
        )

    def deduplicate(fragments: Fragments) -> tuple[Fragments, pa.Table]:
        """Return each fragment's first occurrence (smallest id), and markers for its duplicates."""
        _, codes = dictionary_encode(texts.bytes_of(fragments))
        distinct = fragments[np.unique(codes, return_index=True)[1]]
        is_duplicate = distinct.starts[codes] != fragments.starts
        duplicates = fragments[is_duplicate]
        originals = distinct[codes[is_duplicate]]
        sources = np.where(
            get_ranks(duplicates) > get_ranks(originals), _NO_SOURCE, originals.starts
        )
        salt_keys = (duplicates.starts + block.number).view(np.uint64)
        return distinct, build_table(
            duplicates, salt_keys, sources, *[pa.nulls(len(sources))] * 2
        )

    fragments = texts.fragments()
    fragments, fragment_markers = deduplicate(
        fragments[frequencies.levels(fragments.keys) > 0]
    )
    is_hot = frequencies.levels(fragments.keys) > hot_level
    windows, window_markers = deduplicate(texts.single_windows(fragments[is_hot]))
    tables = [
        serialize(fragments[~is_hot]),
        serialize(windows),
        fragment_markers,
        window_markers,
    ]
    return pa.concat_tables(tables).combine_chunks()


def _marks(partition: pa.Table, window_size: int) -> pa.Table:
    """Return markers for the runs of windows in one partition that occur in an earlier document."""
    has_bytes = pc.is_valid(partition["bytes"])
    passthrough = partition.filter(pc.invert(has_bytes))
    fragments = partition.filter(has_bytes)
    passthrough = passthrough.select(_MARKER_SCHEMA.names).cast(_MARKER_SCHEMA)
    if not len(fragments):
        return passthrough
    data, offsets = unpack_binary(fragments["bytes"].combine_chunks())
    counts = fragments["count"].to_numpy()
    suffixes = concat_ranges(offsets[:-1], counts)
    parent_indices = lengths_to_parent_indices(counts)
    ranks = fragments["rank"].to_numpy()[parent_indices]
    is_duplicate = (
        longest_previous_factors(
            data, suffixes, ranks, window_size, at_least=window_size
        )
        > 0
    )

    run_starts, run_ends = _find_runs(suffixes[is_duplicate], max_step=1)
    fragment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts = (
        fragments["start"].to_numpy()[fragment_indices]
        + run_starts
        - offsets[fragment_indices]
    )
    sources = np.full(len(starts), _NO_SOURCE)
    columns = [
        fragments["bucket"].take(fragment_indices),
        starts,
        run_ends - run_starts + 1,
        sources,
    ]
    return pa.concat_tables(
        [passthrough, pa.table(columns, schema=_MARKER_SCHEMA)]
    ).combine_chunks()


def _remove_marked_spans(block: Block, markers: pa.Table, window_size: int) -> pa.Table:
    texts = block.texts.to_pylist()
    offsets = lengths_to_offsets([len(text) for text in texts])
    duplicate_window_mask = _find_duplicate_windows(markers, offsets[-1])
    duplicate_row_mask = block.ranks > block.ranks[block.first_rows][block.text_of_row]

    sizes, removed_spans, kept_bytes = [], [], []
    for index, is_duplicate in zip(
        block.text_of_row.tolist(), duplicate_row_mask.tolist()
    ):
        text = texts[index]
        if is_duplicate and len(text) >= window_size:
            starts, ends = [0], [len(text)]
        else:
            positions = np.flatnonzero(
                duplicate_window_mask[offsets[index] : offsets[index + 1]]
            )
            run_starts, run_ends = _find_runs(positions, max_step=window_size)
            starts, ends = run_starts.tolist(), (run_ends + window_size).tolist()
        sizes.append(len(text))
        removed_spans.append(list(zip(starts, ends)))
        kept_bytes.append(
            b"".join(text[end:start] for end, start in zip([0, *ends], [*starts, None]))
        )
    return pa.table(
        [block.rows["doc_id"], sizes, removed_spans, kept_bytes], schema=_RESULT_SCHEMA
    )


def _find_duplicate_windows(markers: pa.Table, size: int) -> np.ndarray:
    starts, counts, sources = (
        markers[name].to_numpy() for name in ("start", "count", "source")
    )
    is_direct = sources == _NO_SOURCE
    is_duplicate = np.zeros(size, bool)
    is_duplicate[concat_ranges(starts[is_direct], counts[is_direct])] = True
    copies, originals = (
        concat_ranges(positions[~is_direct], counts[~is_direct])
        for positions in (starts, sources)
    )
    # Propagate twice: a fragment's source may consist of single windows with their own sources.
    for _ in range(2):
        is_duplicate[copies] = is_duplicate[originals]
    return is_duplicate


def _find_runs(positions: np.ndarray, max_step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of each run of sorted ``positions`` at most ``max_step`` apart."""
    if not len(positions):
        return positions, positions
    gaps = np.flatnonzero(np.diff(positions) > max_step)
    return positions[np.append(0, gaps + 1)], positions[np.append(gaps, -1)]
