"""Split texts into fragments so that identical byte windows can be grouped by key.

A *window* is a fixed-length byte string. Its *minimizer* is the minimum hash of its substrings of
about half that length, so identical windows have the same minimizer. Adjacent windows usually do
too, and a *fragment* is a run of such windows. Because they overlap, a fragment is much smaller
than its windows stored separately.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    unpack_binary,
)

WORD_BYTES = 8

# Number of windows hashed at a time, chosen so that the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class Fragments:
    """Parallel arrays holding each fragment's start offset, window count and partition key."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Fragments":
        return Fragments(self.starts[index], self.counts[index], self.keys[index])


class WindowedTexts:
    """Sliding windows over concatenated texts. Windows never cross a text boundary."""

    def __init__(self, texts: pa.BinaryArray, window: int) -> None:
        data, self._offsets = unpack_binary(texts)
        self._window = window
        self._gram = max(1, window // 2 // WORD_BYTES) * WORD_BYTES
        self._grams_per_window = window - self._gram + 1
        self._data = np.concatenate([data, np.zeros(2 * window, np.uint8)])
        # Overlapping view that reads the eight bytes at each offset as one uint64.
        self._words = np.ndarray(
            len(self._data) - WORD_BYTES + 1, "<u8", self._data, strides=1
        )

    def fragments(self) -> Fragments:
        """Group all windows into runs by minimizer, splitting long runs (e.g. in periodic text)."""
        size = self._offsets[-1]
        run_starts = [np.empty(0, np.int64)]
        run_keys = [np.empty(0, np.uint64)]
        for start in range(0, size, _CHUNK_SIZE):
            minimizers = self._minimizers(start, min(start + _CHUNK_SIZE, size))
            change_indices = find_run_starts(minimizers)
            run_starts.append(change_indices + start)
            run_keys.append(minimizers[change_indices])
        run_starts = np.concatenate(run_starts)
        run_keys = np.concatenate(run_keys)

        window_ends = np.maximum(
            self._offsets[1:] - self._window + 1, self._offsets[:-1]
        )
        boundaries = np.sort(np.concatenate([run_starts, self._offsets, window_ends]))
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        in_bounds = (
            starts < window_ends[np.searchsorted(self._offsets, starts, "right") - 1]
        )
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        keys = run_keys[np.searchsorted(run_starts, starts, "right") - 1]
        return _split_runs(Fragments(starts, counts, keys), self._grams_per_window)

    def single_windows(self, fragments: Fragments) -> Fragments:
        """Expand fragments into individual windows, each keyed by a hash of all its bytes."""
        starts = concat_ranges(fragments.starts, fragments.counts)
        keys = np.zeros(len(starts), np.uint64)
        last_offset = self._window - WORD_BYTES
        for offset in [*range(0, last_offset, WORD_BYTES), last_offset]:
            _update_hashes(keys, self._words[starts + offset])
        return Fragments(starts, np.ones_like(starts), keys)

    def bytes_of(self, fragments: Fragments) -> pa.BinaryArray:
        lengths = fragments.counts + self._window - 1
        width = self._grams_per_window + self._window - 1
        padded = sliding_window_view(self._data, width)[fragments.starts]
        return pack_binary(
            padded[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def _minimizers(self, start: int, stop: int) -> np.ndarray:
        stop += self._grams_per_window - 1
        hashes = np.zeros(stop - start, np.uint64)
        for offset in range(0, self._gram, WORD_BYTES):
            _update_hashes(hashes, self._words[start + offset : stop + offset])
        span = 1
        while span < self._grams_per_window:
            step = min(span, self._grams_per_window - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes


def _update_hashes(hashes: np.ndarray, words: np.ndarray) -> None:
    hashes ^= hashes >> 32
    hashes ^= words
    hashes *= HASH_MULTIPLIER


def _split_runs(runs: Fragments, max_windows: int) -> Fragments:
    n_splits = -(-runs.counts // max_windows)
    split_offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * max_windows
    counts = np.minimum(np.repeat(runs.counts, n_splits) - split_offsets, max_windows)
    starts = np.repeat(runs.starts, n_splits) + split_offsets
    return Fragments(starts, counts, np.repeat(runs.keys, n_splits))
