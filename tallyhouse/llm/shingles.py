"""Shingle sets, and a similarity join between two bounded batches of them within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def shingle_sets(
    texts: pa.BinaryArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets of the sets."""
    normalized = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    n_words = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
    vocabulary, word_index = dictionary_encode(words.flatten().view(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )

    # Zero-pad each text, so that a text shorter than a shingle yields one shingle of all its words.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[word_index]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_words):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = rolling_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def prefix_lengths(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each set's prefix, with unique shingles sorted first.

    Similar sets overlap in at least ``min_overlap = ceil(threshold * size)`` shingles, so under any
    global ordering they share one of their first ``size - min_overlap + 1``. A result below 1 means
    the set cannot be similar to any other.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return n_shared - min_overlap + 1


@dataclass(frozen=True)
class SetBatch:
    """A batch of shingle sets, storing only the shingles shared with other sets, rarest first."""

    nodes: np.ndarray
    sizes: np.ndarray
    n_shared: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "SetBatch":
        nodes, sizes, shared = sets.flatten()
        n_shared = pc.list_value_length(shared).to_numpy()
        shingles = shared.flatten().to_numpy().view(np.uint64)
        return cls(nodes.to_numpy(), sizes.to_numpy(), n_shared, shingles)

    def prefixes(
        self, ordering: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle indices and length of each set's prefix under a global ordering.

        Ordering 0 is by ascending frequency. Every other ordering uses its own hash function.
        """
        lengths = prefix_lengths(self.sizes, self.n_shared, threshold)
        prefix_indices = concat_ranges(lengths_to_offsets(self.n_shared)[:-1], lengths)
        if ordering == 0:
            return prefix_indices, lengths
        sort_keys = self.shingles * np.uint64(
            pow(int(HASH_MULTIPLIER), ordering, 2**64)
        )
        return (
            np.lexsort((sort_keys, lengths_to_parent_indices(self.n_shared)))[
                prefix_indices
            ],
            lengths,
        )


class BatchPairJoin:
    """A Jaccard similarity join of two batches. Self-joins are supported."""

    def __init__(self, left: SetBatch, right: SetBatch, threshold: Fraction) -> None:
        self.left = left
        self.right = right
        self.threshold = threshold
        all_shingles = np.concatenate([left.shingles, right.shingles])
        vocabulary, codes = np.unique(all_shingles, return_inverse=True)
        self._n_codes = len(vocabulary)
        self._left_codes, self._right_codes = np.split(codes, [len(left.shingles)])

    def candidates(self, n_orderings: int) -> np.ndarray:
        """Return a mask of the pairs that pass the size filter and every ordering's prefix filter."""
        left, right = self.left, self.right
        min_sizes = np.minimum.outer(left.sizes, right.sizes)
        max_sizes = np.maximum.outer(left.sizes, right.sizes)
        is_candidate = (
            min_sizes * self.threshold.denominator
            >= max_sizes * self.threshold.numerator
        )
        if np.isin(left.nodes[0], right.nodes):
            is_candidate &= np.less.outer(left.nodes, right.nodes)
        for ordering in range(n_orderings):
            is_candidate &= self._prefixes_meet(ordering)
        return is_candidate

    def links(
        self, n_orderings: int, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the left node, right node and Jaccard similarity of each verified pair.

        With ``spanning``, pairs already connected by earlier edges are skipped.
        """
        left = self.left
        right = self.right
        threshold = self.threshold
        left_offsets = lengths_to_offsets(left.n_shared)
        right_offsets = lengths_to_offsets(right.n_shared)
        components = np.concatenate([left.nodes, right.nodes])
        right_components = components[len(left.nodes) :]
        for left_row, is_candidate in enumerate(self.candidates(n_orderings)):
            right_rows = np.flatnonzero(
                is_candidate & (right_components != components[left_row])
            )
            if not len(right_rows):
                continue
            in_left = np.zeros(self._n_codes, bool)
            in_left[
                self._left_codes[left_offsets[left_row] : left_offsets[left_row + 1]]
            ] = True
            lengths = right.n_shared[right_rows]
            in_both = in_left[
                self._right_codes[concat_ranges(right_offsets[right_rows], lengths)]
            ]
            overlaps = np.add.reduceat(
                in_both, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            unions = left.sizes[left_row] + right.sizes[right_rows] - overlaps
            is_similar = (
                overlaps * threshold.denominator >= unions * threshold.numerator
            )
            for right_row, similarity in zip(
                right_rows[is_similar], (overlaps / unions)[is_similar]
            ):
                if right_components[right_row] != components[left_row]:
                    yield left.nodes[left_row], right.nodes[right_row], similarity
                if spanning:
                    components[components == right_components[right_row]] = components[
                        left_row
                    ]

    def _prefixes_meet(self, ordering: int) -> np.ndarray:
        """Find overlapping prefixes by probing a bitmap inverted index of the right with the left."""
        n_right = len(self.right.nodes)
        right_indices, lengths = self.right.prefixes(ordering, self.threshold)
        right_rows = lengths_to_parent_indices(lengths)
        bitmaps = np.zeros((self._n_codes, (n_right + 7) // 8), np.uint8)
        bits = (128 >> right_rows % 8).astype(np.uint8)
        np.bitwise_or.at(
            bitmaps, (self._right_codes[right_indices], right_rows // 8), bits
        )

        left_indices, lengths = self.left.prefixes(ordering, self.threshold)
        matches = np.bitwise_or.reduceat(
            bitmaps[self._left_codes[left_indices]], lengths_to_offsets(lengths)[:-1]
        )
        return np.unpackbits(matches, axis=1, count=n_right).view(bool)
