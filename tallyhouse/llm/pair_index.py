"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq
from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import find_run_starts

# Word separator. Never part of a mergeable pair.
BOUNDARY = -1
# Tombstone for a symbol that has been merged into the previous one.
ABSORBED = -2


class Merges:
    """A tokenizer's merges as (left, right, merged) ids. A merge's rank is its index."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        last_rank_by_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }
        for rank, (left, right, _) in enumerate(merges):
            if (
                max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
                >= rank
            ):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        self.table = np.array(merges, np.int32).reshape(-1, 3)
        pair_keys = _encode_pair_keys(self.table[:, 0], self.table[:, 1])
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

    def ranks(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the mergeable pairs, and the ranks of those pairs."""
        pair_keys = _encode_pair_keys(left_ids, right_ids)
        indices = self._pairs.searchsorted(pair_keys)
        is_mergeable = self._pairs[indices] == pair_keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class PairIndex:
    """An index of mergeable pair positions in words stored as a single linked list of symbols.

    Merges are applied in ascending rank order, each at all its positions in one step. A merge only
    creates pairs of higher rank, which are added to the index. Positions it invalidates are skipped
    when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges) -> None:
        """``symbols`` must start and end with ``BOUNDARY``, and is modified in place."""
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._places_by_rank: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._register(positions[:-1])

    def merge_all(self) -> None:
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(rank, np.concatenate(self._places_by_rank.pop(rank)))

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        symbols = self._symbols
        next_positions = self._next
        left, right, merged = self._merges.table[rank].tolist()
        positions = positions[
            (symbols[positions] == left) & (symbols[next_positions[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_positions[positions]
        successors = next_positions[right_positions]
        symbols[positions], symbols[right_positions] = merged, ABSORBED
        next_positions[positions], self._previous[successors] = successors, positions
        predecessors = self._previous[positions]
        self._register(np.concatenate([predecessors, positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        positions = positions[find_run_starts(positions)]
        index = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, index))
        return positions[(index - run_start) % 2 == 0]

    def _register(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by rank."""
        is_mergeable, ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._places_by_rank:
                self._places_by_rank[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._places_by_rank[rank].append(positions[start:stop])


def _encode_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either symbol is negative."""
    return left_ids.astype(np.int64) << 32 | right_ids
