"""Approximate matching of sliding windows of known strings, filtered by the q-gram lemma.

If a window of w characters matches with at most k edits, at least ``w + 1 - q * (k + 1)`` of its
q-grams are unchanged, and they lie on k + 1 adjacent diagonals. Diagonals are grouped into bins of
size k, and a band is two adjacent bins, so some band contains all of those hits. Only windows with
that many hits in one band are aligned, and only around that band. There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

# Sentinel character that never occurs in an item. Texts must begin and end with it.
GAP = 0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH_CHARS = 2**19
_HITS_PER_STEP = 2**19
_ALIGNMENTS_PER_STEP = 2**13


@dataclass(frozen=True)
class MatchRule:
    """An item matches if any of its windows occurs with at most ``error_rate`` edits per character.

    Windows slide over the item one character at a time. An item shorter than ``window`` is treated
    as a single window, with edits capped so that at least one q-gram is unchanged. Items shorter
    than ``min_chars`` never match, as they are too short to be significant.
    """

    window: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.window:
            raise ValueError("a rule needs 1 <= q <= min_chars <= window")
        if self.edit_budget(self.window) < int(self.window * self.error_rate):
            raise ValueError(
                "q is too large for the error rate: a match could keep no q-gram"
            )

    def edit_budget(self, width: np.ndarray | int) -> np.ndarray:
        return np.minimum(np.int64(width * self.error_rate), width // self.q - 1)


class QGramIndex:
    """An inverted q-gram index over items, each an array of at least ``min_chars`` characters."""

    def __init__(self, items: Sequence[np.ndarray], rule: MatchRule) -> None:
        self.rule = rule
        self._characters = np.concatenate(items)
        self._lengths = np.array([len(item) for item in items])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._widths = np.minimum(self._lengths, rule.window)
        self._budgets = rule.edit_budget(self._widths)
        self._needed = self._widths + 1 - rule.q * (self._budgets + 1)
        self.max_edits = int(self._budgets.max())
        self._step = max(self.max_edits, 1)
        self._longest = int(self._lengths.max())

        n_qgrams = self._lengths - rule.q + 1
        hashes = _hash_qgrams(self._characters, rule.q)[
            concat_ranges(self._starts, n_qgrams)
        ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = lengths_to_parent_indices(n_qgrams)[order].astype(np.int32)
        self._offsets = concat_ranges(np.zeros_like(n_qgrams), n_qgrams)[order].astype(
            np.int32
        )
        # Lookup table from a hash's leading bits to its first q-gram. Most slots are empty.
        slot_bits = min(22, len(hashes).bit_length() + 3)
        self._shift = 32 - slot_bits
        slot_sizes = np.bincount(self._hashes >> self._shift, minlength=2**slot_bits)
        self._slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)
        self._slot_is_used = slot_sizes > 0

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item id, start, end, edits) for each matching window, possibly with duplicates.

        The end comes from the best alignment in a band, and the start is one window width earlier.
        """
        overlap = self.rule.window + self.max_edits
        for chunk_start in range(0, len(text), _STRETCH_CHARS):
            hashes = _hash_qgrams(
                text[chunk_start : chunk_start + _STRETCH_CHARS + overlap], self.rule.q
            )
            for positions, qgram_ids in self._hits(hashes, overlap):
                for item_ids, window_starts, diagonals in self._promising_windows(
                    positions, qgram_ids
                ):
                    yield from self._verified(
                        text, item_ids, window_starts, diagonals + chunk_start
                    )

    def _hits(
        self, hashes: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hit positions and q-gram ids in bounded batches sharing ``overlap`` characters."""
        slots = hashes >> self._shift
        positions = np.flatnonzero(self._slot_is_used.take(slots))
        slots = slots[positions]
        starts = self._slot_starts.take(slots)
        counts = self._slot_starts.take(slots + 1) - starts
        for start, stop in split_by_weight(counts, _HITS_PER_STEP):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            hit_positions = np.repeat(positions[batch], counts[batch])
            qgram_ids = concat_ranges(starts[batch], counts[batch])
            hash_matches = np.flatnonzero(
                hashes[hit_positions] == self._hashes[qgram_ids]
            )
            yield hit_positions[hash_matches], qgram_ids[hash_matches]

    def _promising_windows(
        self, positions: np.ndarray, qgram_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item id, start offset and band's lowest diagonal for windows with enough hits.

        Results are yielded in bounded batches. Counting uses a sliding window over each band's
        hits, so the cost depends on the number of hits rather than the item length.
        """
        rule = self.rule
        max_length = self._longest
        offsets = self._offsets[qgram_ids]
        bins_per_item = (
            _STRETCH_CHARS + 2 * rule.window + max_length
        ) // self._step + 2
        bins = (positions - offsets + max_length) // self._step
        hit_keys = np.sort(
            (self._items[qgram_ids] * np.int64(bins_per_item) + bins) * max_length
            + offsets
        )

        first_hits = find_run_starts(hit_keys // max_length)
        bin_keys = hit_keys[first_hits] // max_length
        counts = np.diff(first_hits, append=len(hit_keys))
        counts[:-1] += counts[1:] * (np.diff(bin_keys) == 1)
        has_min_hits = counts >= self._needed[bin_keys // bins_per_item]
        first_hits = first_hits[has_min_hits]
        counts = counts[has_min_hits]
        bands = np.repeat(bin_keys[has_min_hits], counts)
        offsets = (
            np.sort(
                bands * max_length
                + hit_keys[concat_ranges(first_hits, counts)] % max_length
            )
            % max_length
        )
        item_ids, bins = np.divmod(bands, bins_per_item)
        widths = self._widths[item_ids]
        diagonals = bins * self._step - max_length

        # For each hit, find the windows where it is the first hit and the last required hit fits.
        after_previous = np.roll(offsets, 1) + 1
        after_previous[find_run_starts(bands)] = 0
        last_hits = np.arange(len(offsets)) + self._needed[item_ids] - 1
        min_starts = np.maximum(
            after_previous, offsets.take(last_hits, mode="clip") + rule.q - widths
        )
        n_windows = (
            np.minimum(offsets, self._lengths[item_ids] - widths) - min_starts + 1
        )
        leading_hits = np.flatnonzero(
            (n_windows > 0) & (last_hits < np.repeat(counts.cumsum(), counts))
        )
        for start, stop in split_by_weight(
            n_windows[leading_hits], _ALIGNMENTS_PER_STEP
        ):
            batch = leading_hits[start:stop]
            hit_indices = np.repeat(batch, n_windows[batch])
            yield item_ids[hit_indices], concat_ranges(
                min_starts[batch], n_windows[batch]
            ), diagonals[hit_indices]

    def _verified(
        self,
        text: np.ndarray,
        item_ids: np.ndarray,
        window_starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item id, start, end, edits) for the candidate windows within the edit budget.

        Shifting a window by one character lowers its edit distance by at most one. Each band's
        middle window is therefore aligned first, giving a lower bound used to prune nearby windows.
        """
        band_starts = np.union1d(find_run_starts(item_ids), find_run_starts(diagonals))
        band_sizes = np.diff(band_starts, append=len(item_ids))
        midpoints = band_starts + band_sizes // 2
        edits, _ = self._aligned(
            text, item_ids[midpoints], window_starts[midpoints], diagonals[midpoints]
        )
        lower_bounds = np.repeat(edits, band_sizes) - np.abs(
            window_starts - np.repeat(window_starts[midpoints], band_sizes)
        )
        candidates = np.flatnonzero(lower_bounds <= self._budgets[item_ids])
        if len(candidates):
            item_ids = item_ids[candidates]
            edits, ends = self._aligned(
                text, item_ids, window_starts[candidates], diagonals[candidates]
            )
            alignments = np.stack(
                [item_ids, ends - self._widths[item_ids], ends, edits], axis=1
            )
            yield from map(tuple, alignments[edits <= self._budgets[item_ids]].tolist())

    def _aligned(
        self,
        text: np.ndarray,
        item_ids: np.ndarray,
        window_starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance around its band and its end in the text."""
        widths = self._widths[item_ids]
        band_width = 2 * (self._step + self.max_edits)
        region_starts = diagonals + window_starts - self.max_edits
        rows = np.arange(self.rule.window + band_width - 1)[:, None]
        patterns = self._characters.take(
            self._starts[item_ids] + window_starts + rows, mode="clip"
        )
        regions = text.take(region_starts + rows, mode="clip")
        edits, ends = banded_alignment(patterns, widths, regions, band_width)
        return edits, ends + region_starts


def banded_alignment(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray, band_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of each pattern's best substring match in its region.

    Each column holds one pattern or region. Alignments are restricted to the region's first
    ``band_width`` diagonals and may start on any of them.
    """
    # The length of any run of insertions is a sum of these powers of two.
    gap_lengths = [2**power for power in range((band_width - 1).bit_length())]
    costs = np.zeros(
        (band_width, len(lengths)), np.min_scalar_type(lengths.max() + band_width)
    )
    min_length = lengths.min()
    for row in range(lengths.max()):
        next_costs = costs + (regions[row : row + band_width] != patterns[row])
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        for gap_length in gap_lengths:
            np.minimum(
                next_costs[gap_length:],
                next_costs[:-gap_length] + gap_length,
                out=next_costs[gap_length:],
            )
        costs = (
            next_costs
            if row < min_length
            else np.where(row < lengths, next_costs, costs)
        )
    return costs.min(axis=0), costs.argmin(axis=0) + lengths


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += characters[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
