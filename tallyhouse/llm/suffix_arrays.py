"""Depth-bounded suffix, LCP and longest-previous-factor arrays over one bucket of text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. None may be shorter than that.

    Returns the sort order, as indices into ``starts``, and the LCP array: the length of each sorted
    suffix's longest common prefix with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    depth: int,
    at_least: int = 1,
) -> np.ndarray:
    """Return each suffix's longest match length with a suffix of smaller rank, up to ``depth``.

    The best match is the nearest smaller-ranked suffix on either side in suffix order. Matches
    shorter than ``at_least`` are pruned and reported as 0.
    """
    order, lcp = build_suffix_array(data, starts, depth)
    ranks = ranks[order]
    previous_lcp = _match_with_previous_smaller(ranks, lcp, at_least)
    next_lcp = _match_with_previous_smaller(
        ranks[::-1], np.roll(lcp, -1)[::-1], at_least
    )[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(
    ranks: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Return the minimum LCP from each suffix to the previous smaller rank, by pointer jumping."""
    previous = np.arange(len(ranks)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= at_least)
    while len(active := active[ranks[previous[active]] >= ranks[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= at_least]
    return np.where(min_lcp >= at_least, min_lcp, 0)
