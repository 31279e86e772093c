"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Clip emission scores to this many nats below the best label to keep products in float32 range.
_MAX_EMISSION_SCORE = 20.0


@dataclass(frozen=True)
class SparseFeatures:
    """Binary features for ``n_items`` items, stored as (item, feature ID) pairs in COO format."""

    items: np.ndarray
    ids: np.ndarray
    n_items: int


@dataclass(frozen=True)
class Sequences:
    """Concatenated sequences. Each position holds the index of an item in ``features``."""

    features: SparseFeatures
    items: np.ndarray
    lengths: np.ndarray


class ChainCrf:
    """CRF that scores label sequences using per-label feature ``weights`` and ``transitions``."""

    def __init__(self, n_features: int, n_labels: int) -> None:
        self.weights = np.zeros((n_labels, n_features), np.float32)
        self.transitions = np.zeros((n_labels, n_labels), np.float32)

    def posteriors(self, sequences: Sequences) -> np.ndarray:
        """Return each label's marginal probability at each position, given the whole sequence."""
        forward, backward = self._messages(
            self._potentials(sequences), sequences.lengths
        )
        return _normalize_rows(forward * backward)

    def gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and transitions.

        Each gradient is the observed counts minus the expected counts.
        """
        features = sequences.features
        exp_transitions = np.exp(self.transitions)
        potentials = self._potentials(sequences)
        forward, backward = self._messages(potentials, sequences.lengths)
        observed = np.eye(len(exp_transitions), dtype=np.float32)[labels]
        weight_grad = np.empty_like(self.weights)
        for label, residuals in enumerate(
            (observed - _normalize_rows(forward * backward)).T
        ):
            item_residuals = np.bincount(sequences.items, residuals, features.n_items)
            weight_grad[label] = np.bincount(
                features.ids, item_residuals[features.items], self.weights.shape[1]
            )

        positions = concat_ranges(
            lengths_to_offsets(sequences.lengths)[:-1] + 1,
            np.maximum(sequences.lengths - 1, 0),
        )
        left = forward[positions - 1]
        right = potentials[positions] * backward[positions]
        right /= ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)
        return weight_grad, observed[positions - 1].T @ observed[
            positions
        ] - exp_transitions * (left.T @ right)

    def fit(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        learning_rate: float = 0.2,
    ) -> None:
        """Maximize the log-likelihood of labelled batches using AdaGrad."""
        parameters = (self.weights, self.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for batch in batches:
            for param, accumulator, gradient in zip(
                parameters, accumulators, self.gradients(*batch)
            ):
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)

    def _potentials(self, sequences: Sequences) -> np.ndarray:
        features = sequences.features
        weights = (label_weights[features.ids] for label_weights in self.weights)
        scores = np.stack(
            [np.bincount(features.items, w, features.n_items) for w in weights]
        )
        log_potentials = np.maximum(scores - scores.max(axis=0), -_MAX_EMISSION_SCORE)
        return np.exp(log_potentials.T, dtype=np.float32, order="C").take(
            sequences.items, axis=0
        )

    def _messages(
        self, potentials: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the scaled forward and backward messages.

        Positions are packed in time-major order, longest sequence first, so that a single matrix
        product advances all active sequences by one time step.
        """
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sorted_starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        positions = sorted_starts[
            concat_ranges(np.zeros_like(active_counts), active_counts)
        ] + lengths_to_parent_indices(active_counts)
        step_offsets = lengths_to_offsets(active_counts).tolist()
        step_slices = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]

        exp_transitions = np.exp(self.transitions)
        ones = np.ones_like(exp_transitions)
        potentials = potentials.take(positions, axis=0)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev_step, next_step in step_slices:
            message = forward[prev_step].dot(exp_transitions) * potentials[next_step]
            forward[next_step] = message / message.dot(ones)
        for prev_step, next_step in reversed(step_slices):
            message = (potentials[next_step] * backward[next_step]).dot(
                exp_transitions.T
            )
            backward[prev_step] = message / message.dot(ones)

        inverse_order = np.empty_like(positions)
        inverse_order[positions] = np.arange(len(positions))
        return forward.take(inverse_order, axis=0), backward.take(inverse_order, axis=0)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    rows /= rows.dot(np.ones((rows.shape[1], 1), rows.dtype))
    return rows
