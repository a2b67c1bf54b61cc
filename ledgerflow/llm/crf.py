"""A binary linear-chain conditional random field, vectorized over many sequences.

Sequences are concatenated and delimited by their ``lengths``. The weights of a position's active features sum to
its emission score for label 1, and ``transitions[a, b]`` scores the transition from label ``a`` to label ``b``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.arrays import lengths_to_offsets, concat_ranges
from ledgerflow.llm.training import minimize, sigmoid


@dataclass(frozen=True)
class LinearChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        n_features: int,
        l2: float,
    ) -> LinearChainCrf:
        """Fit by L2-regularized maximum likelihood. ``features`` has a row of ids below ``n_features`` per position."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.of(parameters).loss(features, labels, lengths)
            return loss + l2 * parameters @ parameters / 2, gradient + l2 * parameters

        return cls.of(minimize(objective, n_features + 4, iterations=80))

    @classmethod
    def of(cls, parameters: np.ndarray) -> LinearChainCrf:
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions, forward, backward = self._forward_backward(features, lengths)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (expected minus observed feature counts)."""
        lengths = lengths[lengths > 0]
        emissions, forward, backward = self._forward_backward(features, lengths)
        offsets = lengths_to_offsets(lengths)
        edge_starts = concat_ranges(offsets[:-1], lengths - 1)
        # Forward values are log odds, so log Z is the sum of label 0's per-step increments and softplus of the final values.
        log_increments = np.logaddexp(
            self.transitions[0, 0], forward[edge_starts] + self.transitions[1, 0]
        )
        log_partition = (
            log_increments.sum() + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )

        alpha = forward[edge_starts]
        beta = backward[edge_starts + 1]
        pair_scores = np.stack(
            [np.zeros(len(edge_starts)), beta, alpha, alpha + beta]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        observed_counts = np.bincount(
            2 * labels[edge_starts] + labels[edge_starts + 1], minlength=4
        )
        residuals = sigmoid(forward + backward - emissions) - labels
        weight_gradient = sum(
            np.bincount(column, residuals, len(self.weights)) for column in features.T
        )
        gradient = np.append(
            weight_gradient,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - observed_counts,
        )
        return (
            log_partition
            - (emissions * labels).sum()
            - self.transitions.ravel() @ observed_counts,
            gradient,
        )

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = sum(self.weights.take(column) for column in features.T)
        backward = _forward_pass(emissions[::-1], lengths[::-1], self.transitions.T)[
            ::-1
        ]
        return emissions, _forward_pass(emissions, lengths, self.transitions), backward


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log odds of label 1 at each position, given the prefix ending there. Vectorized across sequences."""
    log_odds = emissions.copy()
    offsets = lengths_to_offsets(lengths)
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        prev_log_odds = log_odds[positions - 1]
        incoming_scores = [
            np.logaddexp(transitions[0, label], prev_log_odds + transitions[1, label])
            for label in (0, 1)
        ]
        log_odds[positions] += incoming_scores[1] - incoming_scores[0]
        positions += 1
    return log_odds
