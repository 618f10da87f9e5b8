"""A linear-chain conditional random field (CRF) with labels 0 and 1, over a batch of concatenated chains."""

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tradeloom.llm.arrays import lengths_to_offsets, concat_ranges


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Chains:
    """Rows of `features`, split into chains of the given `lengths`."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray) -> None:
        self.features = features
        position = concat_ranges(0, lengths)
        by_position = np.argsort(position, kind="stable")
        # Vectorize across chains: `steps` holds the row indices for each time step, starting from the second.
        self.steps = [
            by_position[start:end]
            for start, end in pairwise(lengths_to_offsets(np.bincount(position))[1:])
        ]
        self.later = np.flatnonzero(position > 0)
        self.last = lengths_to_offsets(lengths[lengths > 0])[1:] - 1


class ChainModel(NamedTuple):
    """CRF parameters: feature `weights` for the current, previous and next row, and `transitions` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, chains: Chains) -> np.ndarray:
        """Compute each row's emission score for label 1."""
        emissions, for_next, for_previous = self.weights @ chains.features.T
        emissions[chains.later] += for_next[chains.later - 1]
        emissions[chains.later - 1] += for_previous[chains.later]
        return emissions

    def messages(
        self, chains: Chains, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each row's forward and backward messages, as log odds of label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        for rows in chains.steps:
            prev_score = forward[rows - 1]
            forward[rows] += np.logaddexp(
                trans_01, trans_11 + prev_score
            ) - np.logaddexp(trans_00, trans_10 + prev_score)
        for rows in reversed(chains.steps):
            next_score = emissions[rows] + backward[rows]
            backward[rows - 1] = np.logaddexp(
                trans_10, trans_11 + next_score
            ) - np.logaddexp(trans_00, trans_01 + next_score)
        return forward, backward

    def marginals(self, chains: Chains) -> np.ndarray:
        """Compute each row's marginal probability of label 1, given its whole chain."""
        return sigmoid(np.add(*self.messages(chains, self.evidence(chains))))

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient with respect to the weights, then the transitions."""
        emissions = self.evidence(chains)
        next_rows = chains.later
        forward, backward = self.messages(chains, emissions)
        observed_counts = np.bincount(
            2 * labels[next_rows - 1] + labels[next_rows], minlength=4
        )
        log_normalizers = np.logaddexp(
            self.transitions[0, 0], self.transitions[1, 0] + forward[next_rows - 1]
        )
        log_partition = (
            log_normalizers.sum() + np.logaddexp(0, forward[chains.last]).sum()
        )
        prev_score = forward[next_rows - 1]
        next_score = emissions[next_rows] + backward[next_rows]
        pair_scores = self.transitions.reshape(4, 1) + np.array(
            [0 * next_score, next_score, prev_score, prev_score + next_score]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        errors = np.zeros((3, len(labels)))
        errors[0] = sigmoid(forward + backward) - labels
        errors[1, next_rows - 1], errors[2, next_rows] = (
            errors[0, next_rows],
            errors[0, next_rows - 1],
        )
        gradient = np.append(
            errors @ chains.features,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - observed_counts,
        )
        return (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts,
            gradient,
        )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_parameters: int,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search, starting from zero."""
    point = np.zeros(n_parameters)
    history = deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def fit_chain_model(
    chains: Chains, labels: np.ndarray, l2_penalty: float = 0.05, max_iter: int = 80
) -> ChainModel:
    """Fit a CRF to the rows' boolean `labels` by maximum likelihood with L2 regularization."""

    def unpack_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(parameters[:-4].reshape(3, -1), parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = unpack_model(parameters).loss(chains, labels.astype(np.int64))
        return (
            loss + l2_penalty * (parameters @ parameters),
            gradient + 2 * l2_penalty * parameters,
        )

    return unpack_model(
        _minimize(objective, 3 * chains.features.shape[1] + 4, max_iter)
    )
