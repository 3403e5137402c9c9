"""A second-order factorization machine for two classes (Rendle, "Factorization Machines", 2010).

The log-odds of a sparse row x are

    bias + sum_i weight_i x_i + sum_{i<j} <factors_i, factors_j> x_i x_j

The last term models all pairwise feature interactions. It takes time linear in the number of
nonzero entries, because per factor it is half of (the square of a sum minus a sum of squares).
"""

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

_BATCH_ROWS = 512
_ENTRIES_PER_CHUNK = 1 << 18
_LEARNING_RATE = 0.75
# A factor affects every interaction of its feature, so use a lower learning rate and higher penalty.
_FACTOR_RATE, _FACTOR_PENALTY = 0.03, 4
_FACTOR_INIT_SCALE = 0.05
# Smoothing pseudo-count added to each feature's row count, split according to the class prior.
_PRIOR_ROWS = 4
# Parameter magnitude at which the adaptive penalty is halved.
_SIGNIFICANCE_THRESHOLD = 3
# Small datasets provide little evidence, so the weight penalty scales with row count up to this cap.
_FULL_PENALTY_ROWS = 3200
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row r is the slice `offsets[r]:offsets[r + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], sizes
        )
        return SparseRows(offsets, self.columns[entries], self.values[entries])

    def within(self, features: np.ndarray) -> "SparseRows":
        """Keep only the columns in the sorted array `features`, reindexed by their position in it."""
        new_columns = np.empty(len(self.columns), np.int32)
        values = np.empty_like(self.values)
        offsets, nnz = np.zeros_like(self.offsets), 0
        for start in range(0, len(self.columns), _ENTRIES_PER_CHUNK):
            columns = self.columns[start : start + _ENTRIES_PER_CHUNK]
            positions = np.searchsorted(features, columns)
            matched = np.flatnonzero(np.append(features, -1)[positions] == columns)
            target = slice(nnz, nnz := nnz + len(matched))
            new_columns[target], values[target] = (
                positions[matched],
                self.values[start + matched],
            )
            offsets += np.searchsorted(start + matched, self.offsets)
        return SparseRows(offsets, new_columns[:nnz], values[:nnz])


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with one `parameters` column (weight, then factors) per sorted feature."""

    bias: float
    features: np.ndarray
    parameters: np.ndarray

    def probability(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        logits, _ = _log_odds_and_gradients(self.parameters, rows.within(self.features))
        return _sigmoid(self.bias + logits)


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    rank: int,
    steps: int,
    penalty: float,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize the summed log loss plus an adaptive L1 penalty (Zou, 2006) using proximal Adam.

    `penalty` is roughly the number of supporting rows a parameter needs to become nonzero. It
    prevents overfitting to the many rare features. Weights are penalized less for features strongly
    associated with one class, and on smaller datasets. Features with insufficient support are
    dropped before training.
    """
    features, row_counts = np.unique(rows.columns, return_counts=True)
    min_support = penalty * min(1, len(rows) / _FULL_PENALTY_ROWS)
    features, row_counts = (
        features[row_counts > min_support],
        row_counts[row_counts > min_support],
    )
    rows = rows.within(features)
    rng = np.random.default_rng(seed)
    parameters = rng.normal(0, _FACTOR_INIT_SCALE, (1 + rank, len(features))).astype(
        np.float32
    )
    parameters[0] = 0
    bias = np.log(np.array([labels.sum() + 0.5]) / (len(labels) - labels.sum() + 1))
    learning_rates = np.array([_LEARNING_RATE, *[_FACTOR_RATE] * rank], np.float32)[
        :, None
    ]
    penalties = np.full_like(parameters, _FACTOR_PENALTY * penalty)
    penalties[0] = (
        2
        * min_support
        / _feature_log_odds_ratios(rows, labels, row_counts).clip(min=0.01)
    )
    bias_optimizer = _Adam(bias)
    parameter_optimizer = _Adam(parameters)
    for step in range(steps if len(rows) else 0):
        batch_indices = rng.choice(
            len(rows), min(len(rows), _BATCH_ROWS), replace=False
        )
        batch = rows.take(batch_indices)
        logits, logit_grads = _log_odds_and_gradients(parameters, batch)
        errors = (_sigmoid(bias + logits) - labels[batch_indices]) / len(batch_indices)
        entry_errors = errors[batch.owners()]
        gradient = [
            np.bincount(batch.columns, entry_errors * grad, len(features))
            for grad in logit_grads
        ]
        lr_decay = 1 - step / steps
        bias_optimizer.step(errors.sum(keepdims=True), _LEARNING_RATE * lr_decay, 0.0)
        shrinkage = (
            penalties / len(rows) / (1 + abs(parameters) / _SIGNIFICANCE_THRESHOLD)
        )
        parameter_optimizer.step(
            np.array(gradient, np.float32), learning_rates * lr_decay, shrinkage
        )
    is_active = parameters.any(axis=0)
    return FactorizationMachine(
        float(bias[0]), features[is_active], parameters[:, is_active]
    )


def _feature_log_odds_ratios(
    rows: SparseRows, labels: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's absolute, smoothed log odds ratio relative to the base rate."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    positive_columns = rows.columns[np.repeat(labels == 1, np.diff(rows.offsets))]
    positive_counts = (
        np.bincount(positive_columns, minlength=len(row_counts))
        + _PRIOR_ROWS * base_rate
    )
    negative_counts = row_counts + _PRIOR_ROWS - positive_counts
    return abs(np.log(positive_counts / negative_counts * (1 - base_rate) / base_rate))


def _log_odds_and_gradients(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return row logits (without bias) and their per-entry gradients for weights and each factor."""
    row_indices = rows.owners()
    weights, *factors = parameters
    entry_terms = weights[rows.columns] * rows.values
    logits = np.zeros(len(rows))
    logit_grads = [rows.values]
    for factor in factors:
        terms = factor[rows.columns] * rows.values
        sums = np.bincount(row_indices, terms, len(rows))
        logits += sums**2 / 2
        entry_terms -= terms**2 / 2
        logit_grads.append((sums[row_indices] - terms) * rows.values)
    return logits + np.bincount(row_indices, entry_terms, len(rows)), logit_grads


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _Adam:
    """Proximal Adam optimizer: updates `values` in place, then applies L1 soft thresholding."""

    def __init__(self, values: np.ndarray) -> None:
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(
        self, gradient: np.ndarray, learning_rate: ArrayLike, penalty: ArrayLike
    ) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SMOOTHING) * (gradient**2 - self._square)
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - _SMOOTHING**self._steps)) + 1e-3
        )
        self._values -= step_size * self._mean / (1 - _MOMENTUM**self._steps)
        self._values -= np.clip(self._values, -step_size * penalty, step_size * penalty)
