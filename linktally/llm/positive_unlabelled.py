"""Positive-unlabelled (PU) logistic regression using the non-negative risk estimator of Kiryo et al. (2017)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A function that returns `Examples.risk_terms` summed over all examples.
RiskTerms = Callable[[np.ndarray, float], np.ndarray]

_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one element per row of the original matrix."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Examples:
    """A full or partial training set. `shares` holds each row's sample weight as a fraction of its entire class."""

    matrix: SparseRows
    is_positive: np.ndarray
    shares: np.ndarray

    def risk_terms(self, parameters: np.ndarray, prior: float) -> np.ndarray:
        """Return these rows' contributions to the negative-class loss, its gradient and the positive-class gradient."""
        positive_weights = prior * self.is_positive * self.shares
        negative_weights = ~self.is_positive * self.shares - positive_weights
        logits = self.matrix.times(parameters[:-1]) + parameters[-1]
        probabilities = sigmoid(logits)
        logit_gradients = negative_weights * probabilities, positive_weights * (
            probabilities - 1
        )
        gradients = (
            np.append(self.matrix.transposed_times(gradient), gradient.sum())
            for gradient in logit_gradients
        )
        return np.concatenate(
            [[negative_weights @ np.logaddexp(0, logits)], *gradients]
        )


def fit_positive_unlabelled(
    features: SparseRows, is_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Run `minimise_risk` on a single feature matrix, weighting examples equally within each class."""
    sample_weights = 1 / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    return minimise_risk(
        Examples(features, is_positive, sample_weights).risk_terms,
        features.shape[1],
        prior,
    )


def minimise_risk(
    risk_terms: RiskTerms, n_weights: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias. `prior` is the fraction of positives among the unlabelled examples.

    The negative-class loss is estimated as the loss on unlabelled examples minus `prior` times the loss on positives.
    An estimate below zero indicates overfitting, so that step performs gradient ascent on the estimate instead.
    """
    parameters = np.append(np.zeros(n_weights), np.log(prior / (1 - prior)))
    optimiser = _Adam(len(parameters))
    for _ in range(_STEPS):
        weights = parameters[:-1]
        terms = risk_terms(parameters, prior)
        negative_class_gradient, positive_class_gradient = np.split(terms[1:], 2)
        gradient = (
            positive_class_gradient + negative_class_gradient
            if terms[0] >= 0
            else -negative_class_gradient
        )
        parameters -= optimiser.step(gradient + np.append(_WEIGHT_DECAY * weights, 0))
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])


class _Adam:
    def __init__(self, size: int) -> None:
        self._mean = np.zeros(size)
        self._square = np.zeros(size)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        return _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-8)
