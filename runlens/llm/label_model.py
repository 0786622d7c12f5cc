"""Weak supervision from labeling functions that vote +1, -1 or 0 (abstain) on unlabeled spans.

Both models are fitted on distinct patterns and their counts, so the training data size is
independent of the corpus size.
"""

import numpy as np

# Prior probability that a candidate span is PII.
PRIOR = 0.35

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.85, 20
# Labeling functions are assumed to be better than random, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.98)
_REGULARIZATION = 0.1
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds; the inverse of `sigmoid`."""
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability with the logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each span is PII, assuming independent votes."""
    return sigmoid(logit(PRIOR) + votes @ logit(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeling function accuracies by expectation-maximisation (Dawid and Skene, 1979).

    Spans with fewer than two votes are ignored, since they cannot show agreement.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = counts @ np.abs(votes) + _ASSUMED_VOTES
    reliabilities = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        previous = reliabilities
        reliabilities = (
            expected_correct + _ASSUMED_RELIABILITY * _ASSUMED_VOTES
        ) / total_votes
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_classifier(
    features: np.ndarray, chances: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to each pattern's most likely label, weighted by confidence.

    The intercept is fixed at the prior log odds. Coefficients are regularized towards `start`, and
    keep their initial values where the data provides no evidence.
    """
    labels = chances > 0.5
    weights = counts * np.abs(2 * chances - 1)
    coefs = start.copy()
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(logit(PRIOR) + features @ coefs)
        gradient = features.T @ (weights * (predicted - labels)) + _REGULARIZATION * (
            coefs - start
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _REGULARIZATION * np.eye(len(start)), gradient)
        coefs -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return coefs
