"""Train a span classifier from labeling function votes (weak supervision), without manual labels.

The label model follows Ratner et al., "Data Programming" (2016): labelers are conditionally independent given the true
label, each has its own accuracy when it votes, and classes are balanced among spans with at least one vote. Spark
counts the occurrences of each distinct feature vector. The label model and the classifier are both fitted on those
counts, so their input size is bounded by the feature space rather than the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, explode

from borrowdesk.llm.pii.candidates import KINDS, candidates
from borrowdesk.llm.pii.labelers import LABELERS, Labeler

# The prior is equivalent to 8 correct votes out of 10. Accuracies are clipped so that no labeler is worse than chance.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_ACCURACY_RANGE = (0.55, 0.99)
_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-7
_MAX_STEPS = 200_000


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over labeler votes and span shape features, with each labeler's estimated accuracy."""

    labelers: tuple[Labeler, ...]
    accuracies: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, span: Column) -> Column:
        features = _span_features(span, self.labelers)
        return 1 / (
            1
            + exp(
                -sum(
                    weight * feature for weight, feature in zip(self.weights, features)
                )
            )
        )


def fit_span_classifier(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, text_col: str = "text"
) -> SpanClassifier:
    """Fit a classifier on all candidate spans. Without candidates, it reduces to an equally weighted labeler vote."""
    spans = docs.select(candidates(text_col).alias("spans")).select(
        explode("spans").alias("span")
    )
    feature_cols = _span_features(col("span"), labelers)
    pattern_counts = sorted(spans.groupBy(array(*feature_cols)).count().collect())
    features = np.array([pattern for pattern, _ in pattern_counts], float).reshape(
        -1, len(feature_cols)
    )
    counts = np.array([count for _, count in pattern_counts], float)

    votes = features[:, : len(labelers)]
    accuracies = estimate_accuracies(votes, counts)
    # Label a span as non-PII when every labeler abstains.
    soft_labels = np.where(votes.any(axis=1), _sigmoid(votes @ _logit(accuracies)), 0)
    prior_weights = np.pad(_logit(accuracies), (0, len(feature_cols) - len(labelers)))
    weights = _fit_logistic_regression(features, soft_labels, counts, prior_weights)
    return SpanClassifier(
        tuple(labelers), tuple(accuracies.tolist()), tuple(weights.tolist())
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation, weighting the rows of ``votes`` by ``counts``."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    # A row with a single vote is equally likely under every accuracy, so it would only slow convergence.
    informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[informative]
    counts = counts[informative]
    for _ in range(_MAX_STEPS):
        pii_prob = _sigmoid(votes @ _logit(accuracies))
        expected_correct = (counts * pii_prob) @ (votes > 0) + (
            counts * (1 - pii_prob)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = np.clip(estimates, *_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            return accuracies
    raise ArithmeticError("the labelers' accuracies did not settle")


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Minimise soft-label cross-entropy by damped Newton steps. L2 keeps unobserved weights at ``prior_weights``."""
    weights = prior_weights
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max(initial=0)
        weights = weights - step / max(max_logit_change, 1)
        if max_logit_change < _TOLERANCE:
            return weights
    raise ArithmeticError("the span classifier did not settle")


def _span_features(span: Column, labelers: Sequence[Labeler]) -> list[Column]:
    """Return the votes, followed by kind and shape indicators that let the model generalise beyond the labelers."""
    indicators = [
        *(span["kind"] == kind for kind in KINDS),
        span["end"] - span["start"] >= 32,
        span["before"].rlike(r"""[:=]\s*["']?\z"""),
    ]
    return [
        *(labeler(span) for labeler in labelers),
        *(indicator.cast("int") for indicator in indicators),
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
