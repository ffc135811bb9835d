"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1200
BATCH_ROWS = 256
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4
FOLDS = 4
TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives bit-identical results for a row regardless of batching.
        projected = np.einsum("ij,jk->ik", features.astype(float), self.hidden_weights)
        hidden = np.maximum(projected + self.hidden_bias, 0)
        return (hidden * self.output_weights).sum(axis=1) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train on all rows and calibrate the temperature on out-of-fold logits.

    If either class is missing, return a constant model that predicts the positive rate with
    Laplace (add-one) smoothing.
    """
    positive_count = labels.sum()
    if positive_count in (0, len(labels)):
        log_odds = np.log([(positive_count + 1) / (len(labels) - positive_count + 1)])
        return Network(
            np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), log_odds
        )

    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        oof_logits[is_holdout] = _train(
            features[~is_holdout], labels[~is_holdout], seed
        ).logits(features[is_holdout])
    return replace(
        _train(features, labels, seed), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimizes log loss.

    Labels are smoothed with one pseudo-count per class (Platt, 1999), so that classes that happen
    to be separable do not drive every probability to 0 or 1.
    """
    positive_count = labels.sum()
    targets = np.where(
        labels == 1,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimize log loss using Adam, with the learning rate decaying linearly to zero."""
    rng = np.random.RandomState(seed)
    feature_means = features.mean(axis=0, dtype=float)
    inputs = features - feature_means
    parameters = [
        rng.normal(size=(inputs.shape[1], HIDDEN_UNITS)) * 0.3,
        np.zeros(HIDDEN_UNITS),
        rng.normal(size=HIDDEN_UNITS) / np.sqrt(HIDDEN_UNITS),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, STEPS + 1):
        batch_indices = rng.randint(len(labels), size=BATCH_ROWS)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    hidden_bias -= feature_means @ hidden_weights
    return Network(*parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
