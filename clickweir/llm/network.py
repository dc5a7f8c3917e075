"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo et al., "On Calibration of Modern Neural Networks" (2017). Fitting is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
CALIBRATION_FOLDS = 3

_STEPS = 1000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Use einsum instead of matmul so that a row's floating-point rounding does not depend on its batch.
        hidden = (
            np.einsum("nd,dh->nh", features - self.centre, self.hidden_weights)
            + self.hidden_bias
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network on all rows, and fit its temperature on out-of-fold logits."""
    network = _train(features, labels)
    if min(np.sum(labels == 0), np.sum(labels == 1)) < CALIBRATION_FOLDS:
        return network
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    logits = np.empty(len(labels))
    for holdout_mask in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        logits[holdout_mask] = _train(
            features[~holdout_mask], labels[~holdout_mask]
        ).logits(features[holdout_mask])
    return replace(network, temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's label smoothing limits overfitting on small samples."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise log loss with Adam, using random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(0)
    feature_means = features.mean(axis=0)
    n_features = features.shape[1]
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            parameters, features[batch_indices] - feature_means, labels[batch_indices]
        )
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return Network(feature_means, *parameters)


def _compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ output_error + _WEIGHT_DECAY * output_weights,
        output_error.sum(keepdims=True),
    ]
