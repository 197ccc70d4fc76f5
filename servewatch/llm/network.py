"""A two-layer neural network for binary classification, calibrated with temperature scaling.

Temperature scaling follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.01

# Every Nth example is held out from training and used to fit the temperature.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one hidden ReLU layer, and a single output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        hidden = np.maximum(
            (features - self.center) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, seed: int = 0
) -> Network:
    """Train with Adam on log loss. Examples must be pre-shuffled. With no examples, the network always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = [
        rng.normal(0, np.sqrt(2 / n_features), (n_features, n_hidden)),
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), *weights)

    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_INTERVAL == 0
    center = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0, dtype=np.float64) + 1e-3
    inputs = (features[~is_holdout] - center) / scale
    targets = labels[~is_holdout]
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch], targets[batch])
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    network = Network(center, scale, *weights)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature in [1/4, 16] that minimises log loss. Return 1 if there are no examples."""
    if not len(labels):
        return 1.0
    margins = np.where(labels == 1, logits, -logits)
    return float(
        min(
            np.geomspace(1 / 4, 16, 241),
            key=lambda t: np.logaddexp(0, -margins / t).sum(),
        )
    )


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (_sigmoid(hidden @ output_weights + output_bias) - targets) / len(targets)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
