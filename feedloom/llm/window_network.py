"""A small neural network that predicts a masked token's class from its context window."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class LayerParameters(NamedTuple):
    """Per-layer views into one flat vector, so parameters can be updated and averaged together."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """An MLP over the embeddings of `reach` tokens per side, with one tanh layer and a softmax."""

    inputs: int = 4096
    reach: int = 2
    width: int = 12
    hidden: int = 32
    classes: int = 64

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.width),
            (self.hidden, 2 * self.reach * self.width),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def layers(self, parameters: np.ndarray) -> LayerParameters:
        """Split a flat parameter or gradient vector into per-layer views."""
        shapes, layers, start = self._shapes(), [], 0
        for rows, columns in shapes:
            layers.append(
                parameters[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return LayerParameters(*layers)

    def initial(self, log_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the class priors regardless of context."""
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        layers.output_bias[:, 0] = log_priors
        return parameters

    @staticmethod
    def _forward(
        layers: LayerParameters, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return embeddings (row per window), activations and shifted logits (column per window)."""
        embedded = layers.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        activations = layers.hidden @ embedded.T
        activations += layers.hidden_bias
        logits = layers.output @ np.tanh(activations, out=activations)
        logits += layers.output_bias
        logits -= logits.max(axis=0)
        return embedded, activations, logits

    def log_probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its window of input ids."""
        *_, logits = self._forward(self.layers(parameters), windows)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood."""
        layers = self.layers(parameters)
        gradient = np.zeros_like(parameters)
        layer_grads = self.layers(gradient)
        embedded, activations, grad_logits = self._forward(layers, windows)
        np.exp(grad_logits, out=grad_logits)
        grad_logits *= 1 / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        ones = np.ones((len(targets), 1), parameters.dtype)
        layer_grads.output[:], layer_grads.output_bias[:] = (
            grad_logits @ activations.T,
            grad_logits @ ones,
        )
        grad_hidden = layers.output.T @ grad_logits
        grad_hidden *= 1 - activations * activations
        layer_grads.hidden[:], layer_grads.hidden_bias[:] = (
            grad_hidden @ embedded,
            grad_hidden @ ones,
        )
        grad_embedded = (grad_hidden.T @ layers.hidden).reshape(-1, self.width)
        for column, values in enumerate(grad_embedded.T):
            np.add.at(layer_grads.embeddings[:, column], windows.ravel(), values)
        return gradient


class AdaGradOptimizer:
    """Gradient descent with per-parameter rates that decay as squared gradients accumulate."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters.copy()
        self._rate = learning_rate
        self._squares = np.ones_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one AdaGrad update to the parameters."""
        self._squares += gradient * gradient
        self.parameters -= self._rate * gradient / np.sqrt(self._squares)
