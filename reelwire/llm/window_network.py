"""A small feed-forward network that predicts the class of a masked token from its context window."""

from __future__ import annotations

import math

import numpy as np

# Context tokens on each side. Token sequences are padded with this many zeros before, between and after documents.
CONTEXT_RADIUS = 2

_EMBEDDING_SIZE = 12
_HIDDEN_SIZE = 32
_BATCH_SIZE = 1024
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])


class WindowNetwork:
    """Masked-token classifier with one hidden layer.

    `classes` maps each token ID to its class. All model parameters are views into the flat `weights` array.
    """

    def __init__(
        self, classes: np.ndarray, weights: np.ndarray | None = None, seed: int = 0
    ):
        self.classes = classes
        n_classes = int(classes.max()) + 1
        shapes = [
            (len(classes), _EMBEDDING_SIZE),
            (_HIDDEN_SIZE, len(_CONTEXT_OFFSETS) * _EMBEDDING_SIZE),
            (_HIDDEN_SIZE, 1),
            (n_classes, _HIDDEN_SIZE),
            (n_classes, 1),
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, 0.15, end_offsets[-1])
        self.weights = weights.astype(np.float32)
        params = (
            param.reshape(shape)
            for param, shape in zip(np.split(self.weights, end_offsets[:-1]), shapes)
        )
        (
            self._embedding,
            self._hidden,
            self._hidden_bias,
            self._output,
            self._output_bias,
        ) = params

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log-probability of each non-padding token's class given its context."""
        positions = np.flatnonzero(token_ids > 0)
        log_probs = np.empty(len(positions), np.float32)
        for start in range(0, len(positions), _BATCH_SIZE):
            batch = positions[start : start + _BATCH_SIZE]
            *_, logits = self._forward(token_ids[batch[:, None] + _CONTEXT_OFFSETS])
            target_logits = logits[
                self.classes[token_ids[batch]], np.arange(len(batch))
            ]
            log_probs[start : start + _BATCH_SIZE] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def train(
        self, token_ids: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> None:
        """Train for one epoch with AdaGrad, masking each non-padding token once in random order."""
        positions = rng.permutation(np.flatnonzero(token_ids > 0))
        squared_grad_sum = np.full_like(self.weights, 1e-4)
        for start in range(0, len(positions), _BATCH_SIZE):
            batch = positions[start : start + _BATCH_SIZE]
            grad = self.gradient(
                token_ids[batch[:, None] + _CONTEXT_OFFSETS],
                self.classes[token_ids[batch]],
            )
            squared_grad_sum += grad * grad
            grad *= learning_rate
            self.weights -= grad / np.sqrt(squared_grad_sum)

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss, in the same layout as `weights`."""
        inputs, hidden, logits = self._forward(contexts)
        logits_grad = np.exp(logits, out=logits)
        logits_grad *= 1 / (len(targets) * logits_grad.sum(axis=0))
        logits_grad[targets, np.arange(len(targets))] -= 1 / len(targets)
        hidden_grad = self._output.T @ logits_grad
        hidden_grad *= hidden > 0
        embedding_indices = (
            np.arange(self._embedding.size)
            .reshape(self._embedding.shape)
            .take(contexts, axis=0)
        )
        embedding_grad = np.zeros(self._embedding.size, np.float32)
        np.add.at(
            embedding_grad,
            embedding_indices.ravel(),
            (hidden_grad.T @ self._hidden).ravel(),
        )
        grads = (
            embedding_grad,
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
            logits_grad @ hidden.T,
            logits_grad.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in grads])

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Activations have the batch dimension last, so sums over classes are vectorized.
        inputs = self._embedding.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self._hidden @ inputs.T
        hidden += self._hidden_bias
        logits = self._output @ np.maximum(hidden, 0, out=hidden)
        logits += self._output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
