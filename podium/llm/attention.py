"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a matrix with one row per instance, and labels exist only at the bag level:

    h = tanh(x E + e)                        instance encoding
    a = softmax(tanh(h V) * sigmoid(h U) w)  attention weights within a bag
    p = sigmoid(sum(a h) c + b)              bag score
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ENCODING, _ATTENTION = 32, 16
_BATCH_SIZE = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


class _ForwardPass(NamedTuple):
    """Forward pass outputs. `pooled` and `score` are per bag; the other fields are per instance."""

    inputs: np.ndarray
    bag: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention:
    """Gated attention network. An unfitted model scores every bag 0.5."""

    def __init__(self, features: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.centre = np.zeros(features)
        self.weights = {
            "E": init_weights(features, _ENCODING),
            "e": np.zeros(_ENCODING),
            "V": init_weights(_ENCODING, _ATTENTION),
            "U": init_weights(_ENCODING, _ATTENTION),
            "w": init_weights(_ATTENTION),
            "c": np.zeros(_ENCODING),
            "b": np.zeros(1),
        }

    def forward(self, bags: Sequence[np.ndarray]) -> _ForwardPass:
        """Run the forward pass. Every bag must be non-empty."""
        weights = self.weights
        sizes = [len(bag) for bag in bags]
        offsets = np.cumsum([0, *sizes[:-1]])
        bag_indices = np.repeat(np.arange(len(sizes)), sizes)
        inputs = np.concatenate(bags) - self.centre
        encoded = np.tanh(inputs @ weights["E"] + weights["e"])
        content = np.tanh(encoded @ weights["V"])
        gate = _sigmoid(encoded @ weights["U"])
        attention_logits = (content * gate) @ weights["w"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets)[bag_indices]
        )
        attention /= np.add.reduceat(attention, offsets)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        score = _sigmoid(pooled @ weights["c"] + weights["b"])
        return _ForwardPass(
            inputs, bag_indices, encoded, content, gate, attention, pooled, score
        )

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs, bag_indices, encoded, content, gate, attention, pooled, score = (
            self.forward(bags)
        )
        grad_logits = (score - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["c"])[bag_indices]
        grad_attention_logits = attention * (
            (encoded - pooled[bag_indices]) * grad_pooled
        ).sum(axis=1)
        grad_product = np.outer(grad_attention_logits, weights["w"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (1 - encoded**2) * (
            attention[:, None] * grad_pooled
            + grad_content @ weights["V"].T
            + grad_gate @ weights["U"].T
        )
        return {
            "E": inputs.T @ grad_encoded,
            "e": grad_encoded.sum(axis=0),
            "V": encoded.T @ grad_content,
            "U": encoded.T @ grad_gate,
            "w": (content * gate).T @ grad_attention_logits,
            "c": pooled.T @ grad_logits,
            "b": grad_logits.sum(keepdims=True),
        }

    def fit(
        self, bags: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ):
        """Minimise log loss with AdamW on random mini-batches, with linear learning rate decay."""
        self.centre = np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
        rng = np.random.default_rng(seed)
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch = rng.integers(len(bags), size=_BATCH_SIZE)
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(
                [bags[i] for i in batch], labels[batch]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                update = first_moment[name] / (1 - 0.9**step) / denominator
                self.weights[name] -= lr * (update + _WEIGHT_DECAY * self.weights[name])
