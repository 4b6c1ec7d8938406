"""A dense classifier head that outputs logits, with an optional hidden layer and dropout."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from oddsmith.vision.export import Layer, serialize_onnx_model


@dataclass(frozen=True)
class Architecture:
    """The layer configuration of a network whose weights are stored in one flat vector.

    `hidden` sets the width of an optional ReLU layer, and `dropout` is that layer's dropout rate
    during training. The last row of each layer's weight matrix is its bias.
    """

    input_shape: tuple[int, ...]
    classes: int
    hidden: int = 0
    dropout: float = 0.0

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's weight matrix, including the bias row."""
        widths = [
            math.prod(self.input_shape),
            *filter(None, [self.hidden]),
            self.classes,
        ]
        return [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]

    @property
    def parameter_count(self) -> int:
        """The number of weights and biases."""
        return sum(map(math.prod, self.layer_shapes))

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(weights, list(accumulate(map(math.prod, self.layer_shapes))))
        return [part.reshape(shape) for part, shape in zip(parts, self.layer_shapes)]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return Glorot-uniform weights and zero biases."""
        weights = np.zeros(self.parameter_count, np.float32)
        rng = np.random.default_rng(seed)
        for layer in self._layers(weights):
            layer[:-1] = rng.uniform(-1, 1, layer[:-1].shape) * math.sqrt(
                6 / sum(layer.shape)
            )
        return weights

    def logits(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute the logits for a batch of flattened inputs."""
        return self._forward(weights, inputs, None)[0]

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's logits with dropout, and the gradient of the mean cross-entropy."""
        logits, tape = self._forward(weights, inputs, rng)
        delta = np.exp(log_softmax(logits))
        delta[np.arange(len(labels)), labels] -= 1
        delta /= len(labels)

        gradient = np.empty_like(weights)
        layers = self._layers(weights)
        layer_grads = self._layers(gradient)
        for i, (layer_input, mask) in reversed(list(enumerate(tape))):
            delta = mask * delta
            layer_grads[i][:-1], layer_grads[i][-1] = layer_input.T @ delta, delta.sum(
                axis=0
            )
            if i:
                delta = delta @ layers[i][:-1].T
        return logits, gradient

    def _forward(self, weights, x, rng) -> tuple[np.ndarray, list]:
        """Return the logits, plus each layer's input and ReLU/dropout mask for backpropagation."""
        layers, tape = iter(self._layers(weights)), []
        if self.hidden:
            pre_activation = _affine(x, next(layers))
            mask = (pre_activation > 0).astype(x.dtype)
            if rng is not None and self.dropout:
                mask *= (rng.random(mask.shape) >= self.dropout) / (1 - self.dropout)
            tape.append((x, mask))
            x = pre_activation * mask
        return _affine(x, next(layers)), [*tape, (x, 1)]

    def export(self, weights: np.ndarray) -> bytes:
        """Serialize the network with these weights as an ONNX model that outputs logits."""
        onnx_layers = [Layer("Flatten")]
        for layer in self._layers(weights):
            onnx_layers += [Layer("Gemm", [layer[:-1], layer[-1]]), Layer("Relu")]
        return serialize_onnx_model(self.input_shape, onnx_layers[:-1])


def _affine(x: np.ndarray, layer: np.ndarray) -> np.ndarray:
    return x @ layer[:-1] + layer[-1]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
