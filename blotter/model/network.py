"""A feed-forward network with batch-normalized ReLU hidden layers and a single sigmoid output."""

import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from blotter.model.vectors import SparseRows

NORM_EPSILON = 0.001
# Every task receives a copy of the network, so cap its size at 64 MB of doubles.
MAX_PARAMETERS = 8_000_000

_BLOCK_ROWS = 256


class Layer(NamedTuple):
    """Parameters of one layer. `weights` has one column per unit; the output layer has no batch normalization."""

    weights: np.ndarray
    bias: np.ndarray
    gamma: np.ndarray | None = None
    beta: np.ndarray | None = None
    moving_mean: np.ndarray | None = None
    moving_var: np.ndarray | None = None


class Network:
    """A network with layer `sizes` from input to output. Parameters are stored in a flat array for easy averaging."""

    def __init__(self, sizes: Sequence[int], values: np.ndarray | None = None):
        self.sizes = tuple(sizes)
        n_params = self.check_size(self.sizes)
        self.values = np.zeros(n_params) if values is None else values

    @staticmethod
    def check_size(sizes: Sequence[int]) -> int:
        """Return the parameter count for these layer sizes. Raise ValueError if it exceeds `MAX_PARAMETERS`."""
        n_params = sum(
            (n_inputs + n_vectors) * n_units
            for n_inputs, n_vectors, n_units in _layer_shapes(sizes)
        )
        if n_params > MAX_PARAMETERS:
            raise ValueError(
                f"layers of {sizes} need {n_params} parameters, over {MAX_PARAMETERS}"
            )
        return n_params

    @classmethod
    def from_layers(cls, layers: Sequence[Layer]) -> "Network":
        """Build a network by copying the parameters of the given layers."""
        sizes = [len(layers[0].weights), *[len(layer.bias) for layer in layers]]
        return cls(
            sizes,
            np.concatenate(
                [
                    param.ravel()
                    for layer in layers
                    for param in layer
                    if param is not None
                ]
            ),
        )

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialize a network with Glorot-uniform weights and identity batch normalization."""
        network = cls(sizes)
        rng = np.random.default_rng(seed)
        for layer in network.layers():
            limit = np.sqrt(6 / sum(layer.weights.shape))
            layer.weights[:] = rng.uniform(-limit, limit, layer.weights.shape)
            if layer.gamma is not None:
                layer.gamma[:] = layer.moving_var[:] = 1
        return network

    def layers(self) -> list[Layer]:
        """Return the layers in order as writable views of `values`."""
        layers = []
        start = 0
        for n_inputs, n_vectors, n_units in _layer_shapes(self.sizes):
            block = self.values[
                start : start + (n_inputs + n_vectors) * n_units
            ].reshape(-1, n_units)
            layers.append(Layer(block[:n_inputs], *block[n_inputs:]))
            start += block.size
        return layers

    def is_trainable(self) -> np.ndarray:
        """Return a mask over `values` that is True for trainable parameters and False for moving statistics."""
        mask = Network(self.sizes, np.ones(self.values.size, bool))
        for layer in mask.layers()[:-1]:
            layer.moving_mean[:] = layer.moving_var[:] = False
        return mask.values

    def predict(self, features: np.ndarray | SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        weights = self.layers()[0].weights
        if isinstance(features, SparseRows):
            return self.predict_weighted(
                len(features), lambda row_indices: features.times(row_indices, weights)
            )
        return self.predict_weighted(
            len(features), lambda row_indices: features[row_indices] @ weights
        )

    def predict_weighted(
        self, n_rows: int, project_inputs: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Predict probabilities, using `project_inputs(row_indices)` to multiply rows by the first layer's weights.

        Rows are processed in fixed-size blocks, with the last block padded. The summation order of matrix routines
        depends on shape, so a fixed size ensures that identical rows get bitwise-identical scores.
        """
        layers = self.layers()
        folded_layers = [
            _fold_normalization(previous, layer)
            for previous, layer in itertools.pairwise(layers)
        ]
        logits = np.empty(n_rows + _BLOCK_ROWS)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, n_rows, _BLOCK_ROWS):
                pre_activations = project_inputs(
                    np.minimum(np.arange(start, start + _BLOCK_ROWS), n_rows - 1)
                )
                pre_activations += layers[0].bias
                for weights, bias in folded_layers:
                    pre_activations = (
                        np.maximum(pre_activations, 0, out=pre_activations) @ weights
                    )
                    pre_activations += bias
                logits[start : start + _BLOCK_ROWS] = pre_activations[:, 0]
        return sigmoid(logits[:n_rows])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _layer_shapes(sizes: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return `(n_inputs, n_vectors, n_units)` per layer, where `n_vectors` counts bias and batch norm vectors."""
    n_vectors = [len(Layer._fields) - 1] * (len(sizes) - 2) + [1]
    return list(zip(sizes, n_vectors, sizes[1:]))


def _fold_normalization(previous: Layer, layer: Layer) -> tuple[np.ndarray, np.ndarray]:
    """Fold batch normalization, a fixed affine transform at inference, into the next layer's weights and bias."""
    scale = previous.gamma / np.sqrt(previous.moving_var + NORM_EPSILON)
    shift = previous.beta - previous.moving_mean * scale
    return layer.weights * scale[:, None], layer.bias + shift @ layer.weights
