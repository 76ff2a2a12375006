"""Forward and backward passes of the convolutional remaining-life network.

Each of three temporal convolutions is followed by ReLU, batch normalization and max pooling. Global
average pooling then feeds two dense layers with ReLU, batch normalization and dropout, and one linear
output. See `network_training` for the training loop.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Row, SparkSession

from wearline.functions.arrays import mix64
from wearline.models.base import ArrayModel, save_model_record, shape_from_record
from wearline.models.window_set import WindowShape

# The layers after the first of each kind: (filters, kernel size), and (units, dropout rate).
_FIXED_CONV_LAYERS = ((32, 3), (16, 2))
_FIXED_DENSE_LAYER = (50, 0.2)

_BATCH_NORM_EPSILON = 1e-3
_BATCH_NORM_MOMENTUM = 0.05
# Inference batch size, chosen to keep the activations in the CPU cache.
_WINDOWS_PER_BATCH = 256
_SCHEMA = (
    "filters int, kernel_size int, hidden_units int, dropout_rate double, parameters array<float>, "
    "centers array<double>, spreads array<double>, label_center double, label_spread double"
)


class Layer(NamedTuple):
    """Views of one layer's weights, bias and batch normalization state in a flat parameter vector."""

    weights: np.ndarray
    bias: np.ndarray
    gain: np.ndarray
    shift: np.ndarray
    running_mean: np.ndarray
    running_variance: np.ndarray


class _ForwardCache(NamedTuple):
    """Values a hidden layer caches for backpropagation. `passed` is its pooling mask or scaled dropout mask."""

    layer: Layer
    inputs: np.ndarray
    is_active: np.ndarray
    centered: np.ndarray
    scale: np.ndarray
    passed: np.ndarray | float


@dataclass(frozen=True)
class Architecture:
    """The network's layer sizes. Only the first convolution and the first dense layer are tunable."""

    shape: WindowShape = WindowShape()
    filters: int = 64
    kernel_size: int = 3
    hidden_units: int = 100
    dropout_rate: float = 0.3

    def __post_init__(self) -> None:
        if min(self.filters, self.kernel_size, self.hidden_units) < 1:
            raise ValueError(
                "Every layer needs at least one unit and a kernel of at least one step"
            )
        if not 0 <= self.dropout_rate < 1:
            raise ValueError("A dropout rate must lie from 0 to below 1")

    @property
    def convolutions(self) -> tuple[tuple[int, int], ...]:
        return (self.filters, self.kernel_size), *_FIXED_CONV_LAYERS

    @property
    def dense(self) -> tuple[tuple[int, float], ...]:
        return (self.hidden_units, self.dropout_rate), _FIXED_DENSE_LAYER

    def size(self) -> int:
        return sum((fan_in + 5) * fan_out for fan_in, fan_out in self._matrix_shapes())

    def layers(self, vector: np.ndarray) -> list[Layer]:
        """Split a flat parameter or gradient vector into per-layer views."""
        layers, start = [], 0
        for fan_in, fan_out in self._matrix_shapes():
            block = vector[start : start + (fan_in + 5) * fan_out].reshape(-1, fan_out)
            layers.append(Layer(block[:fan_in], *block[fan_in:]))
            start += block.size
        return layers

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return a parameter vector with Glorot-uniform weights and identity batch normalization."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(self.size(), np.float32)
        for layer in self.layers(vector):
            limit = np.sqrt(6 / sum(layer.weights.shape))
            layer.weights[:] = rng.uniform(-limit, limit, layer.weights.shape)
            layer.gain[:] = layer.running_variance[:] = 1
        return vector

    def _matrix_shapes(self) -> list[tuple[int, int]]:
        shapes, in_channels = [], len(self.shape.inputs)
        for out_channels, kernel_size in (
            *self.convolutions,
            *((units, 1) for units, _ in self.dense),
            (1, 1),
        ):
            shapes.append((in_channels * kernel_size, out_channels))
            in_channels = out_channels
        return shapes


@dataclass(frozen=True)
class Network(ArrayModel):
    """A network with its input scaler. It is trained on standardized labels."""

    architecture: Architecture
    parameters: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    label_center: float
    label_spread: float

    @property
    def shape(self) -> WindowShape:
        return self.architecture.shape

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Scale input rows or windows and cast them to the parameter dtype."""
        return ((values - self.centers) / self.spreads).astype(self.parameters.dtype)

    def predict(self, values: np.ndarray) -> np.ndarray:
        return self._in_cycles(
            [self._outputs(batch) for batch in _split_into_batches(values)]
        )

    def draw(self, values: np.ndarray, n_draws: int, seeds: np.ndarray) -> np.ndarray:
        """Return Monte Carlo dropout predictions, shaped (window, draw)."""
        seed_offsets = mix64(
            np.arange(1, n_draws * self._n_dense_units + 1, dtype=np.uint64)
        )
        outputs = []
        for batch, batch_seeds in zip(
            _split_into_batches(values), _split_into_batches(seeds), strict=True
        ):
            dropout_noise = mix64(mix64(batch_seeds[:, None] + seed_offsets)) / 2.0**64
            outputs.append(
                self._outputs(
                    batch, dropout_noise.reshape(-1, self._n_dense_units), n_draws
                )
            )
        return self._in_cycles(outputs).reshape(len(values), n_draws)

    def gradient(self, values: np.ndarray) -> np.ndarray:
        forward_passes = map(
            self._forward, map(self.scaled, _split_into_batches(values))
        )
        gradients = [
            self._backward(np.ones_like(output), *cached)
            for output, *cached in forward_passes
        ]
        return np.concatenate(gradients, dtype=np.float64) * self.label_spread

    def learn_from(
        self, values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one training pass and return the residuals in cycles and the gradient of the standardized loss.

        Updates the batch normalization running statistics in place.
        """
        return self.learn_from_scaled(self.scaled(values), labels, rng)

    def learn_from_scaled(
        self, scaled: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `learn_from`, but for windows of pre-scaled rows, which avoids rescaling a row in every window."""
        output, *cached = self._forward(
            scaled, rng.random((len(scaled), self._n_dense_units)), training=True
        )
        residuals = output - ((labels - self.label_center) / self.label_spread).astype(
            output.dtype
        )
        gradient = self._backward(
            2 * residuals / len(residuals), *cached, training=True
        )
        return residuals.astype(np.float64) * self.label_spread, gradient

    def save(self, spark: SparkSession, path: str) -> None:
        (_, *hyperparameters), *fitted_values = astuple(self)
        save_model_record(spark, path, self, _SCHEMA, *hyperparameters, *fitted_values)

    @classmethod
    def from_row(cls, row: Row) -> Network:
        return cls(
            Architecture(
                shape_from_record(row),
                row.filters,
                row.kernel_size,
                row.hidden_units,
                row.dropout_rate,
            ),
            np.array(row.parameters, np.float32),
            np.array(row.centers),
            np.array(row.spreads),
            row.label_center,
            row.label_spread,
        )

    @property
    def _n_dense_units(self) -> int:
        return sum(units for units, _ in self.architecture.dense)

    def _in_cycles(self, outputs: list[np.ndarray]) -> np.ndarray:
        return (
            np.concatenate(outputs, dtype=np.float64) * self.label_spread
            + self.label_center
        )

    def _outputs(
        self,
        values: np.ndarray,
        dropout_noise: np.ndarray | None = None,
        n_draws: int = 1,
    ) -> np.ndarray:
        return self._forward(
            self.scaled(values), dropout_noise, n_draws=n_draws, traced=False
        )[0]

    def _forward(
        self,
        scaled: np.ndarray,
        dropout_noise: np.ndarray | None = None,
        training: bool = False,
        n_draws: int = 1,
        traced: bool = True,
    ) -> tuple[np.ndarray, Layer, np.ndarray, list[_ForwardCache]]:
        """Return the outputs, the output layer, its input and, if `traced`, the hidden layers' caches.

        A dense unit is dropped if its value in `dropout_noise` is below its layer's dropout rate.
        """
        layers = iter(self.architecture.layers(self.parameters))
        caches = []
        x = scaled.swapaxes(0, 1)
        for filters, kernel_size in self.architecture.convolutions:
            y, cached = _hidden_forward(
                _im2col(x, kernel_size), next(layers), training, traced
            )
            y = y.reshape(len(x), len(scaled), filters)
            x = _max_pool(y)
            if traced:
                caches.append(_ForwardCache(*cached, _max_pool_mask(y)))
        x = np.repeat(x.mean(axis=0), n_draws, axis=0)
        for units, rate in self.architecture.dense:
            x, cached = _hidden_forward(x, next(layers), training, traced)
            dropout_mask = 1.0
            if dropout_noise is not None:
                dropout_mask = (dropout_noise[:, :units] >= rate).astype(x.dtype) / (
                    1 - rate
                )
                x = x * dropout_mask
                dropout_noise = dropout_noise[:, units:]
            if traced:
                caches.append(_ForwardCache(*cached, dropout_mask))
        output_layer = next(layers)
        return (
            (x @ output_layer.weights + output_layer.bias)[:, 0],
            output_layer,
            x,
            caches,
        )

    def _backward(
        self,
        d_output: np.ndarray,
        output_layer: Layer,
        features: np.ndarray,
        caches: list[_ForwardCache],
        training: bool = False,
    ) -> np.ndarray:
        """Backpropagate `d_output` to the parameters if `training`, otherwise to the scaled inputs."""
        architecture = self.architecture
        flat_gradient = np.zeros_like(self.parameters)
        *hidden_grads, output_layer_grad = architecture.layers(flat_gradient)
        output_layer_grad.weights[:, 0], output_layer_grad.bias[:] = (
            d_output @ features,
            d_output.sum(),
        )
        dx = d_output[:, None] * output_layer.weights.T
        for _ in architecture.dense:
            cache = caches.pop()
            dx = (
                _hidden_backward(dx * cache.passed, cache, hidden_grads.pop(), training)
                @ cache.layer.weights.T
            )
        n_pooled_steps = (len(caches[-1].passed) + 1) // 2
        dx = np.repeat(dx[None] / n_pooled_steps, n_pooled_steps, axis=0)
        for filters, kernel_size in reversed(architecture.convolutions):
            cache = caches.pop()
            dy = np.repeat(dx, 2, axis=0)[: len(cache.passed)]
            dy *= cache.passed
            dz = _hidden_backward(
                dy.reshape(-1, filters), cache, hidden_grads.pop(), training
            )
            if training and not caches:
                return flat_gradient
            d_patches = dz @ cache.layer.weights.T
            dx = _summed_over_taps(
                d_patches.reshape(
                    *dy.shape[:2], kernel_size, d_patches.shape[1] // kernel_size
                )
            )
        return dx.swapaxes(0, 1)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_WINDOWS_PER_BATCH, len(values), _WINDOWS_PER_BATCH))


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), rows.dtype) @ rows


def _hidden_forward(
    inputs: np.ndarray, layer: Layer, training: bool, traced: bool
) -> tuple[np.ndarray, tuple]:
    """Apply a linear layer, ReLU and batch norm. If `traced`, also return the leading `_ForwardCache` fields."""
    activations = inputs @ layer.weights
    activations += layer.bias
    activations.clip(0, np.inf, out=activations)
    is_active = activations > 0 if traced else None
    mean = (
        _column_sums(activations) / len(activations) if training else layer.running_mean
    )
    centered = np.subtract(activations, mean, out=activations)
    variance = (
        _column_sums(centered**2) / len(activations)
        if training
        else layer.running_variance
    )
    if training:
        layer.running_mean[:] += _BATCH_NORM_MOMENTUM * (mean - layer.running_mean)
        layer.running_variance[:] += _BATCH_NORM_MOMENTUM * (
            variance - layer.running_variance
        )
    inv_std = 1 / np.sqrt(variance + _BATCH_NORM_EPSILON)
    outputs = np.multiply(
        centered, inv_std * layer.gain, out=None if traced else centered
    )
    outputs += layer.shift
    return outputs, (layer, inputs, is_active, centered, inv_std) if traced else ()


def _hidden_backward(
    dy: np.ndarray, cache: _ForwardCache, gradient: Layer, training: bool
) -> np.ndarray:
    """Fill in the layer's `gradient` and convert `dy` in place to the pre-activation gradient."""
    gradient.gain[:], gradient.shift[:] = _column_sums(
        dy * cache.centered
    ) * cache.scale, _column_sums(dy)
    if training:
        dy -= gradient.shift / len(dy)
        dy -= cache.centered * (cache.scale * gradient.gain / len(dy))
    dy *= cache.layer.gain * cache.scale
    dy *= cache.is_active
    gradient.weights[:], gradient.bias[:] = cache.inputs.T @ dy, _column_sums(dy)
    return dy


def _im2col(x: np.ndarray, kernel_size: int) -> np.ndarray:
    """Unfold `x` into zero-padded convolution patches, with one row per step and window."""
    steps, n_windows, channels = x.shape
    padded = np.zeros((n_windows, steps + kernel_size - 1, channels), x.dtype).swapaxes(
        0, 1
    )
    padded[(kernel_size - 1) // 2 :][:steps] = x
    # A window's steps are contiguous in memory, so widening a row extends it over the following steps.
    patches = as_strided(
        padded,
        (steps, n_windows, kernel_size * channels),
        (*padded.strides[:2], padded.itemsize),
    )
    return patches.copy().reshape(-1, kernel_size * channels)


def _summed_over_taps(d_patches: np.ndarray) -> np.ndarray:
    """Backpropagate through `_im2col` (col2im), given gradients shaped (step, window, tap, channel)."""
    steps, n_windows, kernel_size, channels = d_patches.shape
    padded = np.zeros((steps + kernel_size - 1, n_windows, channels), d_patches.dtype)
    for tap in range(kernel_size):
        padded[tap : tap + steps] += d_patches[:, :, tap]
    return padded[(kernel_size - 1) // 2 :][:steps]


def _max_pool(x: np.ndarray) -> np.ndarray:
    """Return the maximum of each pair of steps. An unpaired last step is kept unchanged."""
    pooled = np.empty_like(x[0::2])
    pooled[-1] = x[-1]
    np.maximum(x[0:-1:2], x[1::2], out=pooled[: len(x) // 2])
    return pooled


def _max_pool_mask(x: np.ndarray) -> np.ndarray:
    """Return a mask of the steps that `_max_pool` selects. Ties go to the first step."""
    mask = np.ones(x.shape, dtype=bool)
    mask[1::2] = x[1::2] > x[0:-1:2]
    mask[0:-1:2] = ~mask[1::2]
    return mask
