"""A small causal self-attention network with backpropagation, implemented in NumPy.

A single head attends over a window of subword embeddings, and a hidden layer predicts the next
token's class from the current embedding and the context vector. With one head, the query and key
projections are fused into one matrix, and the value projection is absorbed into the hidden layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fieldwork.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Clip attention scores and logits to this magnitude so softmax can skip the max-subtraction pass.
_LOGIT_LIMIT = 30

# Class logits are computed in base 2 because ``exp2`` is faster than ``exp``.
_BITS_PER_NAT = math.log2(math.e)

# Embedding learning rate multiplier for a single token occurrence, relative to the dense layers.
_EMBEDDING_GAIN = 2

# Mini-batch size, chosen so the intermediate arrays fit in the CPU cache.
WINDOWS_PER_STEP = 96


class Windows(NamedTuple):
    """Input id windows. ``targets`` are the next tokens for a row's last inputs; ``scored`` masks out padding."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    text: np.ndarray

    def steps(self, order: np.ndarray) -> Iterator[Windows]:
        for start in range(0, len(order), WINDOWS_PER_STEP):
            batch_indices = order[start : start + WINDOWS_PER_STEP]
            yield Windows(*(array[batch_indices] for array in self))


class Layers(NamedTuple):
    """Per-layer views into a flat array of weights or gradients."""

    query_key: np.ndarray
    distance_bias: np.ndarray
    from_current: np.ndarray
    from_context: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray
    embeddings: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward pass activations cached for the backward pass."""

    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray


def _clip(values: np.ndarray, limit: float) -> np.ndarray:
    """Clip to ``[-limit, limit]`` only if needed: few arrays exceed it, and checking is faster than clipping."""
    return (
        values
        if -limit <= values.min() and values.max() <= limit
        else np.clip(values, -limit, limit)
    )


def _group_windows(values: np.ndarray) -> np.ndarray:
    """Reshape to eight windows per matrix where possible, the fastest size for multiplying by the weights."""
    return values.reshape(len(values) // math.gcd(len(values), 8), -1, values.shape[-1])


def _grouped_matmul(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``inputs @ weights`` over groups of windows."""
    return (_group_windows(inputs) @ weights).reshape(*inputs.shape[:-1], -1)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, a matmul with ones is several times faster than ``sum``."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _window_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the first axis, using the same matmul optimization as ``_row_sums``."""
    return (
        np.ones(len(values), values.dtype) @ values.reshape(len(values), -1)
    ).reshape(values.shape[1:])


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose. Small matmuls are much faster on a copy than on a strided view."""
    return np.ascontiguousarray(matrices.mT)


def _weight_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    """Compute a weight gradient by summing the outer products over all positions."""
    return _window_sums(_group_windows(inputs).mT @ _group_windows(d_outputs))


@dataclass(frozen=True)
class AttentionNetwork:
    """Network architecture. Windows start ``stride`` tokens apart, and their overlap is used only as context."""

    window: int = 32
    stride: int = 24
    width: int = 16
    hidden: int = 32
    classes: int = 64

    def _dense_shapes(self) -> list[tuple[int, ...]]:
        hidden_shape = (self.width, self.hidden)
        return [
            (self.width, self.width),
            (self.window,),
            hidden_shape,
            hidden_shape,
            (self.hidden, self.classes),
            (self.classes,),
        ]

    @property
    def dense_size(self) -> int:
        """The number of dense weights, which precede the embeddings in the flat array."""
        return sum(map(math.prod, self._dense_shapes()))

    def layers(self, weights: np.ndarray) -> Layers:
        shapes = self._dense_shapes()
        parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes]))
        return Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, [*shapes, (-1, self.width)])
            )
        )

    def initial_weights(self, vocab_size: int, class_bias: np.ndarray) -> np.ndarray:
        """Initialize weights so the logits equal ``class_bias`` for any context and attention favors nearby tokens."""
        weights = np.random.default_rng(0).normal(
            0, self.width**-0.5, self.dense_size + vocab_size * self.width
        )
        layers = self.layers(weights)
        layers.distance_bias[:] = -np.log1p(np.arange(self.window))
        layers.output[:] = 0
        layers.class_bias[:] = class_bias
        return weights.astype(np.float32)

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray, boundary_id: int
    ) -> Windows:
        """Build sliding windows that score each token, and each text's final ``boundary_id``, exactly once.

        Texts are also left-padded with ``boundary_id``, so no window includes tokens from another text.
        """
        overlap = self.window - self.stride
        window_counts = lengths // self.stride + 1
        starts = lengths_to_offsets(overlap + 1 + window_counts * self.stride)
        padded_ids = np.full(starts[-1] + self.window + 1, boundary_id, np.int32)
        padded_ids[concat_ranges(starts[:-1] + overlap + 1, lengths)] = ids
        text_indices = lengths_to_segment_ids(window_counts)
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * self.stride
        )
        rows = np.lib.stride_tricks.sliding_window_view(padded_ids, self.window + 1)[
            starts[text_indices] + window_offsets
        ]
        loss_mask = (
            np.arange(self.stride) <= (lengths[text_indices] - window_offsets)[:, None]
        )
        return Windows(rows[:, :-1], rows[:, overlap + 1 :], loss_mask, text_indices)

    def _distances(self) -> np.ndarray:
        """Return the relative distance from each query position to each key position; negative for future keys."""
        return np.arange(self.window - self.stride, self.window)[:, None] - np.arange(
            self.window
        )

    def _forward(self, layers: Layers, inputs: np.ndarray) -> _ForwardCache:
        embedded = layers.embeddings.take(inputs, axis=0)
        current = embedded[:, -self.stride :].copy()
        keys = _transpose_contiguous(embedded)
        distances = self._distances()
        queries = _grouped_matmul(current, layers.query_key)
        scores = queries @ keys
        attention = np.exp(_clip(scores, _LOGIT_LIMIT), out=scores)
        attention *= np.exp(layers.distance_bias)[distances] * (distances >= 0)
        attention *= 1 / _row_sums(attention)
        context = attention @ embedded
        hidden = _grouped_matmul(current, layers.from_current)
        hidden += _grouped_matmul(context, layers.from_context)
        np.tanh(hidden, out=hidden)
        logits = _grouped_matmul(hidden, layers.output * _BITS_PER_NAT)
        logits += np.tile(layers.class_bias * _BITS_PER_NAT, (self.stride, 1))
        exp_logits = np.exp2(_clip(logits, _LOGIT_LIMIT * _BITS_PER_NAT), out=logits)
        return _ForwardCache(
            embedded,
            keys,
            current,
            queries,
            attention,
            context,
            hidden,
            exp_logits,
            _row_sums(exp_logits),
        )

    def log_probabilities(
        self, layers: Layers, inputs: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the target class at each scored position."""
        cache = self._forward(layers, inputs)
        target_exp_logits = cache.odds.take(
            np.arange(classes.size) * self.classes + classes.ravel()
        )
        return np.log(target_exp_logits / cache.total_odds.ravel()).reshape(
            classes.shape
        )

    def gradients(
        self,
        layers: Layers,
        inputs: np.ndarray,
        classes: np.ndarray,
        loss_mask: np.ndarray,
    ) -> Layers:
        """Compute gradients of the mean cross-entropy loss. The ``embeddings`` gradient has one row per input token."""
        cache = self._forward(layers, inputs)
        loss_weights = (loss_mask / loss_mask.sum()).astype(cache.odds.dtype)
        d_logits = np.multiply(
            cache.odds, loss_weights[..., None] / cache.total_odds, out=cache.odds
        )
        d_logits.ravel()[
            np.arange(classes.size) * self.classes + classes.ravel()
        ] -= loss_weights.ravel()
        d_hidden = d_logits @ _transpose_contiguous(layers.output)
        d_hidden *= 1 - cache.hidden**2
        d_context = d_hidden @ _transpose_contiguous(layers.from_context)
        d_scores = d_context @ cache.keys
        d_scores -= _row_sums(d_context * cache.context)
        d_scores *= cache.attention
        d_queries = d_scores @ cache.embedded
        d_embedded = cache.attention.mT @ d_context
        d_embedded += d_scores.mT @ cache.queries
        d_embedded[:, -self.stride :] += d_hidden @ _transpose_contiguous(
            layers.from_current
        )
        d_embedded[:, -self.stride :] += d_queries @ _transpose_contiguous(
            layers.query_key
        )
        return Layers(
            query_key=_weight_gradient(cache.current, d_queries),
            distance_bias=np.bincount(
                self._distances().ravel() % self.window, _window_sums(d_scores).ravel()
            ),
            from_current=_weight_gradient(cache.current, d_hidden),
            from_context=_weight_gradient(cache.context, d_hidden),
            output=_weight_gradient(cache.hidden, d_logits),
            class_bias=_window_sums(d_logits).sum(axis=0),
            embeddings=d_embedded.reshape(-1, self.width),
        )


class Trainer:
    """Train the dense layers with Adam, and the embeddings used in each batch with clipped SGD."""

    def __init__(self, network: AttentionNetwork, weights: np.ndarray, rate: float):
        self.network = network
        self.layers = network.layers(weights)
        self.rate = rate
        self.dense = weights[: network.dense_size]
        self.cells = np.arange(self.layers.embeddings.size).reshape(-1, network.width)
        self.mean, self.square, self.steps = (
            np.zeros_like(self.dense),
            np.zeros_like(self.dense),
            0,
        )

    def step(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        *dense_grads, embedding_updates = self.network.gradients(
            self.layers, inputs, classes, loss_mask
        )
        flat_grad = np.concatenate(
            [grad.ravel() for grad in dense_grads], dtype=self.dense.dtype
        )
        self.steps += 1
        self.mean += 0.1 * (flat_grad - self.mean)
        self.square += 0.01 * (flat_grad**2 - self.square)
        bias_correction = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.dense -= (
            self.rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-8)
        )

        # Damp by token frequency so tokens that dominate the batch don't get oversized updates.
        damping = (
            loss_mask.sum()
            / np.sqrt(np.bincount(inputs.ravel())[inputs.reshape(-1, 1)])
        ).astype(embedding_updates.dtype)
        embedding_updates = np.clip(embedding_updates * damping, -1, 1) * (
            -self.rate * _EMBEDDING_GAIN
        )
        np.add.at(
            self.layers.embeddings.reshape(-1),
            self.cells.take(inputs, axis=0).ravel(),
            embedding_updates.ravel(),
        )
