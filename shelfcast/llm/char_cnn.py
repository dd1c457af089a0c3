"""A character-level CNN that classifies a value together with its surrounding context.

Filters are convolved over character embeddings, then max- and mean-pooled separately over three
zones: left context, value and right context. This handles values of any length without truncation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.adam import Weights, optimize_adam, init_weights
from shelfcast.llm.logistic import sigmoid

_N_CHARACTERS = 129  # ASCII, plus one id shared by all non-ASCII characters.
_N_ZONES = 3
_FILTER_WIDTH = 7
_PADDING = "\0" * (_FILTER_WIDTH // 2)
_PLACES_AT_ONCE = 16_384
_VALUE_BATCH_SIZE = 1_024
# Negative slope of the hidden units. With a plain ReLU, all units can die during training.
_LEAKY_RELU_SLOPE = 0.01


class ValueWithContext(NamedTuple):
    """A non-empty value with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharCnn:
    """Embedding, convolution, pooling and one hidden layer. Biases use a trailing input of 1."""

    weights: Weights

    @classmethod
    def untrained(
        cls,
        embedding_dim: int = 8,
        n_filters: int = 32,
        n_hidden: int = 16,
        seed: int = 0,
    ) -> CharCnn:
        """Create a model with random weights."""
        weights = init_weights(
            np.random.default_rng(seed),
            embedding=(_N_CHARACTERS, embedding_dim),
            filters=(n_filters, _FILTER_WIDTH * embedding_dim + 1),
            hidden=(n_hidden, 2 * _N_ZONES * n_filters + 1),
            output=(n_hidden + 1,),
        )
        return cls(weights)

    def fit(
        self,
        values: Sequence[ValueWithContext],
        labels: np.ndarray,
        n_steps: int,
        batch_size: int = 32,
        seed: int = 0,
    ) -> None:
        """Train on values and their 0/1 labels."""
        rng = np.random.default_rng(seed)

        def compute_batch_gradients() -> Weights:
            batch = rng.integers(len(values), size=batch_size)
            return self.gradients([values[i] for i in batch], labels[batch])

        optimize_adam(self.weights, compute_batch_gradients, n_steps, rate=0.01)

    def logits(self, values: Sequence[ValueWithContext]) -> np.ndarray:
        """Return the logit for each value."""
        scores = np.empty(len(values))
        for start in range(0, len(values), _VALUE_BATCH_SIZE):
            batch = slice(start, start + _VALUE_BATCH_SIZE)
            pooled = self._pool(*_build_windows(values[batch]))
            scores[batch] = self._hidden(pooled) @ self.weights["output"]
        return scores

    def gradients(
        self, values: Sequence[ValueWithContext], labels: np.ndarray
    ) -> Weights:
        """Return the gradients of the mean log loss."""
        weights, (windows, zone_ids) = self.weights, _build_windows(values)
        inputs, activations = self._convolve(windows)
        pooled = self._pool(windows, zone_ids)
        hidden = self._hidden(pooled)

        d_logits = (sigmoid(hidden @ weights["output"]) - labels).astype(
            hidden.dtype
        ) / len(labels)
        slopes = np.where(hidden > 0, 1, _LEAKY_RELU_SLOPE).astype(hidden.dtype)
        d_hidden = (np.outer(d_logits, weights["output"]) * slopes)[:, :-1]
        d_pooled = (d_hidden @ weights["hidden"][:, :-1]).reshape(pooled.shape)
        is_max = activations == pooled[zone_ids, 0]
        n_maxima = np.add.reduceat(is_max, _zone_starts(zone_ids), dtype=hidden.dtype)
        d_mean = d_pooled[:, 1] / np.bincount(zone_ids)[:, None].astype(hidden.dtype)
        d_activations = (d_pooled[:, 0] / np.maximum(n_maxima, 1))[
            zone_ids
        ] * is_max + d_mean[zone_ids]
        d_activations *= activations > 0

        d_embedded = (d_activations @ weights["filters"][:, :-1]).reshape(
            windows.size, -1
        )
        char_ids = windows.ravel().astype(np.intp)
        d_embedding_columns = [
            np.bincount(char_ids, d_feature, _N_CHARACTERS)
            for d_feature in d_embedded.T
        ]
        return {
            "embedding": np.column_stack(d_embedding_columns),
            "filters": d_activations.T @ inputs,
            "hidden": d_hidden.T @ _append_bias_column(pooled.reshape(len(values), -1)),
            "output": d_logits @ hidden,
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = _append_bias_column(
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        return inputs, np.maximum(inputs @ self.weights["filters"].T, 0)

    def _pool(self, windows: np.ndarray, zone_ids: np.ndarray) -> np.ndarray:
        """Max- and mean-pool each filter's activations per zone, in chunks of bounded size."""
        filters = self.weights["filters"]
        pooled = np.zeros((zone_ids[-1] + 1, 2, len(filters)), filters.dtype)
        for offset in range(0, len(windows), _PLACES_AT_ONCE):
            chunk = slice(offset, offset + _PLACES_AT_ONCE)
            activations = self._convolve(windows[chunk])[1]
            starts = _zone_starts(zone_ids[chunk])
            pooled_view = pooled[zone_ids[offset] : zone_ids[offset] + len(starts)]
            pooled_view[:, 0] = np.maximum(
                pooled_view[:, 0], np.maximum.reduceat(activations, starts)
            )
            pooled_view[:, 1] += np.add.reduceat(activations, starts)
        pooled[:, 1] /= np.bincount(zone_ids)[:, None]
        return pooled

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        features = _append_bias_column(pooled.reshape(len(pooled) // _N_ZONES, -1))
        pre_activations = features @ self.weights["hidden"].T
        return _append_bias_column(
            np.maximum(pre_activations, _LEAKY_RELU_SLOPE * pre_activations)
        )


def _build_windows(values: Sequence[ValueWithContext]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding window of character ids and the zone id for each position."""
    zones = [
        part
        for before, value, after in values
        for part in (_PADDING + before, value, after + _PADDING)
    ]
    code_points = np.frombuffer(
        "".join([_PADDING, *zones, _PADDING]).encode("utf-32-le"), np.uint32
    )
    char_ids = np.minimum(code_points, _N_CHARACTERS - 1).astype(np.uint8)
    zone_ids = np.repeat(np.arange(len(zones)), [len(part) for part in zones])
    return sliding_window_view(char_ids, _FILTER_WIDTH), zone_ids


def _zone_starts(zone_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(zone_ids, prepend=-1))


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.concatenate([matrix, np.ones_like(matrix[:, :1])], axis=1)
