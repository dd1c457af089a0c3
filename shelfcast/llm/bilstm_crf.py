"""A character-level tagger with bidirectional LSTM emission scores and CRF transition scores.

Tag 0 is the outside tag, and every sequence implicitly starts and ends with it. Arrays are
time-major, with the batch of windows on the last axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.adam import Weights, optimize_adam, init_weights
from shelfcast.llm.blocks import lengths_to_offsets, expand_segment_indices

PADDING = 0
OUTSIDE_TAG = 0

WINDOW_CORE, WINDOW_MARGIN = 384, 32
_WINDOW_BATCH_SIZE = 1_024
_MAX_TRANSITION = 1.0
_BATCH_SIZE, _LEARNING_RATE = 48, 0.04


@dataclass(frozen=True)
class BiLstmCrf:
    """A BiLSTM-CRF with both directions stacked. Gate inputs are [previous state, embedding, 1]."""

    weights: Weights

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_tags: int,
        n_hidden: int = 8,
        embedding_dim: int = 6,
        seed: int = 0,
    ) -> BiLstmCrf:
        """Create a model with random weights and a positive forget-gate bias."""
        weights = init_weights(
            np.random.default_rng(seed),
            embedding=(n_symbols, embedding_dim),
            gates=(2, 4 * n_hidden, n_hidden + embedding_dim + 1),
            output=(2, n_tags, n_hidden),
            bias=(n_tags, 1),
            transitions=(n_tags, n_tags),
        )
        weights["gates"][:, n_hidden : 2 * n_hidden, -1] = 0.75
        return cls(weights)

    @property
    def transitions(self) -> np.ndarray:
        """Transition scores from each tag (row) to each next tag (column)."""
        return _MAX_TRANSITION * np.tanh(self.weights["transitions"])

    def fit(
        self, symbols: np.ndarray, tags: np.ndarray, n_steps: int, seed: int = 0
    ) -> None:
        """Train on windows of equal length."""
        rng = np.random.default_rng(seed)

        def compute_batch_gradients() -> Weights:
            batch = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
            return self.gradients(symbols[:, batch], tags[:, batch])

        optimize_adam(self.weights, compute_batch_gradients, n_steps, _LEARNING_RATE)

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return each tag's emission score at every position of every window."""
        return self._scores(self._recur(symbols))

    def tag(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the texts concatenated in ``symbols``.

        Each text is covered by overlapping windows, and each character is scored by the window
        whose core contains it. A single Viterbi path spans the whole text, so tags are consistent
        across window boundaries. Where the outside tag leads by more than any transitions can
        offset, the path must use that tag, so only the remaining segments are decoded.
        """
        candidates = self._open_places(symbols, offsets)
        positions, scores = (np.concatenate(parts) for parts in zip(*candidates))
        starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
        )
        tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
        tags[positions] = viterbi(
            scores, np.diff(starts, append=len(positions)), self.transitions
        )
        return tags

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Weights:
        """Return mean loss gradients: CRF negative log likelihood plus per-position cross-entropy.

        The second term makes the emissions confident without transitions, which ``tag`` exploits.
        """
        weights, activations = self.weights, []
        inputs = self._recur(symbols, activations)
        d_scores, d_transitions = _crf_gradients(
            self._scores(inputs), tags, self.transitions
        )
        d_scores = (d_scores / tags.size).astype(inputs.dtype)

        n_hidden = weights["output"].shape[-1]
        d_directional = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = weights["output"].mT @ d_directional
        gates, cells = (np.stack(part) for part in zip(*activations))
        in_gate, forget_gate, out_gate, candidate = (gates[:, :, i] for i in range(4))
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        cell_tanh = np.tanh(cells)

        d_gates = np.stack(
            [candidate, prev_cells, cell_tanh, in_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
        state_wrt_cell = out_gate * (1 - cell_tanh**2)
        d_gates_flat = d_gates.reshape(len(symbols), 2, 4 * n_hidden, -1)
        recurrent_weights = np.ascontiguousarray(weights["gates"][:, :, :n_hidden].mT)
        d_state = d_cell = 0
        for step in reversed(range(len(symbols))):
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * state_wrt_cell[step]
            d_out_gate = d_gates[step, :, 2] * d_state
            d_gates[step] *= d_cell[:, None]
            d_gates[step, :, 2] = d_out_gate
            d_state = recurrent_weights @ d_gates_flat[step]
            d_cell = d_cell * forget_gate[step]

        d_embedded = weights["gates"][:, :, n_hidden:-1].mT @ d_gates_flat
        d_embedded = d_embedded[:, 0] + d_embedded[::-1, 1]
        d_embedding_columns = [
            np.bincount(symbols.ravel(), d_feature.ravel(), len(weights["embedding"]))
            for d_feature in d_embedded.swapaxes(0, 1)
        ]
        tanh_derivative = _MAX_TRANSITION * (1 - np.tanh(weights["transitions"]) ** 2)
        return {
            "embedding": np.column_stack(d_embedding_columns),
            "gates": (d_gates_flat @ inputs[:-1].mT).sum(axis=0),
            "output": (d_directional @ inputs[1:, :, :n_hidden].mT).sum(axis=0),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions * tanh_derivative / tags.size,
        }

    def _open_places(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score all windows and yield the candidate span positions with their emission scores."""
        transitions = self.transitions
        max_entry_gain = (transitions - transitions[:, [OUTSIDE_TAG]]).max(axis=0)
        max_gain = max_entry_gain + (transitions - transitions[OUTSIDE_TAG]).max(axis=1)

        text_idx, window_idx = expand_segment_indices(
            -(-np.diff(offsets) // WINDOW_CORE)
        )
        core_starts = offsets[text_idx] + window_idx * WINDOW_CORE
        width = WINDOW_CORE + 2 * WINDOW_MARGIN
        windows = sliding_window_view(
            np.insert(symbols, offsets.repeat(width), PADDING), width
        )
        window_starts = core_starts + (text_idx + 1) * width - WINDOW_MARGIN

        for batch in np.array_split(
            np.arange(len(text_idx)), len(text_idx) // _WINDOW_BATCH_SIZE + 1
        ):
            scores = self.emissions(windows[window_starts[batch]].T)[
                WINDOW_MARGIN:-WINDOW_MARGIN
            ]
            is_candidate = np.zeros((WINDOW_CORE, len(batch)), bool)
            for span_tag in range(1, len(transitions)):
                is_candidate |= (
                    scores[:, span_tag] + max_gain[span_tag] > scores[:, OUTSIDE_TAG]
                )
            window, step = np.divmod(np.flatnonzero(is_candidate.T), WINDOW_CORE)
            positions = core_starts[batch[window]] + step
            in_text = positions < offsets[text_idx[batch[window]] + 1]
            yield positions[in_text], scores[step[in_text], :, window[in_text]]

    def _recur(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Run the LSTM forward pass and return the gate inputs at every step and after the last.

        If ``activations`` is given, each step's gates and cell state are appended to it.
        """
        gate_weights = self.weights["gates"]
        n_hidden, (n_steps, n_windows) = gate_weights.shape[1] // 4, symbols.shape
        inputs = np.empty(
            (n_steps + 1, 2, gate_weights.shape[2], n_windows), gate_weights.dtype
        )
        embedded = self.weights["embedding"].take(symbols, axis=0).mT
        inputs[:-1, 0, n_hidden:-1], inputs[:-1, 1, n_hidden:-1] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, :n_hidden], inputs[:, :, -1] = 0, 1

        gates_flat = np.empty((2, 4 * n_hidden, n_windows), inputs.dtype)
        gates = gates_flat.reshape(2, 4, n_hidden, n_windows)
        sigmoids, (in_gate, forget_gate, out_gate, candidate) = gates[
            :, :3
        ], gates.swapaxes(0, 1)
        cell = np.zeros_like(in_gate)
        for step_inputs, state in zip(inputs, inputs[1:, :, :n_hidden]):
            np.tanh(
                np.matmul(gate_weights, step_inputs, out=gates_flat), out=gates_flat
            )
            sigmoids *= 0.5
            sigmoids += 0.5
            cell *= forget_gate
            cell += np.multiply(in_gate, candidate, out=state)
            np.multiply(np.tanh(cell, out=state), out_gate, out=state)
            if activations is not None:
                activations.append((gates.copy(), cell.copy()))
        return inputs

    def _scores(self, inputs: np.ndarray) -> np.ndarray:
        output_weights = self.weights["output"]
        directional_scores = output_weights @ inputs[1:, :, : output_weights.shape[-1]]
        return (
            directional_scores[:, 0]
            + directional_scores[::-1, 1]
            + self.weights["bias"]
        )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags for concatenated score sequences of the given lengths."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

    path_scores = scores.astype(float)
    path_scores[starts] += transitions[OUTSIDE_TAG]
    for step in range(1, len(n_active)):
        rows = starts[: n_active[step]] + step
        path_scores[rows] += (path_scores[rows - 1][:, :, None] + transitions).max(
            axis=1
        )

    tags = np.empty(len(scores), np.uint8)
    next_tags = np.full(len(lengths), OUTSIDE_TAG)
    for step in reversed(range(len(n_active))):
        rows = starts[: n_active[step]] + step
        active_tags = next_tags[: n_active[step]]
        tags[rows] = active_tags[:] = (
            path_scores[rows] + transitions.T[active_tags]
        ).argmax(axis=1)
    return tags


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts using forward-backward."""

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-2, keepdims=True)

    probs = normalize(np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float))
    potentials = np.exp(transitions, dtype=float)
    alpha = np.empty_like(probs)
    beta = np.empty_like(probs)
    alpha[0], beta[-1] = (
        probs[0] * potentials[OUTSIDE_TAG, :, None],
        probs[-1] * potentials[:, :1],
    )
    for step in range(1, len(scores)):
        alpha[step] = normalize(potentials.T @ alpha[step - 1]) * probs[step]
        beta[-1 - step] = normalize(potentials @ beta[-step]) * probs[-1 - step]

    observed = (tags[:, None] == np.arange(len(potentials))[:, None]).astype(float)
    residual = normalize(alpha * beta / probs) - observed
    scaled_alpha = alpha[:-1] / (alpha[:-1] * (potentials @ beta[1:])).sum(
        axis=1, keepdims=True
    )
    expected_transitions = potentials * (scaled_alpha @ beta[1:].mT)
    d_transitions = (expected_transitions - observed[:-1] @ observed[1:].mT).sum(axis=0)
    d_transitions[OUTSIDE_TAG] += residual[0].sum(axis=1)
    d_transitions[:, OUTSIDE_TAG] += residual[-1].sum(axis=1)
    return residual + probs - observed, d_transitions
