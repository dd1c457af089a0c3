"""Tests for the NumPy networks: finite-difference gradient checks and brute-force decoding."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from shelfcast.llm import char_cnn
from shelfcast.llm.bilstm_crf import WINDOW_CORE, WINDOW_MARGIN, BiLstmCrf, viterbi
from shelfcast.llm.blocks import lengths_to_offsets
from shelfcast.llm.char_cnn import CharCnn, ValueWithContext

VALUES = [
    ValueWithContext("key=", "aB3dé", " x"),
    ValueWithContext("", "z", ""),
    ValueWithContext("a ", "word" * 9, "."),
]


def to_float64(network):
    return type(network)(
        {name: values.astype(float) for name, values in network.weights.items()}
    )


def assert_gradients_match_numerical(network, gradients, loss_fn) -> None:
    rng = np.random.default_rng(0)
    for name, values in network.weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradients[name] * step), rel=1e-4
        ), name


def path_score(scores: np.ndarray, transitions: np.ndarray, path) -> float:
    transition_score = sum(
        transitions[tag_pair] for tag_pair in pairwise([0, *path, 0])
    )
    return transition_score + scores[np.arange(len(path)), list(path)].sum()


def test_bilstm_crf_gradients_match_finite_differences():
    network = to_float64(BiLstmCrf.untrained(n_symbols=5, n_tags=3, n_hidden=4))
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        total = 0
        for scores, gold_path in zip(
            np.moveaxis(network.emissions(symbols), 2, 0), tags.T
        ):
            for transitions in (network.transitions, np.zeros((3, 3))):
                path_scores = [
                    path_score(scores, transitions, path)
                    for path in product(range(3), repeat=4)
                ]
                total += np.logaddexp.reduce(path_scores) - path_score(
                    scores, transitions, gold_path
                )
        return total / tags.size

    assert_gradients_match_numerical(
        network, network.gradients(symbols, tags), compute_loss
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 1, 5, 3, 2])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    tags = viterbi(scores, lengths, transitions)
    for start, end in pairwise(lengths_to_offsets(lengths)):
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(scores[start:end], transitions, path)
        )
        assert tuple(tags[start:end]) == best_path


def test_windowed_tagging_matches_full_text_viterbi():
    network = BiLstmCrf.untrained(n_symbols=9, n_tags=3)
    rng = np.random.default_rng(3)
    network.weights["output"] *= 12
    texts = [
        rng.integers(1, 9, n, np.uint8)
        for n in (0, 1, WINDOW_CORE, 3 * WINDOW_CORE + 5)
    ]
    offsets = lengths_to_offsets([len(text) for text in texts])
    tags = network.tag(np.concatenate(texts), offsets)

    width = WINDOW_CORE + 2 * WINDOW_MARGIN
    for text, start in zip(texts[1:], offsets[1:]):
        padded = np.pad(text, (WINDOW_MARGIN, width))
        windows = np.column_stack(
            [
                padded[offset : offset + width]
                for offset in range(0, len(text), WINDOW_CORE)
            ]
        )
        core_emissions = network.emissions(windows)[WINDOW_MARGIN:-WINDOW_MARGIN]
        scores = np.concatenate(np.moveaxis(core_emissions, 2, 0))[: len(text)]
        expected = viterbi(scores, np.array([len(text)]), network.transitions)
        np.testing.assert_array_equal(tags[start : start + len(text)], expected)
    assert set(tags) == {0, 1, 2}


def test_char_cnn_gradients_match_finite_differences():
    network = to_float64(CharCnn.untrained())
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        logits = network.logits(VALUES)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradients_match_numerical(
        network, network.gradients(VALUES, labels), compute_loss
    )


def test_char_cnn_logits_are_independent_of_batching_and_chunking(monkeypatch):
    network = CharCnn.untrained()
    unbatched_logits = [network.logits([value])[0] for value in VALUES]
    monkeypatch.setattr(char_cnn, "_PLACES_AT_ONCE", 7)
    assert network.logits(VALUES) == pytest.approx(unbatched_logits, abs=1e-5)
