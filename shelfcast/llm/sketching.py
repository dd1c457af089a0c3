"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.blocks import (
    buffers,
    lengths_to_offsets,
    find_true_runs,
    expand_segment_indices,
)
from shelfcast.llm.hashing import mix64, generate_salts, span_hashes, window_hashes

EMPTY_BIN = np.iinfo(np.uint64).max

_ROUND_BITS = 16
_SET_BATCH_SIZE = 128


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes and the offsets of these sets.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``n_words`` words produces one shingle, and a text with no words produces none.
    """
    content, offsets = buffers(pc.ascii_lower(texts))
    is_space = (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))
    starts, ends = find_true_runs(~is_space, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that a short text's shingle excludes words from the next text.
    padded = np.insert(
        span_hashes(content, starts, ends), word_offsets[1:].repeat(n_words), 0
    )
    windows = window_hashes(padded, n_words)
    window_starts = word_offsets[:-1] + np.arange(len(texts)) * n_words
    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = np.concatenate(
        [
            windows[:0],
            *(
                np.sort(windows[i : i + n])
                for i, n in zip(window_starts, shingle_counts)
            ),
        ]
    )

    set_offsets = lengths_to_offsets(shingle_counts)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[set_offsets] = True
    duplicate_idx = np.flatnonzero(~is_first)
    return hashes[is_first[:-1]], set_offsets - np.searchsorted(
        duplicate_idx, set_offsets
    )


def fast_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int, seed: int = 0
) -> np.ndarray:
    """Compute a similarity sketch of ``n_bins`` values for each set.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    In each of the first ``n_bins`` rounds, every element is hashed to a bin and a value. Each of
    the next ``n_bins`` rounds assigns all elements to one fixed bin, so only an empty set has empty
    bins. A bin keeps the minimum value from its earliest round. The number of matching bins obeys
    Chernoff bounds, as with independent MinHash functions, but a set of size ``n`` needs only
    ``n + n_bins * log(n_bins)`` hashes.
    """
    sketches = np.full((len(offsets) - 1, n_bins), EMPTY_BIN)
    for start in range(0, len(sketches), _SET_BATCH_SIZE):
        end = start + _SET_BATCH_SIZE
        _fill_sketches(sketches[start:end], hashes, offsets[start : end + 1], seed)
    return sketches


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` consecutive bins to a signed 64-bit key."""
    bin_hashes = mix64(sketches + generate_salts(np.arange(sketches.shape[1])))
    band_starts = np.arange(0, sketches.shape[1], band_size)
    return np.add.reduceat(bin_hashes, band_starts, axis=1).view(np.int64)


def _fill_sketches(
    sketches: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, seed: int
) -> None:
    """Fill ``sketches`` in place, running hash rounds in batches that double in size.

    Full sketches are skipped because later rounds cannot change them.
    """
    n_bins = sketches.shape[1]
    set_sizes = np.diff(offsets)
    unfilled = np.flatnonzero(set_sizes)
    n_rounds_done = 0
    while len(unfilled):
        rounds = np.arange(n_rounds_done, min(max(2 * n_rounds_done, 1), 2 * n_bins))[
            :, None
        ]
        set_idx, element_idx = expand_segment_indices(set_sizes[unfilled])
        set_idx = unfilled[set_idx]
        round_hashes = mix64(
            hashes[offsets[set_idx] + element_idx] ^ generate_salts(rounds, seed)
        )
        bins = ((round_hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        bins[rounds[:, 0] >= n_bins] = rounds[rounds[:, 0] >= n_bins] - n_bins
        values = (
            rounds.astype(np.uint64) << (64 - _ROUND_BITS) | round_hashes >> _ROUND_BITS
        )
        np.minimum.at(
            sketches.reshape(-1), (set_idx * n_bins + bins).ravel(), values.ravel()
        )
        unfilled = unfilled[(sketches[unfilled] == EMPTY_BIN).any(axis=1)]
        n_rounds_done += len(rounds)
