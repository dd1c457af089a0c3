"""Vectorized, non-cryptographic 64-bit hash functions that are stable across machines."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.blocks import lengths_to_offsets, expand_segment_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_salts(indices: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a deterministic pseudorandom 64-bit salt for each index."""
    return mix64(
        mix64(np.array([seed], np.uint64))
        + (indices.astype(np.uint64) + 1) * GOLDEN_RATIO_64
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``values[start:end]`` in eight-byte chunks."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    chunks = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        segment_idx, chunk_idx = expand_segment_indices(n_extra_chunks)
        span_idx = long_spans[segment_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        extra_chunks = chunks[starts[span_idx] + byte_offsets]
        extra_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        extra_chunks += byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix64(extra_chunks), lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of ``size`` values at each position, zero-padding past the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(size, np.uint64)]
    )
    hashes = np.full(len(values), size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(values)]
    return mix64(hashes)
