"""Text fingerprints that embed edit distance into Hamming distance (CGK embedding).

At each step, a random walk emits the current character and uses a random bit, determined only by
the step and that character, to decide whether to advance. All texts share the random bits, so two
walks misaligned by an insertion or deletion quickly realign (Chakraborty, Goldenberg and
Koucký, 2016). A fingerprint samples the output of the walks over their full length.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import (
    split_into_blocks,
    to_code_points,
    map_texts,
    matrix_to_binary_array,
    to_struct_array,
    whole_text,
)
from shelfcast.llm.hashing import GOLDEN_RATIO_64, mix64, generate_salts
from shelfcast.llm.linking import group_documents
from shelfcast.session import add_library_to_worker_path

_COIN_PERIOD, _COIN_CLASSES = 1_024, 256
_N_JUMPS = 64
_FEWEST_IN_STEP = 24
_BLOCK_BYTES = 4 << 20
_WIDTH_BITS = 4
_HISTOGRAM_BINS = 128


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding with ``n_walks`` random walks and ``n_samples`` one-byte samples per walk."""

    n_walks: int = 2
    n_samples: int = 128
    seed: int = 0

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return one fingerprint row per text. Empty texts get all zeros."""
        code_points, offsets = to_code_points(texts)
        dwell_times = _run_random_walks(
            code_points.astype(np.uint8),
            offsets,
            _build_dwell_table(self.n_walks, self.seed),
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        ends = offsets[nonempty_rows + 1]
        fingerprints = np.zeros((len(texts), self.n_walks, self.n_samples), np.uint8)
        for walk, dwell in enumerate(dwell_times):
            n_steps = np.array(
                [dwell[start:end].sum() for start, end in zip(starts, ends)], np.int64
            )
            steps = self._sampled_steps(walk, n_steps)
            samples = np.empty(steps.shape, np.uint64)
            for row, (start, end) in enumerate(zip(starts, ends)):
                end_steps = dwell[start:end].cumsum(dtype=np.int64)
                samples[row] = code_points[start:end][
                    end_steps.searchsorted(steps[row], "right")
                ]
            samples += steps.view(np.uint64) * GOLDEN_RATIO_64 + generate_salts(
                np.arange(self.n_samples), walk
            )
            fingerprints[nonempty_rows, walk] = mix64(samples).astype(np.uint8)
        return fingerprints.reshape(len(texts), self.n_walks * self.n_samples)

    def _sampled_steps(self, walk: int, n_steps: np.ndarray) -> np.ndarray:
        """Sample steps uniformly so that walks of similar length share nearly all samples.

        As in reservoir sampling, each sample jumps to a later step with decreasing probability.
        A walk uses the last jump within its length.
        """
        draws = np.random.default_rng([self.seed, walk]).random(
            (_N_JUMPS, self.n_samples)
        )
        jumps = np.zeros_like(draws)
        for i in range(1, _N_JUMPS):
            jumps[i] = np.floor((jumps[i - 1] + 1) / draws[i])
        steps = [sample[sample.searchsorted(n_steps) - 1] for sample in jumps.T]
        return np.column_stack(steps).astype(np.int64)


@dataclass(frozen=True)
class EditSimilarity:
    """Similarity rule that links texts within a Levenshtein distance of ``max_edits``.

    The search is exact for texts of any length: candidate pairs share one of their
    ``segment_keys``, and every link is verified.

    The other settings configure LSH for ``compare_texts``. Each band samples ``band_bits`` bits
    from one walk's part of the fingerprint, with ``bands_per_walk`` bands per walk. Texts are
    candidates if any band matches exactly. This is reliable only when the texts are much longer
    than the square of their edit distance.
    """

    max_edits: int = 8
    embedding: EditEmbedding = EditEmbedding(n_walks=6, n_samples=64)
    bands_per_walk: int = 6
    band_bits: int = 40

    def signature(self, text: str) -> Column:
        """Return a struct of the text's length, digest and segment keys (as ``bands``)."""
        return_type = "struct<size:long,digest:binary,bands:array<long>>"
        return map_texts(text, self._signatures, return_type, _BLOCK_BYTES)

    def content(self, text: str) -> Column:
        """Return the text with its segment keys, which are used to prune most pairs in a tile."""
        return F.struct(
            whole_text(text).alias("text"), self.signature(text).bands.alias("bands")
        )

    def is_link(self, left: Column, right: Column) -> Column:
        """Return whether two texts are at most ``max_edits`` edits apart."""
        return F.levenshtein(left.text, right.text, self.max_edits) >= 0

    def links_between(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify unconnected pairs that share a key and have similar character histograms."""
        combined = pa.concat_tables([left, right])
        texts = pc.struct_field(combined["content"], "text").to_pylist()
        keys = [
            set(bands.tolist())
            for bands in pc.struct_field(combined["content"], "bands").to_numpy()
        ]
        histograms = np.stack(list(map(_character_histogram, texts)))
        sizes = combined["size"].to_numpy()
        components = combined["component"].to_numpy().copy()
        links, n_left = [], len(left)
        for i in range(n_left):
            size_diffs = np.abs(sizes - sizes[i])
            is_candidate = (size_diffs <= self.max_edits) & (
                components != components[i]
            )
            candidates = np.flatnonzero(is_candidate[n_left:]) + n_left
            # Each edit changes either two character counts, or one count and the length, by one.
            total_diffs = (
                np.abs(histograms[candidates] - histograms[i]).sum(axis=1)
                + size_diffs[candidates]
            )
            for j in candidates[total_diffs <= 2 * self.max_edits]:
                should_verify = components[j] != components[i] and not keys[
                    i
                ].isdisjoint(keys[j])
                if should_verify and is_within_edit_distance(
                    texts[i], texts[j], self.max_edits
                ):
                    components[components == components[j]] = components[i]
                    links.append((i, j - n_left))
        return tuple(np.array(links, np.int64).reshape(-1, 2).T)

    def regroup(self, nodes: DataFrame) -> DataFrame:
        """Keep each ``area`` as one group, since tiles already skip pairs that share no key."""
        return nodes.select("node", "area").toDF("a", "b")

    def segment_keys(self, text: str) -> np.ndarray:
        """Return blocking keys such that any two texts within ``max_edits`` share at least one.

        Take ``max_edits + 1`` segments of the shorter text, half from each end. By the pigeonhole
        principle, one end has fewer edits than segments, so for some zero-based ``i`` its ``i``-th
        segment is unedited and preceded by at most ``i`` edits. The other text contains that
        segment shifted by at most ``i`` positions. These substrings are hashed for the text's own
        segment width and for that of any shorter match.
        """
        size, n_segments = len(text), self.max_edits + 1
        widths = {
            _round_down_width(max(n, 0) // n_segments)
            for n in (size - self.max_edits, size)
        }
        keys = set()
        for width, segment in product(widths, range(n_segments)):
            rank, from_end = divmod(segment, 2)
            offset = size - (rank + 1) * width if from_end else rank * width
            for start in range(
                max(offset - rank, 0), min(offset + rank, size - width) + 1
            ):
                raw_key = f"{segment}:{text[start : start + width]}"
                keys.add(hashlib.blake2b(raw_key.encode(), digest_size=8).digest())
        return np.frombuffer(b"".join(sorted(keys)), "<i8")

    def band_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one LSH key per band of sampled bits for each fingerprint."""
        bits = np.unpackbits(fingerprints, axis=1)
        rng = np.random.default_rng(self.embedding.seed)
        n_bits = 8 * self.embedding.n_samples
        keys = np.empty(
            (len(fingerprints), self.embedding.n_walks * self.bands_per_walk), np.uint64
        )
        for band in range(keys.shape[1]):
            bit_indices = band // self.bands_per_walk * n_bits + rng.choice(
                n_bits, self.band_bits, False
            )
            keys[:, band] = (bits[:, bit_indices] + 1) @ generate_salts(
                bit_indices, band
            )
        return keys.view(np.int64)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        return to_struct_array(
            size=pa.array(map(len, strings), pa.int64()),
            digest=pa.array(
                (hashlib.sha256(text.encode()).digest() for text in strings),
                pa.binary(),
            ),
            bands=pa.array(list(map(self.segment_keys, strings)), pa.list_(pa.int64())),
        )


# For texts that are already paired: bands are sampled from the default fingerprint's two walks.
PAIRWISE_SIMILARITY = EditSimilarity(embedding=EditEmbedding(), bands_per_walk=18)


def fingerprint(
    text: Column | str, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Return a deterministic binary fingerprint of the full text, treating null as empty."""
    return map_texts(
        text,
        lambda texts: matrix_to_binary_array(embedding.embed(texts)),
        "binary",
        _BLOCK_BYTES,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bytes: 1 for identical texts, near 0 for unrelated ones."""
    positions = F.sequence(F.lit(1), F.length(left))
    matches = F.filter(
        positions,
        lambda pos: F.substr(left, pos, F.lit(1)) == F.substr(right, pos, F.lit(1)),
    )
    return F.size(matches) / F.length(left)


def compare_texts(
    text: Column | str,
    *others: Column | str,
    rule: EditSimilarity = PAIRWISE_SIMILARITY,
) -> Column:
    """Compare ``text`` with itself and then each of ``others``, returning an array of structs.

    Each struct holds a ``fingerprint`` and its similarity to that of ``text`` (``likeness``).
    ``is_candidate`` is true if the two share an LSH band, and ``is_verified`` if the texts are also
    within ``rule.max_edits``. Null is treated as empty. A text repeated in nearby rows or across
    the columns is embedded only once.
    """
    add_library_to_worker_path(SparkSession.active())

    def compare_block(columns: list[pa.Array]) -> pa.Array:
        texts = pa.concat_arrays(columns).dictionary_encode()
        text_ids = texts.indices.to_numpy().reshape(len(columns), -1).T
        embeddings = rule.embedding.embed(texts.dictionary)
        fingerprints = embeddings[text_ids]
        bands = rule.band_keys(embeddings)[text_ids]
        is_candidate = (bands == bands[:, :1]).any(axis=2)
        is_verified = text_ids == text_ids[:, :1]
        for row, column in np.argwhere(is_candidate & ~is_verified):
            reference = columns[0][row].as_py()
            candidate = columns[column][row].as_py()
            is_verified[row, column] = is_within_edit_distance(
                reference, candidate, rule.max_edits
            )
        comparisons = to_struct_array(
            fingerprint=matrix_to_binary_array(
                fingerprints.reshape(text_ids.size, fingerprints.shape[-1])
            ),
            likeness=(fingerprints == fingerprints[:, :1]).mean(axis=2).ravel(),
            is_candidate=is_candidate.ravel(),
            is_verified=is_verified.ravel(),
        )
        offsets = np.arange(len(text_ids) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(offsets, comparisons)

    def compare_batch(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[rows] for column in columns]
            for rows in split_into_blocks(columns[0], _BLOCK_BYTES)
        )
        return pa.concat_arrays(list(map(compare_block, blocks)))

    fields = (
        "fingerprint:binary,likeness:double,is_candidate:boolean,is_verified:boolean"
    )
    compare_udf = F.arrow_udf(
        compare_batch, f"array<struct<{fields}>>"
    ).asNondeterministic()
    return compare_udf(*map(whole_text, (text, *others)))


def edit_distance_groups(
    docs: DataFrame, rule: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Group documents into connected components by edit distance.

    Returns ``doc_id``, ``n_chars`` and ``component_id`` (the component's smallest id) for each row.
    Only ``doc_id`` and ``text`` are read. Null text is treated as empty, and identical texts are
    always linked. Rows with a null id have no component, and duplicate rows are preserved.
    """
    return group_documents(docs, rule).withColumnRenamed("size", "n_chars")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, using Ukkonen's diagonal method."""
    furthest = {0: -1}
    for n_edits in range(max_edits + 1):
        prev, furthest = furthest, {}
        for diagonal in range(max(-n_edits, -len(left)), min(n_edits, len(right)) + 1):
            next_pos = max(
                prev.get(diagonal, -2) + 1,
                prev.get(diagonal + 1, -2) + 1,
                prev.get(diagonal - 1, -1),
            )
            pos = min(next_pos, len(left), len(right) - diagonal)
            furthest[diagonal] = pos + _common_prefix_length(
                left, pos, right, pos + diagonal
            )
        if furthest.get(len(right) - len(left)) == len(left):
            return True
    return False


def _round_down_width(width: int) -> int:
    """Keep only the most significant bits so that long texts of similar length share a width."""
    shift = max(width.bit_length() - _WIDTH_BITS, 0)
    return width >> shift << shift


def _character_histogram(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(code_points % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS).astype(
        np.int32
    )


def _common_prefix_length(
    left: str, left_start: int, right: str, right_start: int
) -> int:
    length, stride = 0, 1
    while stride:
        chunk = left[left_start + length : left_start + length + stride]
        if chunk and right.startswith(chunk, right_start + length):
            length, stride = length + len(chunk), 2 * stride
        else:
            stride //= 2
    return length


@cache
def _build_dwell_table(n_walks: int, seed: int) -> np.ndarray:
    """Precompute the steps spent on a character, by walk, arrival step and character class."""
    advances = (
        np.random.default_rng(seed).random((n_walks, _COIN_PERIOD, _COIN_CLASSES)) < 0.5
    )
    dwell_times = np.ones(advances.shape, np.uint8)
    has_advanced = advances.copy()
    while not has_advanced.all():
        dwell_times += ~has_advanced
        advances = np.roll(advances, -1, axis=1)
        has_advanced |= advances
    return dwell_times


def _run_random_walks(
    char_classes: np.ndarray, offsets: np.ndarray, dwell_table: np.ndarray
) -> np.ndarray:
    """Return the number of steps each walk spends on each character.

    A walk is sequential, so the loop is vectorized across texts, one character at a time. The last
    few long texts are finished individually, which is cheaper than NumPy calls on tiny arrays.
    """
    n_walks = len(dwell_table)
    lengths = np.diff(offsets)
    walk, step, _ = np.ogrid[:n_walks, :_COIN_PERIOD, :1]
    next_states = (
        (walk * _COIN_PERIOD + (step + dwell_table) % _COIN_PERIOD) * _COIN_CLASSES
    ).ravel()
    # Each transition packs the next state into its upper bits and the dwell time into its low byte.
    transitions = (next_states | dwell_table.ravel()).astype(np.int32)

    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    active_counts = active_counts[active_counts >= _FEWEST_IN_STEP].tolist()
    dwell_times = np.empty((n_walks, len(char_classes)), np.uint8)
    states = np.tile(
        walk[:, 0].astype(np.int32) * _COIN_PERIOD * _COIN_CLASSES, len(lengths)
    )
    for pos, n_texts in enumerate(active_counts):
        char_idx = starts[:n_texts] + pos
        active_states = states[:, :n_texts]
        packed = transitions.take(active_states + char_classes.take(char_idx))
        for dwell, n_steps in zip(dwell_times, packed.astype(np.uint8)):
            dwell[char_idx] = n_steps
        np.bitwise_and(packed, -_COIN_CLASSES, out=active_states)

    transitions_view = memoryview(transitions)
    for rank, text in enumerate(longest_first[:_FEWEST_IN_STEP]):
        remaining = slice(offsets[text] + len(active_counts), offsets[text + 1])
        for dwell, state in zip(dwell_times, states[:, rank].tolist()):
            packed = (
                state := transitions_view[state & -_COIN_CLASSES | c]
                for c in char_classes[remaining].tobytes()
            )
            dwell[remaining] = np.fromiter(packed, np.int32)
    return dwell_times
