"""Convert training rows into compact blocks that store each feature value as a bin index."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row

# As in MLlib, bin edges are computed from a sample. All rows are then binned and used for training.
_EDGE_SAMPLE_ROWS = 10_000

# A block's columns and a joint histogram over several features should fit in one core's CPU cache.
_BLOCK_ROWS = 100_000
_MAX_JOINT_BINS = 2048

_WORD_BITS = 16


class DictionaryEncodedColumn(NamedTuple):
    """A column stored as distinct values plus per-row indices in the smallest dtype that fits."""

    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> DictionaryEncodedColumn:
        """Dictionary-encode a column losslessly."""
        values = np.unique(column)
        return cls(
            values, values.searchsorted(column).astype(np.min_scalar_type(len(values)))
        )

    def at(self, row_indices: np.ndarray | None) -> np.ndarray:
        """Decode the values at ``row_indices``, or all values if it is None."""
        return self.values.take(take_rows(self.places, row_indices))


@dataclass(frozen=True)
class PackedBins:
    """Bit-packed bin indices. ``fields`` holds each feature's word index, bit offset and mask."""

    words: np.ndarray
    fields: Sequence[tuple[int, int, int]]

    @classmethod
    def of(cls, bins: np.ndarray) -> PackedBins:
        """Losslessly pack an (n_features, n_rows) array into words using first-fit decreasing."""
        widths = [max_bin.bit_length() for max_bin in bins.max(axis=1).tolist()]
        used_bits = [0] * len(widths)
        fields = [(0, 0, 0)] * len(widths)
        for feature, width in sorted(enumerate(widths), key=lambda entry: -entry[1]):
            word = next(
                word
                for word, bits in enumerate(used_bits)
                if bits + width <= _WORD_BITS
            )
            fields[feature] = word, used_bits[word], (1 << width) - 1
            used_bits[word] += width
        words = np.zeros((max(fields)[0] + 1, bins.shape[1]), np.uint16)
        for values, (word, shift, _) in zip(bins, fields, strict=True):
            words[word] |= values.astype(np.uint16) << shift
        return cls(words, fields)

    @property
    def shape(self) -> tuple[int, int]:
        """The unpacked shape, (n_features, n_rows)."""
        return len(self.fields), self.words.shape[1]

    def __getitem__(self, feature: int) -> np.ndarray:
        word, shift, mask = self.fields[feature]
        return self.words[word] >> shift & mask

    def at(self, row_indices: np.ndarray | None) -> np.ndarray:
        """Unpack the bins at ``row_indices``, or all bins if it is None, into a uint8 array."""
        words = [take_rows(word, row_indices) for word in self.words]
        bins = np.empty((len(self.fields), len(words[0])), np.uint8)
        for values, (word, shift, mask) in zip(bins, self.fields, strict=True):
            values[:] = words[word] >> shift if shift else words[word]
            values &= mask
        return bins


class Block(NamedTuple):
    """A block of training rows.

    ``bins`` has one row per feature. ``score`` is the cumulative output of the trees applied so far.
    """

    key: tuple[int, int]
    bins: np.ndarray | PackedBins
    label: DictionaryEncodedColumn
    weight: DictionaryEncodedColumn
    score: np.ndarray

    def packed(self) -> Block:
        """Return the block with bit-packed bins, the format cached and read at every tree level."""
        return self._replace(bins=PackedBins.of(self.bins))


def take_rows(column: np.ndarray, row_indices: np.ndarray | None) -> np.ndarray:
    """Return the values at ``row_indices``, or the whole column without copying if it is None."""
    return column if row_indices is None else column.take(row_indices)


def compute_bin_edges(
    train_df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute the edges that split each feature into bins of approximately equal weight."""
    fraction = min(max(_EDGE_SAMPLE_ROWS, max_bins**2) / n_rows, 1.0)
    sample = _as_arrays(train_df.sample(fraction, seed)).toArrow()
    weights = sample["weight"].to_numpy()
    features = _by_feature(sample["features"].combine_chunks())
    return [_compute_feature_edges(values, weights, max_bins) for values in features]


def build_binned_blocks(train_df: DataFrame, edges: Sequence[np.ndarray]) -> RDD[Block]:
    """Convert all (``features``, ``label``, ``weight``) rows to binned blocks without a shuffle."""
    schema = "n_rows int, bins binary, label binary, weight binary"
    batches_df = _as_arrays(train_df).mapInArrow(partial(_bin_batches, edges), schema)
    return batches_df.rdd.mapPartitionsWithIndex(partial(_gather_blocks, len(edges)))


def group_joint_features(edges: Sequence[np.ndarray]) -> list[dict[int, int]]:
    """Group features that fit in one joint histogram. Each group maps feature to bin count."""
    groups: list[dict[int, int]] = []
    for feature in sorted(range(len(edges)), key=lambda feature: -len(edges[feature])):
        n_bins = len(edges[feature]) + 1
        for group in groups:
            if math.prod(group.values()) * n_bins <= _MAX_JOINT_BINS:
                group[feature] = n_bins
                break
        else:
            groups.append({feature: n_bins})
    return groups


def _as_arrays(df: DataFrame) -> DataFrame:
    numeric_columns = [df[name].cast("double") for name in ("label", "weight")]
    if isinstance(df.schema["features"].dataType, VectorUDT):
        df = df.withColumn("features", vector_to_array("features"))
    return df.select("features", *numeric_columns)


def _by_feature(vectors: pa.ListArray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def _compute_feature_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    edge_indices: list[int] = []
    for i in range(len(midpoints)):
        target = (len(edge_indices) + 1) * cumulative_weights[-1] / max_bins
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            edge_indices.append(i)
    return midpoints[edge_indices[: max_bins - 1]]


def _bin_batches(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        features = _by_feature(batch["features"])
        label, weight = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("label", "weight")
        )
        if not all(np.isfinite(values).all() for values in (features, label, weight)):
            raise ValueError("Features, labels and weights must all be finite")
        bins = np.zeros(features.shape, np.uint8)
        for feature, values in enumerate(features):
            bins[feature] = (values > edges[feature][:, None]).sum(
                axis=0, dtype=np.uint8
            )
        serialized = [pa.array([values.tobytes()]) for values in (bins, label, weight)]
        names = ["n_rows", "bins", "label", "weight"]
        yield pa.record_batch(
            [pa.array([len(batch)], pa.int32()), *serialized], names=names
        )


def _gather_blocks(
    n_features: int, partition: int, batches: Iterable[Row]
) -> Iterator[Block]:
    for block_index, chunk in enumerate(_chunk_batches(batches)):
        bins = [
            np.frombuffer(batch.bins, np.uint8).reshape(n_features, -1)
            for batch in chunk
        ]
        label = np.concatenate([np.frombuffer(batch.label) for batch in chunk])
        weight = np.concatenate([np.frombuffer(batch.weight) for batch in chunk])
        encoded = DictionaryEncodedColumn.of(label), DictionaryEncodedColumn.of(weight)
        yield Block(
            (partition, block_index), np.hstack(bins), *encoded, np.zeros(len(label))
        )


def _chunk_batches(batches: Iterable[Row]) -> Iterator[list[Row]]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += batch.n_rows
        if n_rows >= _BLOCK_ROWS:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk
