"""Near-duplicate detection by word-shingle Jaccard similarity, using LSH and exact verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.blocks import map_texts, matrix_to_list_array, to_struct_array
from shelfcast.llm.linking import BLOCK_WEIGHT, group_documents
from shelfcast.llm.sketching import band_keys, fast_sketches, shingle_sets
from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.scratch import materialize, materialize_with_metrics

_SHINGLE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose ``n_words``-word shingle sets reach ``min_percent`` Jaccard similarity.

    The number of bands, each of ``band_size`` bins, is chosen so that the false negative rate at
    the threshold is about ``max_miss``. The rate is far lower for more similar pairs.
    """

    n_words: int = 5
    min_percent: int = 75
    band_size: int = 4
    max_miss: float = 1e-7
    seed: int = 0

    @property
    def n_bands(self) -> int:
        """The number of LSH bands needed to meet ``max_miss``."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )

    def signature(self, text: str) -> Column:
        """Return the shingle set's size, digest and band keys."""
        return map_texts(
            text, self._signatures, "struct<size:long,digest:binary,bands:array<long>>"
        )

    def content(self, text: str) -> Column:
        """Return the full set of shingle hashes."""
        return map_texts(text, self._sets, "array<long>")

    def is_link(self, content: Column, other: Column) -> Column:
        """Return whether two shingle sets meet the Jaccard threshold."""
        overlap = F.size(F.array_intersect(content, other)).cast("long")
        return self._is_enough(overlap, F.size(content).cast("long") + F.size(other))

    def links_between(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find matching row pairs by multiplying the two blocks' shingle incidence matrices."""
        sides = [side["content"].combine_chunks() for side in (left, right)]
        shingles = [side.flatten().to_numpy() for side in sides]
        common = pd.Index(shingles[0]).intersection(pd.Index(shingles[1]))
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for left_mat, right_mat in zip(
            *(_iter_incidence_matrices(side, common) for side in sides)
        ):
            overlaps += (left_mat @ right_mat.T).astype(np.int64)
        sizes = [
            pc.list_value_length(side).to_numpy().astype(np.int64) for side in sides
        ]
        return np.nonzero(self._is_enough(overlaps, np.add.outer(*sizes)))

    def regroup(self, nodes: DataFrame) -> DataFrame:
        """Regroup nodes by their rarest shingles (prefix filtering) to avoid boilerplate skew.

        Rank the shingles a node shares with other components by descending frequency. For two
        similar nodes, the rank of their rarest shared shingle is at least their overlap size in
        both. Only shingles with such a rank need to be matched, and most nodes have none.
        """
        spans_components = (F.min("component") != F.max("component")).alias("is_shared")
        entries = nodes.select(
            "node",
            "component",
            F.size("content").cast("long").alias("size"),
            F.explode("content").alias("shingle"),
        )
        counts = entries.groupBy("shingle").agg(
            F.count("*").alias("n"), spans_components
        )
        shared = join_lookup(
            entries, counts.filter("is_shared").drop("is_shared"), ["shingle"]
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
        rare_shingles = materialize(
            shared.dropna()
            .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * F.col("reach") >= self.min_percent * F.col("size"))
        )
        shingle_stats = rare_shingles.groupBy("shingle").agg(
            F.min("node").alias("b"),
            F.min("size").alias("least_size"),
            spans_components,
        )
        return (
            join_lookup(rare_shingles, shingle_stats.filter("is_shared"), ["shingle"])
            .filter(
                self._is_enough(F.col("reach"), F.col("size") + F.col("least_size"))
            )
            .select(F.col("node").alias("a"), "b")
        )

    def _is_enough(self, overlap, summed_sizes):
        return 100 * overlap >= self.min_percent * (summed_sizes - overlap)

    def _sets(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, self.n_words)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    def _signatures(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, self.n_words)
        sketches = fast_sketches(
            hashes, offsets, self.n_bands * self.band_size, self.seed
        )
        digests = [
            (
                hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                if start < end
                else None
            )
            for start, end in pairwise(offsets)
        ]
        return to_struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            bands=matrix_to_list_array(band_keys(sketches, self.band_size)),
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component; that document is kept.
    Only ``doc_id`` and ``text`` are read. Texts that are null or have no words never match.
    Rows with a null id also never match; they have no component and are kept. Duplicate input
    rows are preserved in the output.
    """
    return group_documents(docs, similarity, block_weight).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns.

    Rows that share an id are deduplicated. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, similarity).dropna(subset="doc_id")
    duplicate_ids, metrics = materialize_with_metrics(
        groups.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
        .drop("n_rows"),
        any_repeated=F.max("kept"),
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    flagged = join_lookup(rows, duplicate_ids, ["doc_id"])
    deduplicated = flagged.filter("kept IS NULL")
    if metrics["any_repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("kept").dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def _iter_incidence_matrices(
    sets: pa.ListArray, shingles: pd.Index
) -> Iterator[np.ndarray]:
    """Yield the binary set-by-shingle incidence matrix in batches of columns."""
    columns = shingles.get_indexer(sets.flatten().to_numpy())
    order = np.argsort(columns)
    rows = pc.list_parent_indices(sets).to_numpy()[order]
    columns = columns[order]
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shingles) - start)
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[entries], columns[entries] - start] = 1
        yield matrix
