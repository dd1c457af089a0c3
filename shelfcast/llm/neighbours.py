"""Nearest neighbour search by binary quantization of randomly rotated vectors (Gao and Long, 2024).

Each vector is encoded as the sign bits of its rotated residual from the centroid, plus two scalars:
the residual's norm (radius) and its cosine similarity to the sign vector (alignment). These give an
unbiased estimate of its distance to any query, with an error bound. Exact distances are computed
only for vectors whose lower bound is within the best exact distances found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import buffers, map_batches, matrix_to_binary_array
from shelfcast.scaling.ranking import top_n_per_group

_INDEX_SCHEMA = (
    "vec_id long, embedding array<double>, code binary, radius double, alignment double"
)
_MIN_BITS = 256
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class BitQuantizer:
    """Binary quantizer with at least one bit per dimension; more bits give tighter error bounds."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int = 0) -> BitQuantizer:
        """Create a quantizer centred on ``centre`` with a uniformly random rotation."""
        n_bits = max(_MIN_BITS, 64 * math.ceil(len(centre) / 64))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T.astype(np.float32))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, radius and alignment."""
        directions, radii = self._polar(vectors)
        alignments = np.abs(directions).sum(axis=1, dtype=float) / math.sqrt(
            directions.shape[1]
        )
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(radii > 0, alignments, 1.0),
        )

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radii: np.ndarray,
        alignments: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated squared distances to the vectors, with standard errors."""
        n_bits = self.rotation.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        scale = radii / (alignments * math.sqrt(n_bits))
        error_scale = radii * np.sqrt(np.maximum(alignments**-2 - 1, 0) / (n_bits - 1))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            directions, query_norms = self._polar(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            for dot_products, norm in zip(directions @ signs.T, query_norms):
                yield radii**2 + norm**2 - 2 * norm * scale * dot_products, 2 * norm * error_scale

    def _polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        unit_vectors = residuals / np.where(radii > 0, radii, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, radii


@dataclass(frozen=True)
class BitIndex:
    """An index whose ``rows`` hold each vector with its ``code``, ``radius`` and ``alignment``."""

    quantizer: BitQuantizer
    rows: DataFrame
    n_rows: int


def build_index(vectors: DataFrame, seed: int = 0) -> BitIndex:
    """Quantize the valid rows of ``vectors`` (``vec_id``, ``embedding``), centred on their mean.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros, has a null or
    non-finite component, or does not have the most common dimension. Other columns are ignored.
    """
    valid = _filter_valid_vectors(vectors)
    components = valid.select(
        F.size("embedding").alias("length"), F.posexplode("embedding")
    )
    means = (
        components.groupBy("length", "pos")
        .agg(F.count("*").alias("n"), F.avg("col"))
        .collect()
    )
    n_rows, n_dims = max(((row.n, row.length) for row in means), default=(0, 0))
    centre = np.array([row[-1] for row in sorted(means) if row.length == n_dims], float)
    quantizer = BitQuantizer.around(centre, seed)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes, radii, alignments = quantizer.encode(_to_matrix(batch["embedding"]))
        columns = [*batch.columns, matrix_to_binary_array(codes), radii, alignments]
        yield pa.record_batch(
            columns, [*batch.column_names, "code", "radius", "alignment"]
        )

    rows = map_batches(
        valid.filter(F.size("embedding") == n_dims), encode_batch, _INDEX_SCHEMA
    )
    return BitIndex(quantizer, rows, n_rows)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    z_score: float = 3.0,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance. Ties go to the smaller id, and self-matches are
    excluded. A vector is pruned if its estimate exceeds the cutoff by ``z_score`` standard errors,
    so the default misses about 0.1% of the most borderline neighbours. Invalid queries return no
    rows, and rows are deduplicated by id. Each task pairs a query block with an index block, both
    of about ``block_rows`` rows, so neither side is broadcast.
    """
    quantizer = index.quantizer
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == len(quantizer.centre)
    )
    n_blocks = {
        "query_block": max(1, math.ceil(valid_queries.count() / block_rows)),
        "index_block": max(1, math.ceil(index.n_rows / block_rows)),
    }

    def group_by_tile(df: DataFrame, block_col: str, partner_col: str):
        blocked = df.withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.lit(n_blocks[block_col]))
        )
        partner_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[partner_col] - 1))
        )
        return blocked.withColumn(partner_col, partner_blocks).groupBy(*n_blocks)

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_tile(quantizer, k, z_score, query_block, index_block)

    matches = (
        group_by_tile(valid_queries, "query_block", "index_block")
        .cogroup(group_by_tile(index.rows, "index_block", "query_block"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    nearest = top_n_per_group(
        matches, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return typed.dropna().filter(F.forall("embedding", is_finite) & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Keep one row per ``vec_id``. Duplicates hash to the same block, so no shuffle is needed."""
    return rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])


def _search_tile(
    quantizer: BitQuantizer, k: int, z_score: float, queries: pa.Table, block: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(block):
        queries = _deduplicate_by_id(queries)
        block = _deduplicate_by_id(block)
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"])
        codes = buffers(block["code"].combine_chunks())[0].reshape(len(block), -1)
        estimates = quantizer.estimate(
            query_vectors,
            codes,
            block["radius"].to_numpy(),
            block["alignment"].to_numpy(),
        )
        for query_id, query, (sq_distances, std_errors) in zip(
            query_ids, query_vectors, estimates
        ):
            # Take k + 1 candidates, because one of them may be the query itself.
            shortlist = np.argpartition(sq_distances, min(k, len(ids) - 1))[: k + 1]
            lower_bounds = sq_distances - z_score * std_errors
            cutoff = np.square(vectors[shortlist] - query).sum(axis=1).max()
            is_candidate = lower_bounds <= max(
                cutoff, lower_bounds[shortlist].max()
            ) * (1 + 1e-9)
            rows = np.flatnonzero(is_candidate & (ids != query_id))
            distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            top_k = np.lexsort((ids[rows], distances))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
