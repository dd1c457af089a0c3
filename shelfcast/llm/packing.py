"""Pack tokenized documents into training sequences with bulk-synchronous best-fit decreasing.

Best-fit decreasing assigns each chunk, longest first, to the smallest gap (free space in a
sequence) that fits it. With chunks and gaps sorted together by descending size, this is bracket
matching: a gap opens a bracket and a chunk closes the nearest open one. Matching brackets have the
same depth, which follows from rank, so one range sort and one shuffle place as many chunks at once
as there are gaps. Chunks competing for a gap have different ranks and so get successive gaps. Gap
sizes are then updated and the sweep repeats.

Only the chunk and gap counts for each size are collected to the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.blocks import (
    split_into_blocks,
    map_batches,
    lengths_to_offsets,
    expand_segment_indices,
    whole_text,
)
from shelfcast.llm.bpe import ENCODE_BLOCK_BYTES, BpeCodec
from shelfcast.scaling.ranking import with_rank
from shelfcast.scaling.scratch import materialize, materialize_as_table

MAX_SEQUENCE_LENGTH = 1_024

# While chunks over 20% of the capacity are pending, open new sequences only for those over 75% of
# the longest pending length. Shorter chunks may still fit into the remaining gaps.
_LONG_SHARE, _COHORT_RATIO = 0.2, 0.75


def chunk_documents(
    docs: DataFrame,
    codec: BpeCodec,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it only if it exceeds ``capacity``.

    A document's first chunk holds the remainder, so later chunks are full. The output columns are
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids``, ``ids``. A
    null or empty text yields one chunk containing only ``end_id``. Duplicate rows and rows with a
    null id are also chunked.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in split_into_blocks(batch["text"], ENCODE_BLOCK_BYTES):
            ids, offsets = broadcast_codec.value.encode(batch["text"][rows])
            ids, n_tokens = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            n_chunks = -(-n_tokens // capacity)
            doc_idx, chunk_idx = expand_segment_indices(n_chunks)
            end = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            chunk_offsets = lengths_to_offsets(end - start)
            columns = {
                "doc_id": batch["doc_id"][rows].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids_crc32": np.array(
                    [zlib.crc32(ids[a:b]) for a, b in pairwise(chunk_offsets)], np.int64
                ),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    chunk_offsets.astype(np.int32), ids.view(np.int32)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    return map_batches(
        texts, chunk_batch, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others are preserved. Chunks of equal length, including duplicate rows, are
    placed in input order. Each sequence is filled contiguously from offset 0.
    """
    length = F.col("length")
    size = F.when(length.between(1, capacity), length.cast("int")).otherwise(
        F.raise_error(f"Every piece needs a length from 1 to {capacity}")
    )
    staged = materialize_as_table(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("id"),
            size.alias("size"),
            F.struct("*").alias("row"),
        )
    )
    # Two chunks over half the capacity cannot share a sequence, so each starts its own.
    starts_sequence = 2 * F.col("size") > capacity
    long_chunks = staged.filter(starts_sequence).withColumns(
        {"sequence_id": 2 * F.col("id"), "offset": F.lit(0).cast("long")}
    )
    short_chunks = staged.filter(~starts_sequence)
    pending = _to_packing_entries(short_chunks, "id", F.col("size"), is_gap=False)
    gaps = _to_packing_entries(
        long_chunks, "sequence_id", capacity - F.col("size"), is_gap=True
    )

    packed = long_chunks
    if placements := list(_sweep_until_placed(pending.union(gaps), capacity)):
        packed = packed.unionByName(
            short_chunks.join(reduce(DataFrame.union, placements), "id")
        )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge packed chunks with ``ids`` into per-sequence ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(chunks["ids"]).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _to_packing_entries(
    df: DataFrame, id_col: Column | str, size: Column, is_gap: bool
) -> DataFrame:
    """Project chunks or gaps to a common schema so they can be sorted together."""
    return df.select(id_col, size.cast("int"), F.lit(is_gap)).toDF(
        "id", "size", "is_gap"
    )


def _sweep_until_placed(entries: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the ``id``, ``sequence_id`` and ``offset`` of the chunks placed in each sweep."""
    n_opened = 0
    while True:
        n_chunks, n_gaps = counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in entries.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), size] = count
        if not n_chunks.any():
            return

        n_new = _min_additional_sequences(n_chunks, n_gaps)
        id_range = entries.sparkSession.range(n_opened, n_opened + n_new)
        new_gaps = _to_packing_entries(
            id_range, 2 * F.col("id") + 1, F.lit(capacity), is_gap=True
        )
        n_opened += n_new
        n_gaps[capacity] += n_new

        matches = materialize(
            _match_chunks_to_gaps(entries.union(new_gaps), n_chunks, n_gaps)
        )
        cumulative_size = F.sum("piece.size").over(
            Window.partitionBy("id").orderBy("piece.id")
        )
        yield matches.filter("piece IS NOT NULL").select(
            "piece.id",
            F.col("id").alias("sequence_id"),
            (capacity - F.col("size") + cumulative_size - F.col("piece.size")).alias(
                "offset"
            ),
        )

        usage = (
            matches.filter("is_gap")
            .groupBy("id", "size")
            .agg(F.sum("piece.size").alias("used"))
        )
        gaps = _to_packing_entries(
            usage, "id", F.col("size") - F.coalesce("used", F.lit(0)), is_gap=True
        )
        entries = matches.filter("NOT is_gap").drop("piece").union(gaps)


def _match_chunks_to_gaps(
    entries: DataFrame, n_chunks: np.ndarray, n_gaps: np.ndarray
) -> DataFrame:
    """Return a row per gap slot, with any matched chunk in ``piece``, and per unmatched chunk."""
    n_slots = _slots_per_gap(n_chunks, n_gaps)
    is_gap, rank = F.col("is_gap"), F.col("rank")
    n_rows = F.when(is_gap, _lookup_by_size(n_slots)).otherwise(1).cast("int")
    exploded = entries.withColumn(
        "offer", F.explode(F.array_repeat(F.lit(0), n_rows))
    ).drop("offer")
    ranked = with_rank(
        exploded, [], [F.desc("size"), F.desc("is_gap"), F.col("id")], "rank"
    )

    n_longer_chunks = n_chunks.sum() - np.cumsum(n_chunks)
    n_eligible_slots = np.cumsum((n_gaps * n_slots)[::-1])[::-1]
    depth = F.when(is_gap, rank - 2 * _lookup_by_size(n_longer_chunks)).otherwise(
        2 * _lookup_by_size(n_eligible_slots) - rank + 1
    )
    # Within a depth partition, gaps and chunks alternate, with at most one of each per size.
    depth_window = Window.partitionBy("depth").orderBy("rank")
    paired = ranked.withColumn("depth", depth).withColumns(
        {
            "piece": F.when(is_gap, F.lead(F.struct("id", "size")).over(depth_window)),
            "is_first": F.lag("id").over(depth_window).isNull(),
        }
    )
    return paired.filter("is_gap OR is_first").select("id", "size", "is_gap", "piece")


def _min_additional_sequences(n_chunks: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed for the longer chunks.

    Chunks of at least a given size must fit into gaps of at least that size, both by total length
    and by count.
    """
    capacity = len(n_chunks) - 1
    sizes = np.arange(len(n_chunks))
    longest = np.flatnonzero(n_chunks)[-1]
    shortest = (
        int(longest * _COHORT_RATIO) + 1 if longest > capacity * _LONG_SHARE else 1
    )
    n_new = 0
    for size in np.unique(
        np.clip([1, *(capacity // sizes[1:] + 1)], shortest, longest)
    ):
        excess_tokens = (n_chunks - n_gaps)[size:] @ sizes[size:]
        excess_chunks = n_chunks[size:].sum() - n_gaps @ (sizes // size)
        n_new = max(
            n_new,
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // size)),
        )
    return int(n_new)


def _slots_per_gap(n_chunks: np.ndarray, n_gaps: np.ndarray) -> np.ndarray:
    """Return the number of chunks a gap can accept in one sweep, indexed by gap size.

    This is the number guaranteed to fit, capped once there are enough slots for all chunks.
    """
    sizes = np.arange(len(n_chunks))
    shortest, longest = np.flatnonzero(n_chunks)[[0, -1]]
    guaranteed, slot_limit = sizes // longest, 1
    while (
        slot_limit < guaranteed[-1]
        and n_gaps @ np.minimum(guaranteed, slot_limit) < n_chunks.sum()
    ):
        slot_limit *= 2
    return np.where(sizes < shortest, 0, np.clip(guaranteed, 1, slot_limit))


def _lookup_by_size(values: np.ndarray) -> Column:
    return F.expr(f"array({','.join(f'{value}L' for value in values)})")[F.col("size")]
