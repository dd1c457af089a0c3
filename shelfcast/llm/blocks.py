"""Helpers for running vectorized code on whole texts in Spark tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import add_library_to_worker_path

BLOCK_BYTES = 2 << 20


def whole_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. It must return one value per text."""
    add_library_to_worker_path(SparkSession.active())
    release_memory()

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[rows]) for rows in split_into_blocks(texts, block_bytes)]
        )
        release_memory()
        return values

    # Catalyst would inline a deterministic UDF into each filter on its result and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        whole_text(text)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the output as a DataFrame."""
    add_library_to_worker_path(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)
            release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS, so a reused process does not retain each step's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices of about ``block_bytes``. Texts are never split, so some may be larger."""
    _, offsets = buffers(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def buffers(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary array, and the offsets of its values."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, raw_offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, dtype), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(raw_offsets, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``content``. Inverse of ``buffers``."""
    byte_offsets = np.multiply(offsets, content.itemsize, dtype=np.int64)
    arrow_buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return to_binary_array(matrix.ravel(), offsets).cast(pa.binary())


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to a list value."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of Unicode code points with offsets, like ``buffers``."""
    joined = str(buffers(texts)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and in-segment position of each element in contiguous segments."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - lengths_to_offsets(lengths)[segment_idx],
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at text boundaries."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)
