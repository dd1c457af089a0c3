"""A byte-exact reader that splits text files of any size into line-numbered blocks of whole lines.

Spark's built-in readers skip empty files and names starting with an underscore, strip the
byte-order mark, hide whether there is a trailing newline, and provide no line numbers. Instead,
tasks here list the files and read byte ranges directly, using one code path for all file sizes.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.files import join_path, exists, resolve_arrow_path, get_qualified_uri
from shelfcast.scaling.scratch import materialize
from shelfcast.session import add_library_to_worker_path, get_shuffle_partitions
from shelfcast.sources.tables import create_small_dataframe

SPLIT_BYTES = 64 << 20

_FILE_SCHEMA = "file_name string, uri string, size bigint"
_BLOCK_SCHEMA = (
    "file_name string, first_line binary, first_line_no bigint, payload binary"
)
_BLOCK_BYTES = 1 << 20
_DIRECTORY_SIZE_SENTINEL = -1
_CODECS = {
    ".bz2": "bz2",
    ".deflate": "gzip",
    ".gz": "gzip",
    ".lz4": "lz4",
    ".zst": "zstd",
}
_HADOOP_METADATA_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name``, ``uri`` and ``size`` for a single file, or recursively for a directory.

    For a directory, ``file_name`` is the relative path. Only Hadoop's commit markers and checksum
    files are excluded.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder {path}")
    root = {
        "file_name": "",
        "uri": get_qualified_uri(spark, path),
        "size": _DIRECTORY_SIZE_SENTINEL,
    }
    top_level_df = _flat_map(
        create_small_dataframe(spark, [root], _FILE_SCHEMA), _expand_path, _FILE_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(get_shuffle_partitions(spark), "uri")
    return materialize(_flat_map(repartitioned_df, _expand_path, _FILE_SCHEMA))


def read_blocks(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the listed files as ``payload`` blocks of about 1 MB, aligned to line boundaries.

    Each block includes its ``file_name``, its ``first_line_no`` and the file's ``first_line``. An
    empty file yields one empty block. Uncompressed files are read in parallel, in splits of
    ``split_bytes``. A first pass counts the newlines in every split except a file's last. Only
    those counts are shuffled, not the file contents.
    """
    size = F.col("size")
    start = F.col("start")
    end = F.col("end")
    is_compressed = F.regexp_extract("uri", r"\.\w+\z", 0).isin(*_CODECS)
    max_start = F.when(is_compressed, 0).otherwise(F.greatest(size - 1, F.lit(0)))
    start_offsets = F.explode(F.sequence(F.lit(0), max_start, F.lit(split_bytes)))
    splits_df = files.withColumn("start", start_offsets).withColumn(
        "end", F.when(start + split_bytes <= max_start, start + split_bytes)
    )

    def repartition_by_split(df: DataFrame) -> DataFrame:
        return df.repartition(
            get_shuffle_partitions(files.sparkSession), "uri", "start"
        )

    non_final_df = repartition_by_split(
        splits_df.filter(end.isNotNull()).select("uri", "start", "end")
    )
    counts_df = _flat_map(
        non_final_df, _count_split_newlines, "uri string, start bigint, n_ends bigint"
    )
    line_offset = F.sum("n_ends").over(Window.partitionBy("uri").orderBy("start"))
    numbered_df = splits_df.join(counts_df, ["uri", "start"], "left").withColumn(
        "n_ends", line_offset
    )
    return _flat_map(
        repartition_by_split(numbered_df.drop("size")),
        _read_split_blocks,
        _BLOCK_SCHEMA,
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[dict[str, list]]], schema: str
) -> DataFrame:
    """Call ``func`` with each row as keyword arguments. It yields batches as dicts of column lists."""
    add_library_to_worker_path(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from map(pa.record_batch, func(**row))

    return df.mapInArrow(map_partition, schema)


def _expand_path(file_name: str, uri: str, size: int) -> Iterator[dict[str, list]]:
    """Expand a directory into its entries, or pass a file through unchanged."""
    entries = (
        list(_list_directory(file_name, uri))
        if size == _DIRECTORY_SIZE_SENTINEL
        else [(file_name, uri, size)]
    )
    if entries:
        yield dict(zip(("file_name", "uri", "size"), map(list, zip(*entries))))


def _list_directory(dir_name: str, uri: str) -> Iterator[tuple[str, str, int]]:
    """List the root's direct children, or a subdirectory's files recursively.

    The root has an empty ``dir_name`` and may itself be a file.
    """
    file_system, path = resolve_arrow_path(uri)
    path_info = file_system.get_file_info(path)
    is_root = not dir_name
    if path_info.is_file:
        yield path_info.base_name, uri, path_info.size
        return
    for entry in file_system.get_file_info(FileSelector(path, recursive=not is_root)):
        relative_path = posixpath.relpath(entry.path, path)
        name_and_uri = posixpath.join(dir_name, relative_path), join_path(
            uri, quote(relative_path)
        )
        if entry.is_file and not _HADOOP_METADATA_PATTERN.fullmatch(entry.base_name):
            yield *name_and_uri, entry.size
        elif entry.type == FileType.Directory and is_root:
            yield *name_and_uri, _DIRECTORY_SIZE_SENTINEL


def _open_input_stream(uri: str) -> io.BufferedReader:
    file_system, path = resolve_arrow_path(uri)
    raw_file = file_system.open_input_file(path)
    codec = _CODECS.get(posixpath.splitext(path)[1])
    return io.BufferedReader(
        pa.CompressedInputStream(raw_file, codec) if codec else raw_file
    )


def _count_split_newlines(uri: str, start: int, end: int) -> Iterator[dict[str, list]]:
    with _open_input_stream(uri) as file:
        file.seek(start)
        chunk_sizes = (
            min(_BLOCK_BYTES, end - offset)
            for offset in range(start, end, _BLOCK_BYTES)
        )
        n_newlines = sum(file.read(size).count(b"\n") for size in chunk_sizes)
    yield {"uri": [uri], "start": [end], "n_ends": [n_newlines]}


def _read_split_blocks(
    file_name: str, uri: str, start: int, end: int | None, n_ends: int | None
) -> Iterator[dict[str, list]]:
    """Yield blocks of the lines that follow a split's newlines, plus line 1 for the first split."""

    def build_block(line_no: int, payload: bytes) -> dict[str, list]:
        return {
            "file_name": [file_name],
            "first_line": [first_line],
            "first_line_no": [line_no],
            "payload": [payload],
        }

    with _open_input_stream(uri) as file:
        first_line = skipped = file.readline()
        if start:
            file.seek(start)
            skipped = file.readline()
        else:
            yield build_block(1, first_line)
        line_no = 2 + (n_ends or 0)
        remaining = (math.inf if end is None else end) - start - len(skipped)
        while remaining >= 0 and (
            payload := file.read(min(_BLOCK_BYTES, remaining)) + file.readline()
        ):
            yield build_block(line_no, payload)
            line_no, remaining = line_no + payload.count(b"\n"), remaining - len(
                payload
            )
