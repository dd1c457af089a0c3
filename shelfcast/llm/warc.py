"""Write WARC files and hash their records directly from storage.

Tasks access files through Arrow file systems, so folders must be paths or URIs that all executors
can open. Files are either uncompressed or, if named ``.gz``, contain one gzip member per record.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import reduce
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import join_path, resolve_arrow_path, get_qualified_uri
from shelfcast.llm.blocks import map_batches, whole_text
from shelfcast.scaling.scratch import materialize
from shelfcast.session import add_library_to_worker_path, get_shuffle_partitions

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 4 << 20
_LOOKAHEAD_BYTES = 1_024

_RECORD_COLUMNS = ("replica", "archive", "uri", "offset", "length", "digest")
_RECORD_SCHEMA = "replica string, archive string, uri string, offset long, length long, digest binary"


def write_archives(
    pages_df: DataFrame, folder: str, captured_at: datetime, max_bytes: int = 1 << 30
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as a WARC resource record, without a shuffle.

    Each partition rolls over to a new ``.warc.gz`` once the current file reaches ``max_bytes``.
    Files are written to a temporary path and renamed when complete, so a retried task replaces
    whole files. Nulls are written as empty strings, and rows are not deduplicated. Returns one row
    per file with ``archive``, ``n_records`` and ``n_bytes``.
    """
    add_library_to_worker_path(pages_df.sparkSession)
    folder = get_qualified_uri(pages_df.sparkSession, folder)
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root) = TaskContext.get(), resolve_arrow_path(folder)
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            _build_gzipped_record(*(value.as_py() for value in row), warc_date)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            file_name = f"part-{task.partitionId():05d}-{file_index:05d}.warc.gz"
            temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
            n_records = 0
            n_bytes = 0
            with fs.open_output_stream(temp_path, None, _CHUNK_BYTES) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= max_bytes:
                        break
            fs.move(temp_path, posixpath.join(root, file_name))
            yield pa.record_batch(
                {"archive": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    fs, root = resolve_arrow_path(folder)
    fs.create_dir(root)
    text_df = pages_df.select(
        *(whole_text(name).alias(name) for name in ("page_id", "url", "html"))
    )
    return materialize(
        text_df.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def hash_records(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = 128 << 20
) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each record's stored bytes in every replica folder.

    The other columns are ``replica``, ``archive`` (the path relative to the folder), ``uri``,
    ``offset`` and ``length``. Records are delimited by WARC version lines, regardless of their
    headers. This lets the scan tolerate corruption, assigns every byte to exactly one record, and
    allows large files to be split across tasks in ranges of ``split_bytes``. Empty files produce
    no records.
    """

    def list_archives(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
        uri = F.col("_metadata.file_path")
        relative_path = F.substr(
            uri, F.lit(len(join_path(get_qualified_uri(spark, folder), "")) + 1)
        )
        return files_df.select(F.lit(replica), relative_path, uri, "length").toDF(
            "name", "within", "uri", "size"
        )

    def scan_splits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for replica, relative_path, uri, _, split_start in zip(
            *batch.to_pydict().values()
        ):
            records = _scan_records(uri, split_start, split_start + split_bytes)
            if rows := [
                (replica, unquote(relative_path), uri, *record) for record in records
            ]:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], _RECORD_COLUMNS
                )

    files_df = reduce(
        DataFrame.union, (list_archives(*replica) for replica in replicas.items())
    )
    split_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits_df = files_df.withColumn("first", F.explode(split_starts))
    return map_batches(
        splits_df.repartition(get_shuffle_partitions(spark), "uri", "first"),
        scan_splits,
        _RECORD_SCHEMA,
    )


def open_archive(uri: str) -> pa.NativeFile:
    """Open an archive for random access to its raw bytes."""
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)


def parse_record(record_bytes: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if the gzip checksum, content length or block digest is invalid.
    """
    if _GZIP_MAGIC.match(record_bytes):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        try:
            record_bytes = decompressor.decompress(record_bytes)
        except zlib.error as error:
            raise ValueError("The gzip member is damaged") from error
        if not decompressor.eof or decompressor.unused_data:
            raise ValueError("The gzip member is cut short or has other bytes after it")

    header_bytes, _, body = record_bytes.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", ""))
    if not _VERSION_LINE.match(record_bytes) or body[length:] != _BLANK_LINE:
        raise ValueError("The record is not framed as its headers say")

    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, body[:length]).digest()
        if expected_digest.rstrip("=") not in (digest.hex(), _base32(digest).lower()):
            raise ValueError("The block does not have the stated digest")
    return headers, body[:length]


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")


def _build_gzipped_record(page_id: str, url: str, html: str, warc_date: str) -> bytes:
    block = html.encode()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url}#{page_id}').urn}>\r\n"
        f"WARC-Date: {warc_date}\r\n"
        f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=')}\r\n"
        f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).digest())}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}"
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _scan_records(
    uri: str, split_start: int, split_end: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, length, digest) for records that start in a split, even if they end past it."""
    with open_archive(uri) as file:
        record_start, hasher = None, hashlib.sha256()
        for chunk_start in range(split_start, file.size(), _CHUNK_BYTES):
            if record_start is None and chunk_start >= split_end:
                return
            chunk, hash_start = (
                file.read_at(_CHUNK_BYTES + _LOOKAHEAD_BYTES, chunk_start),
                0,
            )
            offsets = _find_record_starts(chunk, uri.endswith(".gz")) | (
                {0} if chunk_start == 0 else set()
            )
            for offset in sorted(offsets):
                if record_start is not None:
                    hasher.update(chunk[hash_start:offset])
                    yield record_start, chunk_start + offset - record_start, hasher.digest()
                if chunk_start + offset >= split_end:
                    return
                record_start, hasher, hash_start = (
                    chunk_start + offset,
                    hashlib.sha256(),
                    offset,
                )
            hasher.update(chunk[hash_start:_CHUNK_BYTES])
        if record_start is not None:
            yield record_start, file.size() - record_start, hasher.digest()


def _find_record_starts(chunk: bytes, is_gzipped: bool) -> set[int]:
    matches = (_GZIP_MAGIC if is_gzipped else _VERSION_LINE).finditer(chunk)
    candidates = (match.start() for match in matches if match.start() < _CHUNK_BYTES)
    return {
        pos
        for pos in candidates
        if not is_gzipped or _is_record_start(chunk[pos : pos + _LOOKAHEAD_BYTES])
    }


def _is_record_start(member: bytes) -> bool:
    try:
        return bool(
            _VERSION_LINE.match(zlib.decompressobj(_GZIP_WINDOW).decompress(member, 10))
        )
    except zlib.error:
        return False
