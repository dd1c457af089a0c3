"""Readers for a shop's CSV exports, from a directory of files or a table of binary payloads.

Both readers return one row per non-empty line, and always one for the header, so that every file
and line can be accounted for:

- ``file_name``, ``line_no`` (the header is line 1) and the line's ``text``;
- ``status`` of the file: ``ok``, ``bad_header`` or ``empty``;
- ``is_record``: whether it is a well-formed data line in a file with a valid header;
- the columns of ``EXPORT_SCHEMA``, null unless ``is_record`` is true.
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import join_path, get_qualified_uri
from shelfcast.functions.branching import all_of, evaluate_once, first_match
from shelfcast.functions.text import split_csv_line, csv_value, parse_decimal
from shelfcast.sources.line_blocks import SPLIT_BYTES, list_files, read_blocks
from shelfcast.sources.tables import require_columns


class ExportColumn(NamedTuple):
    """A mapping from a CSV header name to its internal column name and data type."""

    header: str
    name: str
    data_type: str
    required: bool


EXPORT_SCHEMA = (
    ExportColumn("InvoiceNo", "invoice_no", "string", required=True),
    ExportColumn("StockCode", "sku", "string", required=True),
    ExportColumn("Description", "description", "string", required=False),
    ExportColumn("Quantity", "quantity", "double", required=True),
    ExportColumn("InvoiceDate", "invoice_date", "string", required=True),
    ExportColumn("UnitPrice", "unit_price", "double", required=True),
    ExportColumn("CustomerID", "customer_id", "string", required=False),
    ExportColumn("Country", "country", "string", required=False),
)
ENCODING = "ISO-8859-1"

_BLOCK_LINES = 1_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# By default, the file stream source ignores files modified over a week before the newest one.
_MAX_FILE_AGE = "36500d"


def read_exports(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV file, a directory of them, or a ``.parquet`` table of file names and payloads.

    Files may be compressed or in subdirectories. ``file_name`` is relative to the input directory.
    """
    if path.rstrip("/").endswith(".parquet"):
        return parse_payloads(spark.read.parquet(path))
    return parse_files(list_files(spark, path), split_bytes)


def read_export_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the files arriving anywhere under ``input_dir``, in the schema ``parse_files`` expects.

    Spark treats names starting with ``_`` or ``.`` as in-progress uploads and ignores those files
    until they are renamed. A warning is issued if any are present.
    """
    hidden_files_df = list_files(spark, input_dir).filter(
        F.col("file_name").rlike("(^|/)[_.]")
    )
    n_hidden, example = hidden_files_df.agg(F.count("*"), F.min("file_name")).first()
    if n_hidden:
        message = (
            f"{n_hidden} files, such as {example}, will not be streamed until renamed"
        )
        warnings.warn(message, stacklevel=2)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    uri = F.col("_metadata.file_path")
    relative_path = F.substr(
        uri, F.lit(len(join_path(get_qualified_uri(spark, input_dir), "")) + 1)
    )
    # A plus sign is literal in a path, so escape it or ``url_decode`` would turn it into a space.
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    stream_df = reader.load(
        input_dir, recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return stream_df.select(file_name, uri, "length").toDF("file_name", "uri", "size")


def parse_files(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Parse the listed files in the tasks that read them, without storing or shuffling the text."""
    blocks_df = read_blocks(files, split_bytes).select(
        "file_name",
        _extract_header(_split_lines("first_line")).alias("header"),
        "first_line_no",
        _split_lines("payload").alias("block"),
    )
    return _parse_blocks(blocks_df)


def parse_payloads(files: DataFrame) -> DataFrame:
    """Parse a batch or stream of ``file_name`` and ``payload`` rows.

    Files are split into blocks of lines and repartitioned for parsing, so one large file does not
    cause a straggler task.
    """
    require_columns(files, ["file_name", "payload"], "the export files")
    return _parse_blocks(
        _split_into_blocks(files).repartition("file_name", "first_line_no")
    )


def to_typed_records(lines_df: DataFrame) -> DataFrame:
    """Return well-formed data lines as typed records. String fields are not trimmed or parsed."""
    columns = [column.name for column in EXPORT_SCHEMA]
    return lines_df.filter("is_record").select("file_name", "line_no", *columns)


def _split_lines(payload_col: str) -> Column:
    return F.split(
        F.replace(F.decode(payload_col, ENCODING), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def _extract_header(lines: Column) -> Column:
    return F.when(lines != F.array(F.lit("")), lines[0])


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split payloads into blocks of lines, each with its file's header and its first line number."""
    lines = F.col("lines")

    def build_block(first_line_no: Column) -> Column:
        return F.struct(
            _extract_header(lines).alias("header"),
            first_line_no.alias("first_line_no"),
            F.slice(lines, first_line_no, _BLOCK_LINES).alias("block"),
        )

    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(_BLOCK_LINES))
    file_lines_df = files.select("file_name", _split_lines("payload").alias("lines"))
    return file_lines_df.select(
        "file_name", F.inline(F.transform(block_starts, build_block))
    )


def _parse_blocks(blocks_df: DataFrame) -> DataFrame:
    lines_df = _with_column_positions(blocks_df).select(
        "*", F.posexplode("block").alias("offset", "text")
    )
    line_no = (F.col("first_line_no") + F.col("offset")).cast("long")
    return _parse_lines(lines_df.withColumn("line_no", line_no))


def _position_column_name(column: ExportColumn) -> str:
    return f"{column.name}_position"


def _with_column_positions(blocks_df: DataFrame) -> DataFrame:
    """Replace ``header`` (null for an empty file) with the file's status and column positions."""
    names = F.col("header_names")
    positions = {
        _position_column_name(column): F.array_position(names, column.header).cast(
            "int"
        )
        - 1
        for column in EXPORT_SCHEMA
    }
    is_valid = all_of(
        F.col(_position_column_name(column)) >= 0
        for column in EXPORT_SCHEMA
        if column.required
    )
    status = first_match(
        [(F.isnull("header"), "empty"), (is_valid, "ok")], "bad_header"
    )
    header_names = F.transform(split_csv_line(F.col("header")), csv_value)
    return (
        blocks_df.withColumn("header_names", evaluate_once(header_names))
        .withColumns({**positions, "n_fields": F.array_size(names)})
        .withColumn("status", status)
        .drop("header", "header_names")
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    fields = F.when(
        ~is_header & (F.col("status") == "ok"), split_csv_line(F.col("text"))
    )
    is_record = (F.array_size("fields") == F.col("n_fields")).eqNullSafe(True)

    def parse_field(column: ExportColumn) -> Column:
        text = csv_value(F.col(column.name))
        return (parse_decimal(text) if column.data_type == "double" else text).alias(
            column.name
        )

    raw_fields = {
        column.name: F.get("fields", F.col(_position_column_name(column)))
        for column in EXPORT_SCHEMA
    }
    record = F.when(
        is_record, F.struct(*[parse_field(column) for column in EXPORT_SCHEMA])
    )
    return (
        lines_df.filter(is_header | (F.col("text") != ""))
        .withColumn("fields", fields)
        .withColumns(raw_fields)
        .withColumn("record", evaluate_once(record))
        .withColumn("is_record", F.isnotnull("record"))
        .select("file_name", "line_no", "text", "status", "is_record", "record.*")
    )
