"""Tests for reading and parsing CSV exports, using synthetic files."""

from __future__ import annotations

import codecs
import csv
import gzip
import io
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.text import split_csv_line, csv_value
from shelfcast.sources.exports import to_typed_records, parse_payloads, read_exports
from shelfcast.sources.tables import table_path
from shelfcast.streaming.sales import live_clean_lines
from tests.building import (
    HEADER,
    make_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows

EXPORT_CSV = f"""{HEADER}
1001, A1 ,"7"" CAFÉ, MUG",1,3/2/2011 9:05,2.0,00017,France
1003,A1,MUG,3,2/13/2011 10:00,2.0,18,Spain

C1006,A1,MUG,1,4/2/2011 8:00,2.0,19,France
1007,A1,MUG,6 pcs,4/2/2011 8:00,2.0,19,France
1008,A1,MUG
"""


@pytest.fixture
def drop_folder(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    return folder


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text('a é,"\\\t'), min_size=2, max_size=6), min_size=40, max_size=60
    )
)
def test_csv_writer_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = make_df(
        spark,
        list(enumerate(buffer.getvalue().splitlines())),
        "number int, line string",
    )
    fields = F.transform(split_csv_line(F.col("line")), csv_value)
    assert [
        row
        for _, row in collect_sorted_tuples(
            lines.select("number", fields.alias("fields"))
        )
    ] == [[value or None for value in row] for row in rows]


@pytest.fixture
def payloads(awkward_dir, drop_folder) -> dict[str, bytes]:
    """Write edge-case exports to the drop folder and return their payloads by file name."""
    archive = pq.read_table(table_path(awkward_dir, "invoice_files")).to_pydict()
    csv_bytes = EXPORT_CSV.encode("iso-8859-1")
    payloads_by_name = dict(zip(archive["file_name"], archive["payload"])) | {
        "marked.csv": codecs.BOM_UTF8 + csv_bytes,
        "lone_cr.csv": csv_bytes + b"9,A,MUG,1,1/1/20,2,,Spain\r",
        "march/same 100%.csv": csv_bytes,
        "april/deep+er/same 100%.csv": csv_bytes.replace(b"\n", b"\r\n"),
        "nothing.csv": b"",
        "packed.csv.gz": codecs.BOM_UTF8 + csv_bytes + b"\r",
        "sound.csv.gz": csv_bytes,
        "_under.csv": csv_bytes,
    }
    for name, payload in payloads_by_name.items():
        (drop_folder / name).parent.mkdir(parents=True, exist_ok=True)
        (drop_folder / name).write_bytes(
            gzip.compress(payload) if ".gz" in name else payload
        )
    (drop_folder / "_SUCCESS").touch()
    return payloads_by_name


def parse_export_payloads(spark, payloads: dict[str, bytes]):
    return parse_payloads(
        make_df(spark, list(payloads.items()), "file_name string, payload binary")
    )


@pytest.mark.parametrize("split_bytes", [len(HEADER), len(HEADER) + 1, 9_000, 1 << 26])
def test_read_exports_matches_parsed_payloads_across_split_sizes(
    spark, payloads, drop_folder, split_bytes
):
    assert_same_rows(
        read_exports(spark, str(drop_folder), split_bytes),
        parse_export_payloads(spark, payloads),
    )


def test_file_contents_are_not_checkpointed_or_shuffled(spark, payloads, drop_folder):
    plan = get_physical_plan(read_exports(spark, str(drop_folder)))
    assert plan.index("MapInArrow") < min(
        plan.index("Exchange"), plan.index("ExistingRDD")
    )


def test_missing_directory_raises_and_empty_directory_returns_no_rows(
    spark, drop_folder
):
    assert read_exports(spark, str(drop_folder)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(drop_folder / "missing"))


def test_reads_single_gzip_file(spark, drop_folder):
    path = drop_folder / "export.csv.gz"
    path.write_bytes(gzip.compress(EXPORT_CSV.encode("iso-8859-1")))
    assert collect_sorted_tuples(
        to_typed_records(read_exports(spark, str(path))), "line_no", "quantity"
    ) == [
        (2, 1.0),
        (3, 3.0),
        (5, 1.0),
        (6, None),
    ]


def test_large_payload_is_parsed_across_multiple_partitions(spark):
    lines = [HEADER, *[f"{line_no},A,,1,1/1/20,1,," for line_no in range(2, 30_001)]]
    payload = "\n".join(lines).encode()
    files = make_df(spark, [("big.csv", payload)], "file_name string, payload binary")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        records = to_typed_records(parse_payloads(files)).withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_sorted_tuples(records, "line_no", "invoice_no", "task")
    assert [(n, invoice_no) for n, invoice_no, _ in rows] == [
        (n, str(n)) for n in range(2, 30_001)
    ]
    assert len({partition_id for *_, partition_id in rows}) > 1
