"""Tests for exactly-once streaming output across restarts, batch replays and late duplicates."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.splits import only
from shelfcast.scaling import joins
from shelfcast.sources.exports import read_export_stream
from shelfcast.streaming import sales
from tests.building import (
    FEED_SCHEMA,
    HEADER,
    LINE_SCHEMA,
    day,
    make_df,
    make_invoice_line,
    collect_sorted_tuples,
)


class StreamingJobHarness:
    """Run a streaming job on a file source, recreating it for each run to simulate a restart."""

    def __init__(self, spark, folder, schema, job):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.job = job

    def deliver(self, *rows):
        make_df(self.spark, rows, self.schema).write.mode("append").parquet(
            str(self.folder / "in")
        )

    def live(self):
        input_stream = self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "in")
        )
        return self.job(input_stream, str(self.folder))

    def run(self):
        live_table = self.live()
        live_table.catch_up()
        return live_table.read()

    def forget_commit(self, batch_id: int):
        """Delete a batch's commit log entry to simulate a crash between the write and the commit."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def test_file_ingestion_is_idempotent_on_batch_replay(site):
    payload = f"{HEADER}\n1,A,MUG,2,7/1/2020,1.5,,\nmalformed\n".encode()
    harness = site("file_name string, payload binary", sales.live_clean_lines)
    harness.deliver(("first.csv", payload), ("empty.csv", b""))
    harness.run()
    harness.forget_commit(0)
    harness.deliver(("resent.csv", payload))
    assert collect_sorted_tuples(harness.run(), "file_name", "line_no") == [
        ("first.csv", 2),
        ("resent.csv", 2),
    ]


def test_drop_folder_is_ingested_incrementally(spark, tmp_path):
    drop_folder = tmp_path / "drop"
    drop_folder.mkdir()
    for name in ("monday.csv", "tuesday +1.csv"):
        (drop_folder / name).write_text(
            f"{HEADER}\n1,É,MUG,2,7/1/2020,1.5,,", encoding="iso-8859-1"
        )
        live_table = sales.live_clean_lines(
            read_export_stream(spark, str(drop_folder)), str(tmp_path)
        )
        live_table.catch_up()
    assert collect_sorted_tuples(live_table.read(), "file_name", "sku") == [
        ("monday.csv", "É"),
        ("tuesday +1.csv", "É"),
    ]


def test_daily_sales_does_not_double_count_late_duplicates_or_replayed_batches(
    spark, site
):
    history = clean_lines(
        make_df(spark, [make_invoice_line(quantity=10.0)], LINE_SCHEMA)
    )
    harness = site(FEED_SCHEMA, partial(sales.live_daily_sales, history_lines=history))
    bulk_order = (1, datetime(2020, 1, 6), *make_invoice_line(quantity=500.0))
    harness.deliver(
        bulk_order,
        (2, datetime(2029, 1, 1), *make_invoice_line(sku="new", quantity=500.0)),
    )
    harness.run()
    harness.deliver(
        bulk_order, (3, datetime(2020, 1, 6), *make_invoice_line(unit_price=4.0))
    )
    harness.run()
    harness.forget_commit(1)
    assert collect_sorted_tuples(harness.run()) == [
        ("A", day(0), 11, 3, 2),
        ("new", day(0), 500, 2, 1),
    ]


def test_feed_quality_deduplicates_across_restarts(site):
    harness = site(FEED_SCHEMA, sales.live_feed_quality)
    sent_at = datetime(2020, 1, 9, 8)
    harness.deliver((1, sent_at, *make_invoice_line()))
    harness.run()
    harness.deliver(
        (1, sent_at, *make_invoice_line()),
        (2, sent_at, *make_invoice_line(quantity=0.0)),
    )
    assert collect_sorted_tuples(harness.run()) == [(sent_at, 2, 1, 0.5, 1, 3)]


def test_hot_sku_present_only_in_stream_is_salted(
    spark, site, beyond_limits, monkeypatch
):
    detected_hot_keys = []
    original_salted_join = joins._salted_join

    def salted_join_spy(df, lookup_df, keys, hot_keys):
        if "sale_date" in df.columns:
            detected_hot_keys.extend(collect_sorted_tuples(hot_keys, "sku"))
        return original_salted_join(df, lookup_df, keys, hot_keys)

    monkeypatch.setattr(joins, "_salted_join", salted_join_spy)
    history = clean_lines(make_df(spark, [make_invoice_line()], LINE_SCHEMA))
    harness = site(FEED_SCHEMA, partial(sales.live_daily_sales, history_lines=history))
    hot_sku_lines = [
        make_invoice_line(sku="hot", quantity=float(units)) for units in range(1, 101)
    ]
    harness.deliver(
        *[
            (n, datetime(2020, 1, 6), *row)
            for n, row in enumerate([make_invoice_line(), *hot_sku_lines])
        ]
    )
    assert collect_sorted_tuples(harness.run(), "sku", "sales") == [
        ("A", 1),
        ("hot", 5_050),
    ]
    assert detected_hot_keys == [("hot",)]


def test_recency_uses_invoice_date_and_zero_streaks_use_global_max_date(site):
    harness = site(LINE_SCHEMA, sales.live_sku_recency)
    harness.deliver(
        make_invoice_line(invoice_date=str(day(5))), make_invoice_line(sku="idle")
    )
    harness.run()
    harness.forget_commit(0)
    harness.deliver(
        make_invoice_line(invoice_date=str(day(5)), unit_price=4.0),
        make_invoice_line(invoice_date=str(day(1)), unit_price=9.0),
        make_invoice_line(sku="B", invoice_date=str(day(8))),
    )
    assert collect_sorted_tuples(harness.run().drop("is_eligible")) == [
        ("A", 2, day(1), day(5), 3.0, 3),
        ("B", 1, day(8), day(8), 2.0, 0),
        ("idle", 1, day(0), day(0), 2.0, 8),
    ]


def test_running_query_updates_table_as_data_arrives(site):
    harness = site(FEED_SCHEMA, sales.live_feed_quality)
    harness.deliver((1, datetime(2020, 1, 9, 8, 5), *make_invoice_line()))
    live_table = harness.live()
    query = live_table.start(every="0 seconds")
    try:
        query.processAllAvailable()
        harness.deliver(
            (2, datetime(2020, 1, 9, 8, 59), *make_invoice_line(quantity=-1.0))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(live_table.read()) == [
        (datetime(2020, 1, 9, 8), 2, 1, 0.5, 1, 3)
    ]
