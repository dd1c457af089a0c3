"""Tests for versioned tables, prediction exports and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.scaling.scratch import new_scratch_dir, get_shared_dir
from shelfcast.sources import versioned
from shelfcast.sources.predictions import RUN_PREDICTIONS_TABLE, export_runs
from shelfcast.sources.tables import write_table
from shelfcast.sources.versioned import VersionedTable
from tests.building import FORECAST_SCHEMA, day, make_df, collect_sorted_tuples

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_upserts_merge_with_snapshot_and_old_versions_remain_readable(spark, table):
    assert (table.version, collect_sorted_tuples(table.read())) == (None, [])
    table.replace(make_df(spark, [("a", 0), ("b", 0)], SCHEMA))
    table.upsert(make_df(spark, [("b", 1), ("c", 1)], SCHEMA))
    table.upsert(make_df(spark, [("c", None)], SCHEMA))

    assert collect_sorted_tuples(table.read()) == [("a", 0), ("b", 1), ("c", None)]
    assert collect_sorted_tuples(table.read(1)) == [("a", 0), ("b", 1), ("c", 1)]
    assert collect_sorted_tuples(table.upserted_after(1)) == [("c", None)]
    table.replace(make_df(spark, [("z", 3)], SCHEMA))
    assert (table.version, collect_sorted_tuples(table.read())) == (3, [("z", 3)])


def test_failed_write_leaves_table_unchanged(spark, table):
    initial_df = make_df(spark, [("a", 0)], SCHEMA)
    table.replace(initial_df)
    failing_df = table.read().withColumn("value", F.raise_error("stopped for the test"))
    with pytest.raises(Exception, match="stopped for the test"):
        table.replace(failing_df)
    assert (table.version, collect_sorted_tuples(table.read())) == (0, [("a", 0)])


def test_write_without_commit_marker_is_ignored(spark, table, tmp_path):
    table.replace(make_df(spark, [("a", 0)], SCHEMA))
    table.upsert(make_df(spark, [("a", 1)], SCHEMA))
    next(tmp_path.glob("table/*-changes-*/_SUCCESS")).unlink()
    table.upsert(make_df(spark, [("b", 2)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 0), ("b", 2)]


def test_pending_upserts_are_compacted_into_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PENDING_UPSERTS", 3)
    for i in range(3):
        table.upsert(make_df(spark, [("shared", i), (str(i), i)], SCHEMA))
    assert all("snapshot" in path for path in table.read().inputFiles())
    assert collect_sorted_tuples(table.read()) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("shared", 2),
    ]
    assert collect_sorted_tuples(table.upserted_after(1)) == [("2", 2), ("shared", 2)]


def test_table_overwrite_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(make_df(spark, [("a", 1)], SCHEMA), str(tmp_path), "table", ["key"])
    stored_df = write_table(
        make_df(spark, [("b", 2)], SCHEMA), str(tmp_path), "table", ["key"]
    )
    assert collect_sorted_tuples(stored_df) == [("b", 2)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reexporting_run_overwrites_only_its_partition(spark, tmp_path):
    def export_predictions(*rows: tuple[str, str, float]):
        forecasts = [
            (run_id, sku, day(0), 1.0, predicted, 1.0, 1.0)
            for run_id, sku, predicted in rows
        ]
        return export_runs(make_df(spark, forecasts, FORECAST_SCHEMA), str(tmp_path))

    export_predictions(("01", "A", 1.0), ("01", "B", 1.0), ("02", "A", 0.1 + 0.2))
    stored_df = export_predictions(("01", '7", É', 3.5))

    actual = collect_sorted_tuples(stored_df, "run_id", "sku", "predicted")
    assert actual == [("01", '7", É', 3.5), ("02", "A", 0.1 + 0.2)]
    (csv_path,) = (tmp_path / RUN_PREDICTIONS_TABLE / "run_id=01").glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        "StockCode,date,sales,predicted,abs_error",
        '"7"", É",2020-01-06,1.0,3.5,2.5',
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark, "test")
    second_dir = new_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert spark.conf.get("spark.checkpoint.dir", "shelfcast-") in first_dir


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
