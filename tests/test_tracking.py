"""Tests for merging results into run records."""

from __future__ import annotations

from shelfcast.jobs.tracking import RunLog, RunUpdate, record_results
from shelfcast.plans.inputs import read_forecasts
from shelfcast.sources.tables import read_table


def index_by_run_id(runs_df) -> dict:
    rows = runs_df.collect()
    assert len({row.run_id for row in rows}) == len(rows)
    return {row.run_id: row for row in rows}


def test_results_merge_into_run_records_idempotently(spark, awkward_dir, tmp_path):
    tracked_runs = read_table(spark, awkward_dir, "tracked_runs")
    run_log = RunLog(spark, str(tmp_path))

    def record_and_read_runs() -> dict:
        run_log.start_from(tracked_runs)
        record_results(read_forecasts(spark, awkward_dir), run_log)
        return index_by_run_id(run_log.read())

    before = index_by_run_id(tracked_runs)
    after = record_and_read_runs()

    assert after["unusable"] == before["unusable"]
    assert after["no sales"].started_at is not None
    for column in ("run_name", "started_at", "artifacts"):
        assert all(after[run_id][column] == before[run_id][column] for run_id in before)
    assert [tuple(entry) for entry in after["0123"].params] == [
        ("seed", None),
        ("n_skus", "15"),
        ("test_cutoff", "2020-01-05"),
        ("val_cutoff", "2019-12-06"),
    ]
    assert record_and_read_runs() == after


def test_updates_to_same_run_merge_into_one_record(spark, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    first_update = RunUpdate(
        "nightly", {"seed": 1, "depth": 5}, {"mae": 2.0}, ["bundle"]
    )
    run_log.note(first_update, RunUpdate("other"))
    run_log.note(
        RunUpdate(
            "renamed",
            {"seed": 2},
            {"mape": None},
            ["bundle", "reports"],
            first_update.run_id,
        )
    )

    runs_by_id = index_by_run_id(run_log.read())
    merged = runs_by_id[first_update.run_id]
    assert len(runs_by_id) == 2
    assert (merged.run_name, merged.artifacts) == ("nightly", ["bundle", "reports"])
    assert dict(merged.params) == {"depth": "5", "seed": "2"}
    assert dict(merged.metrics) == {"mae": 2.0, "mape": None}
