"""End-to-end tests for pipeline outputs, reruns, restarts and the CLI."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.models.forecaster import Forecaster
from shelfcast.options import RunOptions
from shelfcast.plans.catalog import QUERIES
from shelfcast.sources.tables import read_table, table_path
from tests.building import HEADER, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def exports(awkward_dir) -> str:
    return table_path(awkward_dir, "invoice_files")


@pytest.fixture(scope="module")
def n_skus(awkward_dir) -> int:
    """Return the number of SKUs in the exports that are eligible for forecasting."""
    lines = run_sql("ingest_csv_files", awkward_dir).to_pandas()
    return int((lines.invoice_ts.dt.date.groupby(lines.sku).nunique() >= 30).sum())


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "monthly_bias", awkward_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "monthly_bias"))
    assert_same_rows(output_df, run_sql("monthly_bias", awkward_dir))


def test_cli_tomorrow_forecasts_eligible_skus(
    spark, exports, n_skus, trained, tmp_path
):
    main(["tomorrow", exports, str(tmp_path), "--bundle", trained.bundle])
    assert spark.read.parquet(str(tmp_path / "daily_forecasts")).count() == n_skus


def test_cli_tomorrow_defaults_to_bundle_options(spark, trained, tmp_path):
    forecaster = Forecaster.load(spark, trained.bundle)
    bundle_path = str(tmp_path / "bundle")
    month_first_options = RunOptions(day_first=False, min_sale_days=2)
    replace(forecaster, params=month_first_options.as_params()).save(spark, bundle_path)
    export_path = tmp_path / "export.csv"
    export_path.write_text(f"{HEADER}\n1,A,,1,1/1/2020,1,,\n2,A,,1,3/4/2020,1,,\n")

    for flags in ([], ["--day-first"]):
        main(
            [
                "tomorrow",
                str(export_path),
                str(tmp_path),
                "--bundle",
                bundle_path,
                *flags,
            ]
        )
    forecasts = spark.read.parquet(str(tmp_path / "daily_forecasts"))
    assert collect_sorted_tuples(forecasts, "sale_date") == [
        (date(2020, 3, 5),),
        (date(2020, 4, 4),),
    ]
