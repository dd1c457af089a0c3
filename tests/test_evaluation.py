"""Tests for the zero gate, error metrics and evaluation reports."""

from __future__ import annotations

import math
from datetime import date

import pytest

from shelfcast.jobs.reports import write_evaluation, write_reports
from shelfcast.operators import accuracy, gate, revenue
from shelfcast.operators.runs import compare_latest_runs
from shelfcast.plans.inputs import read_forecasts
from tests.building import FORECAST_SCHEMA, day, make_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def forecasts(spark):
    dates = [
        date(2011, 11, 29),
        date(2011, 11, 30),
        date(2011, 12, 1),
        date(2011, 12, 2),
    ]
    skus = {
        "A": (2.0, [(0.0, 0.0), (4.0, 5.0), (10.0, 7.0), (20.0, 20.0)]),
        "B": (10.0, [(0.0, 2.0), (5.0, 0.0), (0.0, 0.0), (0.0, 0.0)]),
    }
    rows = [
        ("run", sku, sale_date, sales, predicted, 0.0, price)
        for sku, (price, pairs) in skus.items()
        for sale_date, (sales, predicted) in zip(dates, pairs)
    ]
    return make_df(spark, rows, FORECAST_SCHEMA)


def test_blends_scores_and_selects_lowest_optimal_threshold(spark):
    scores = make_df(
        spark,
        [
            (0.31, 0.5, math.log(4), math.log(16), 7.0, 0.0),
            (0.61, 0.25, math.log(9), math.log(9), 2.0, 4.0),
            (0.90, 1.0, -1.0, -1.0, 3.0, 1.0),
        ],
        "prob_nz double, prob_hi double, hi_a double, hi_b double, lo double, sales double",
    )
    demands = [
        demand
        for _, demand in collect_sorted_tuples(
            gate.with_demand(scores), "prob_nz", "demand"
        )
    ]
    assert demands == pytest.approx([6, 3.5, 0])
    assert collect_sorted_tuples(gate.tune_gate(scores), "threshold", "val_mae") == [
        pytest.approx((0.325, 0.5))
    ]


def test_error_metrics(forecasts):
    model_metrics = accuracy.forecast_metrics(forecasts).filter("label = 'model'")
    assert collect_sorted_tuples(
        model_metrics, "mae", "rmse", "med_ae", "wape", "mape", "mae_improvement_pct"
    ) == [
        pytest.approx((11 / 8, math.sqrt(39 / 8), 0.5, 11 / 39, 0.3875, 100 * 28 / 39))
    ]


def test_bucket_upper_bounds_are_inclusive(forecasts):
    buckets = accuracy.bucket_metrics(forecasts).drop("run_id")
    assert collect_sorted_tuples(buckets) == [
        (0, "0 (zero)", 4, 0, 0.5, 5000, 50),
        (1, "1–5", 2, 4.5, 3, 66.7, 25),
        (2, "6–15", 1, 10, 3, 30, 12.5),
        (3, "16–30", 1, 20, 0, 0, 12.5),
    ]


def test_bias_excludes_zero_sales_days_and_exact_match_is_not_overforecast(forecasts):
    assert collect_sorted_tuples(accuracy.monthly_bias(forecasts).drop("run_id")) == [
        (11, "Nov", 2, -2, 50),
        (12, "Dec", 2, -1.5, 0),
    ]


def test_min_revenue_filter_applies_to_skus_but_not_headline_figures(forecasts):
    revenue_at_risk = revenue.compute_revenue_at_risk(
        accuracy.aggregate_sku_totals(forecasts)
    )
    assert collect_sorted_tuples(revenue_at_risk, "sku", "revenue", "rev_error") == [
        ("A", 68, 8)
    ]
    assert accuracy.headline_figures(forecasts).first().revenue_error == 78
    assert (
        accuracy.headline_figures(forecasts.drop("unit_price")).first().revenue_error
        == 0
    )


def test_warns_only_when_zero_forecast_rate_exceeds_margin(spark, tmp_path, caplog):
    rows = [
        (
            run_id,
            "A",
            day(offset),
            float(offset >= 7),
            float(offset >= n_zeros),
            1.0,
            1.0,
        )
        for run_id, n_zeros in {
            "too few": 2,
            "at the margin": 8,
            "over the margin": 9,
        }.items()
        for offset in range(10)
    ]
    write_evaluation(make_df(spark, rows, FORECAST_SCHEMA), str(tmp_path))
    assert caplog.messages == [
        "Run over the margin forecasts zero on 90.0% of SKU-days, but only 70.0% had no sales"
    ]


def test_run_comparison_is_empty_when_only_one_run_has_forecasts(spark, forecasts):
    run_records = make_df(
        spark, [("run", 1), ("without forecasts", 2)], "run_id string, started_at int"
    )
    assert compare_latest_runs(forecasts, run_records).count() == 0


def test_reports_match_reference_sql_and_overwrite_previous_output(
    spark, forecasts, awkward_dir, tmp_path
):
    write_reports(forecasts, str(tmp_path))
    write_reports(read_forecasts(spark, awkward_dir), str(tmp_path))

    report_dirs = list((tmp_path / "reports").iterdir())
    assert len(report_dirs) == 9
    for report_dir in report_dirs:
        query_name = (
            "build_reports"
            if report_dir.name == "headline_figures"
            else report_dir.name
        )
        assert_same_rows(
            spark.read.parquet(str(report_dir)), run_sql(query_name, awkward_dir)
        )
