"""Test reports against small, hand-computed cases that cover boundary conditions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.signals import calendar_fields, momentum
from shelfcast.models.stages import build_stage_training_sets
from shelfcast.operators import (
    accuracy,
    features,
    gate,
    identity,
    portfolio,
    revenue,
    stockouts,
)
from shelfcast.operators.cleaning import with_rejection_reason, profile_load
from shelfcast.operators.intervals import compute_forecast_intervals
from shelfcast.operators.loads import find_duplicate_files
from shelfcast.operators.panel import build_demand_panel
from shelfcast.operators.replenishment import compute_reorder_levels
from shelfcast.operators.runs import compare_runs
from shelfcast.operators.splits import Holdout, profile_splits
from tests.building import (
    FORECAST_SCHEMA,
    LINE_SCHEMA,
    day,
    make_df,
    make_sales_history,
    make_invoice_line,
    collect_sorted_tuples,
)

SCORE_SCHEMA = (
    "run_id string, sku string, sale_date date, split string, sales double, prob_nz double, "
    "prob_hi double, hi_a double, hi_b double, lo double"
)


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap numeric values in ``pytest.approx`` to allow for the epsilon in ratio denominators."""

    def approx_if_numeric(value):
        return (
            pytest.approx(value, rel=1e-5, abs=1e-9)
            if type(value) in (int, float)
            else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def make_forecasts(
    spark, series_by_sku: dict[str, list[tuple]], price: float = 1.0, run: str = "r"
):
    """Build daily forecasts from per-SKU ``(sales, predicted)`` pairs, from day 0 with baseline 2."""
    rows = [
        (run, sku, day(offset), float(sales), float(predicted), 2.0, price)
        for sku, series in series_by_sku.items()
        for offset, (sales, predicted) in enumerate(series)
    ]
    return make_df(spark, rows, FORECAST_SCHEMA)


def make_sku_totals(spark, series_by_sku: dict[str, list[tuple]], price: float = 1.0):
    return accuracy.aggregate_sku_totals(make_forecasts(spark, series_by_sku, price))


def make_scores(spark, *rows: tuple):
    """Build scores from ``(run, split, sales, prob_nz, prob_hi)``, estimating 10 units high, 2 low."""
    log_high_estimate = math.log(11)
    score_rows = [
        (run, "A", day(n), *rest, log_high_estimate, log_high_estimate, 2.0)
        for n, (run, *rest) in enumerate(rows)
    ]
    return make_df(spark, score_rows, SCORE_SCHEMA)


def test_load_profile_counts_rows_rejected_for_any_reason(spark):
    later_line = make_invoice_line(
        sku=" A ", country="Borland", invoice_date="9/1/2020"
    )
    raw_df = make_df(
        spark,
        [
            make_invoice_line(),
            later_line,
            make_invoice_line(sku="B", country="C", unit_price=0.0),
        ],
        LINE_SCHEMA,
    )
    assert collect_sorted_tuples(profile_load(with_rejection_reason(raw_df))) == [
        (3, 2, 1, 0.3333, day(0), day(3), 1, 2)
    ]


def test_duplicate_file_is_matched_to_earliest_copy(spark):
    payloads = {
        "late": b"h\n1",
        "first": b"h\n1",
        "other": b"h\n2",
        "bare": b"h\n",
        "too": b"h\n",
    }
    rows = [
        (name, datetime(2020, 1, 1 + (name == "late")), data)
        for name, data in payloads.items()
    ]
    files_df = make_df(
        spark, rows, "file_name string, arrived_at timestamp_ntz, payload binary"
    )
    duplicates = collect_sorted_tuples(
        find_duplicate_files(files_df), "file_name", "first_file_name", "times_sent"
    )
    assert duplicates == [("late", "first", 2)]


def test_sku_identity_with_and_without_cutoff(spark):
    history = make_sales_history(spark, {"A": [1, 0, 3, 8], "new": [0, 0, 0, 5]})
    cutoff = F.lit(day(2))
    assert collect_sorted_tuples(identity.compute_sku_identity(history)) == approx_rows(
        ("A", 4, 3, 13**0.5, 13**0.5 / 4, 0.25, 0), ("new", 5, 5, 0, 0, 0.75, 2)
    )
    assert collect_sorted_tuples(
        identity.compute_sku_identity(history, cutoff)
    ) == approx_rows(("A", 2, 2, 2**0.5, 2**0.5 / 2, 0.25, 0))
    assert collect_sorted_tuples(
        identity.audit_identity_leakage(history, cutoff)
    ) == approx_rows(
        ("A", 2, 1, 4, 13**0.5 / 4, 0, 2, 2**0.5 / 2, 0, False),
        ("new", 0, 1, 5, 0, 2, None, None, None, True),
    )


def test_identity_features_are_zero_for_sku_first_sold_after_cutoff(spark):
    history = make_sales_history(spark, {"A": [1] * 29, "new": [0] * 28 + [5]})
    features_df = features.build_features(
        history, identity.compute_sku_identity(history, F.lit(day(27)))
    )
    identity_cols = [name for name in features.FEATURES if name.startswith("sku_")]
    assert collect_sorted_tuples(features_df.filter("sku = 'new'"), *identity_cols) == [
        (0, 0, 0, 0, 0)
    ]


def test_rolling_identity_uses_trailing_window_at_month_end(spark):
    # Day 25 is 31 January and day 54 is 29 February.
    history = make_sales_history(
        spark, {"A": [9] * 16 + [2] + [0] * 8 + [4] + [0] * 29 + [1]}
    )
    identity_df = identity.compute_rolling_identity(history, window_days=10)
    assert collect_sorted_tuples(
        identity_df, "as_of", "sale_days", "sku_zero_propensity", "sku_avg_volume"
    ) == [
        (day(25), 2, 0.8, 3),
        (day(54), 0, 1, None),
    ]


def test_feature_and_split_profiles(spark):
    history = make_sales_history(
        spark, {"A": [1] * 28 + [0, 0, 1, 0, 1], "B": [1] * 33}
    )
    features_df = features.build_features(history).checkpoint()
    null_lag_df = features_df.withColumn("lag_1", F.when(F.col("sales") > 0, 1.0))
    assert collect_sorted_tuples(features.profile_features(null_lag_df)) == [
        (10, 2, 0.3, day(28), day(32), 3)
    ]
    assert collect_sorted_tuples(
        profile_splits(Holdout(1, 2).with_split(features_df, history.last_day))
    ) == [
        ("test", 2, 0, day(32), day(32)),
        ("train", 4, 0.5, day(28), day(29)),
        ("val", 4, 0.25, day(30), day(31)),
    ]


def test_price_features_and_momentum(spark):
    panel_df = build_demand_panel(
        make_sales_history(spark, {"A": [8, 0, 2, 4, 1]}, {"A": [1, 0, 4, 2, 2]})
    )
    features_df = panel_df.withColumns(
        features.price_features() | features.rolling_means()
    )
    actual = collect_sorted_tuples(
        features_df.withColumn("m", momentum()),
        "sale_date",
        "log_price",
        "price_vs_avg",
        "m",
    )
    assert [row[1:] for row in actual[1:]] == approx_rows(
        (math.log(2), 0.5, 1),
        (math.log(5), 2, 1),
        (math.log(3), 1, 1),
        (math.log(3), 1, 2 / 3.5),
    )


def test_calendar_fields_around_iso_week_53_and_leap_day(spark):
    expected = [
        (date(2020, 2, 28), 4, 2, 0, 0, 9),
        (date(2020, 2, 29), 5, 2, 1, 1, 9),
        (date(2020, 12, 31), 3, 12, 0, 1, 53),
        (date(2021, 1, 3), 6, 1, 1, 0, 53),
        (date(2021, 1, 4), 0, 1, 0, 0, 1),
    ]
    dates_df = make_df(spark, [row[:1] for row in expected], "sale_date date")
    assert collect_sorted_tuples(dates_df.withColumns(calendar_fields())) == expected


def test_minority_class_is_upweighted_in_training_only(spark):
    sales = [
        ("train", 0.0),
        ("train", 2.0),
        ("train", 5.0),
        ("train", 9.0),
        ("val", 9.0),
    ]
    rows = [("A", day(offset), *values, 3.0) for offset, values in enumerate(sales)]
    schema = (
        "sku string, sale_date date, split string, sales double, sku_avg_volume double"
    )
    examples_df = build_stage_training_sets(make_df(spark, rows, schema))
    assert collect_sorted_tuples(
        examples_df.filter("split = 'train'"), "stage", "label", "weight"
    ) == approx_rows(
        ("stage1", 0, 3),
        *[("stage1", 1, 1)] * 3,
        *[("stage2", 0, 1)] * 2,
        ("stage2", 1, 2),
        ("stage3a", math.log(10), math.log(4)),
        ("stage3b", 2, 1),
        ("stage3b", 5, 1),
    )
    assert (
        collect_sorted_tuples(examples_df.filter("split = 'val'"), "weight")
        == [(1,)] * 3
    )


def test_error_metrics_on_nonzero_sales_days(spark):
    metrics_df = accuracy.forecast_metrics(
        make_forecasts(spark, {"A": [(0, 9), (2, 1), (8, 1)]})
    )
    nonzero_df = metrics_df.filter("label = 'model_nonzero'").drop("run_id", "label")
    assert collect_sorted_tuples(nonzero_df) == approx_rows(
        (2, 4, 5, 4, 0.8, (1 / 2 + 7 / 8) / 2, None)
    )


def test_sku_wape_requires_ten_units_and_breaks_ties_by_sku(spark):
    totals_df = make_sku_totals(
        spark, {"b": [(10, 0)], "a": [(20, 40)], "c": [(10, 35)], "few": [(9.5, 99)]}
    )
    ranked = collect_sorted_tuples(
        accuracy.rank_sku_wape(totals_df), "wape_rank", "sku", "wape"
    )
    assert ranked == [(1, "c", 2.5), (2, "a", 1), (3, "b", 1)]
    assert collect_sorted_tuples(accuracy.summarize_sku_wape(totals_df)) == [
        ("r", 3, 1, 1.5, 1)
    ]


def test_tiers_use_row_weighted_quartiles_and_keep_ties_together(spark):
    # The row-level volumes are 1, 1, 1, 1, 1, 3, 3, 10, so the quartiles are 1, 1 and 3.
    series_by_sku = {
        "a": [(1, 0)] * 3,
        "b": [(1, 1)] * 2,
        "c": [(2, 3), (4, 2)],
        "d": [(10, 11)],
    }
    assert collect_sorted_tuples(
        portfolio.accuracy_by_tier(make_sku_totals(spark, series_by_sku)).drop("run_id")
    ) == approx_rows(
        (1, "Low", 2, 5, 60, 500 / 21),
        (3, "Mid-High", 1, 2, 50, 600 / 21),
        (4, "High", 1, 1, 10, 1000 / 21),
    )


def test_accuracy_band_upper_bounds_are_inclusive(spark):
    series_by_sku = {f"s{error}": [(10, 10 + error)] for error in range(1, 6)} | {
        "idle": [(0.1, 5)]
    }
    bands = collect_sorted_tuples(
        portfolio.accuracy_bands(make_sku_totals(spark, series_by_sku)), "sku", "band"
    )
    assert bands == [("s1", 1), ("s2", 1), ("s3", 2), ("s4", 3), ("s5", 4)]


def test_quadrants_classify_boundary_values_as_low(spark):
    sales = {
        "fast": [8] * 4,
        "middle": [8, 8, 0, 0],
        "slow": [4, 0, 0, 0],
        "spiky": [36, 0, 0, 0],
    }
    series_by_sku = {
        sku: [(units, 0) for units in daily_sales]
        for sku, daily_sales in (sales | {"staple": [2] * 4}).items()
    }
    segments_df = portfolio.quadrants(make_sku_totals(spark, series_by_sku))
    expected_segments = ["fast mover", "staple", "slow mover", "spiky", "staple"]
    assert collect_sorted_tuples(
        segments_df, "sku", "segment", "zero_divider", "volume_divider"
    ) == approx_rows(
        *[
            (sku, segment, 0.5, 4)
            for sku, segment in zip(series_by_sku, expected_segments)
        ]
    )


def test_revenue_reports_and_histogram_boundary_and_overflow_bins(spark):
    series_by_sku = {
        "missed": [(30, 0)],
        "also": [(100, 130)],
        "wild": [(30, 150)],
        "small": [(25, 0)],
    }
    risk_df = revenue.compute_revenue_at_risk(
        make_sku_totals(spark, series_by_sku, price=2.0)
    ).checkpoint()
    top_errors = collect_sorted_tuples(
        revenue.top_revenue_errors(risk_df, limit=2), "error_rank", "sku", "rev_error"
    )
    assert top_errors == [(1, "wild", 240), (2, "also", 60)]
    bins = dict(
        collect_sorted_tuples(
            revenue.revenue_wape_histogram(risk_df), "bin_no", "n_skus"
        )
    )
    assert bins == dict.fromkeys(range(1, 21), 0) | {3: 1, 10: 1, 20: 1}
    assert collect_sorted_tuples(revenue.revenue_totals(risk_df)) == approx_rows(
        ("r", 3, 320, 360, 112.5, 1)
    )


def test_stockout_reports(spark):
    series = {
        "A": [(4, 0), (0, 1), (6, 1), (0, 0)],
        "B": [(1, 0), (1, 1), (1, 1), (1, 0)],
    }
    rows = [
        (sku, day(n), *values) for sku in series for n, values in enumerate(series[sku])
    ]
    daily_df = make_df(
        spark, rows, "sku string, sale_date date, sales double, potential_oos int"
    )
    assert collect_sorted_tuples(stockouts.stockout_recovery(daily_df)) == [
        (0, 1, 2, None),
        (1, 1, 3, 3),
    ]
    assert collect_sorted_tuples(stockouts.stockout_rate_by_weekday(daily_df))[:2] == [
        (0, "Mon", 2, 0, 0, 4),
        (1, "Tue", 2, 2, 100, 4),
    ]
    assert collect_sorted_tuples(stockouts.top_stockout_skus(daily_df, limit=1)) == [
        (1, "A", 2, 50)
    ]


def test_gate_threshold_and_calibration_bin_lower_bound_are_inclusive(spark):
    scores_df = make_scores(
        spark,
        ("r", "val", 0.0, 0.29, 0.0),
        ("r", "val", 5.0, 0.3, 0.0),
        ("r", "val", 9.0, 0.9, 1.0),
    )
    assert collect_sorted_tuples(gate.compute_stage_metrics(scores_df)) == approx_rows(
        ("r", 3, 0.3, 4 / 3, 4 / 14, 1, 1, 3)
    )
    assert collect_sorted_tuples(
        gate.calibration(scores_df), "stage", "bin_no", "observed_rate"
    ) == [
        ("stage1", 3, 0),
        ("stage1", 4, 1),
        ("stage1", 10, 1),
        ("stage2", 1, 0),
        ("stage2", 10, 1),
    ]


def test_gate_threshold_defaults_to_half_without_validation_rows(spark):
    scores_df = make_scores(
        spark, ("r", "test", 1.0, 0.49, 0.5), ("r", "test", None, 0.5, 0.5)
    )
    gated = collect_sorted_tuples(
        gate.gate_test_scores(scores_df), "threshold", "predicted", "abs_error"
    )
    assert gated == approx_rows((0.5, 0, 1), (0.5, 6, None))


def test_intervals_use_only_validation_rows_with_similar_predictions(spark):
    val_rows = [("r", "val", sales, 0.9, 0.0) for sales in (1.0, 2.0, 11.0)]
    test_rows = [("r", "test", sales, 0.9, 0.0) for sales in (10.1, 1.0, math.nan)]
    intervals_df = compute_forecast_intervals(
        make_scores(spark, *val_rows, *test_rows, ("r", "test", 1.0, 0.9, 1.0))
    )
    assert [
        row[1:] for row in collect_sorted_tuples(intervals_df.drop("run_id", "sku"))
    ] == approx_rows(
        (2, 3, 1.1, 10.1, True),
        (2, 3, 1.1, 10.1, False),
        (2, 3, 1.1, 10.1, None),
        (10, 0, None, None, None),
    )


def test_reorder_levels_use_complete_windows_since_first_sale(spark):
    history = make_sales_history(
        spark, {"A": [0, 1, 0, 4, 9, 0, 3], "new": [0, 0, 0, 1], "old": [1]}
    )
    levels_df = compute_reorder_levels(
        history, lead_days=2, service_level=2 / 3, test_days=3
    )
    assert collect_sorted_tuples(levels_df) == approx_rows(
        ("A", 2, 2.5, 3, 1, 6), ("new", 0, *[None] * 4), ("old", 3, 1 / 3, 1 / 3, 0, 0)
    )


def test_run_comparison_uses_shared_days_and_audit_counts_log_issues(spark):
    old_df = make_forecasts(spark, {"A": [(5, 1), (5, 99)], "B": [(1, 2)]}, run="old")
    new_df = make_forecasts(
        spark, {"A": [(5, 0)], "B": [(1, 0), (1, math.nan)]}, run="new"
    )
    comparison_df = compare_runs(old_df.union(new_df), "old", "new")
    assert collect_sorted_tuples(
        comparison_df, "sku", "n_days", "old_mae", "new_mae", "winner"
    ) == [
        ("A", 1, 4, 5, "old"),
        ("B", 1, 1, 1, "tie"),
    ]
    audit_df = accuracy.audit_forecast_log(new_df.union(new_df.filter("sku = 'A'")))
    assert collect_sorted_tuples(audit_df) == [
        ("new", 2, day(0), day(1), 1, 2, 1, 1, 0.5)
    ]
