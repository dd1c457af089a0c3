"""Tests for the demand panel and feature engineering."""

from __future__ import annotations

import random
import re
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.signals import momentum
from shelfcast.jobs.features import SPLIT_FEATURES_TABLE, write_split_features
from shelfcast.operators import features
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.identity import compute_sku_identity
from shelfcast.operators.panel import build_demand_panel
from shelfcast.operators.sales import (
    SalesHistory,
    OutlierDateWarning,
    compute_daily_sales,
)
from shelfcast.operators.stockouts import find_stockout_episodes, flag_stockouts
from tests.building import (
    LINE_SCHEMA,
    day,
    make_df,
    make_sales_history,
    make_invoice_line,
    get_physical_plan,
    recorded_plans,
    collect_sku_series,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows

SALES_HISTORY_FEATURES = [
    *features.FEATURES[: features.FEATURES.index("potential_oos")],
    "same_dow_mean",
]


def make_intermittent_sales(
    n_days: int, seed: int, chance_of_sale: float = 0.4
) -> list[float]:
    rng = random.Random(seed)
    random_sales = [
        rng.uniform(1, 90) * (rng.random() < chance_of_sale) for _ in range(n_days - 2)
    ]
    return [3.0, *random_sales, 4.0]


def test_panel_spans_global_date_range_and_fills_missing_prices(spark):
    sales = {"A": [0, 3, 0, 4, 0], "rare": [1], "late": [0, 0, 0, 0, 1]}
    prices = {"A": [0, 2, 0, 5, 0], "rare": [1], "late": [1] * 5}
    panel = build_demand_panel(
        make_sales_history(spark, sales, prices, min_sale_days=2)
    )
    assert collect_sorted_tuples(panel) == [
        ("A", day(0), 0, 2),
        ("A", day(1), 3, 2),
        ("A", day(2), 0, 2),
        ("A", day(3), 4, 5),
        ("A", day(4), 0, 5),
    ]


def test_history_features_match_expected_values(spark):
    history = make_sales_history(
        spark, {"A": [0, 0, 3, 0, 0, 0, 8, 2, 0, 0], "B": [1] * 10}
    )
    features_df = features.with_ema(build_demand_panel(history)).withColumns(
        features.rolling_means([3]) | features.zero_streaks()
    )
    assert collect_sku_series(features_df, "A", "zero_streak") == [
        0,
        1,
        2,
        0,
        1,
        2,
        3,
        0,
        0,
        1,
    ]
    assert collect_sku_series(features_df, "A", "rolling_mean_3") == pytest.approx(
        [None, 0, 0, 1, 1, 1, 0, 8 / 3, 10 / 3, 10 / 3]
    )
    assert collect_sku_series(features_df, "A", "ema_7")[:5] == pytest.approx(
        [None, 0, 0, 48 / 37, 144 / 175]
    )


@pytest.mark.parametrize("span", [2, 7, 400])
def test_ema_matches_pandas_on_long_series(spark, span):
    sales = make_intermittent_sales(9000, seed=span)
    features_df = features.with_ema(
        build_demand_panel(make_sales_history(spark, {"A": sales})), span
    )
    expected = pd.Series(sales).ewm(span=span).mean().tolist()[:-1]
    first, *rest = collect_sku_series(features_df, "A", f"ema_{span}")
    assert first is None
    assert rest == pytest.approx(expected, rel=1e-11)


def test_history_features_do_not_leak_current_or_future_sales(spark):
    def build_features_through_day_50(sales: list[float]):
        features_df = features.build_features(make_sales_history(spark, {"A": sales}))
        return features_df.filter(F.col("sale_date") <= day(50)).select(
            "sale_date", *SALES_HISTORY_FEATURES
        )

    sales = make_intermittent_sales(70, seed=1)
    assert_same_rows(
        build_features_through_day_50(sales),
        build_features_through_day_50(sales[:50] + [999.0] * 20),
    )


def test_warm_up_period_produces_no_feature_rows(spark):
    assert (
        features.build_features(make_sales_history(spark, {"A": [1] * 28})).count() == 0
    )
    assert (
        features.build_features(make_sales_history(spark, {"A": [1] * 29})).count() == 1
    )


def test_dense_panel_is_not_shuffled(spark):
    plan = get_physical_plan(
        features.build_series_features(make_sales_history(spark, {"A": [1] * 40}))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_dense_panel_is_sorted_once(spark):
    plan = get_physical_plan(
        features.build_features(make_sales_history(spark, {"A": [1] * 40}))
    )
    assert plan[: plan.index("Generate")].count("Sort [") == 1


@pytest.mark.parametrize(
    ("since", "through"), [(None, None), (day(-9), day(1010)), (day(50), day(120))]
)
def test_series_features_match_window_reference_without_sliding_frames(
    spark, since, through
):
    sales = {
        "busy": make_intermittent_sales(1000, seed=3, chance_of_sale=0.9),
        "slow": make_intermittent_sales(1000, seed=4, chance_of_sale=0.02),
        "retired": make_intermittent_sales(40, seed=5),
        "new": [0] * 960 + make_intermittent_sales(40, seed=6),
        "rare": [1, 0, 1],
    }
    prices = dict.fromkeys(sales, [1.1 + offset // 9 % 4 for offset in range(1000)])
    history = SalesHistory.from_daily(
        make_sales_history(spark, sales, prices).daily, 3, since, through
    )
    feature_groups = [features.lags, features.rolling_means, features.zero_streaks]
    feature_groups += [features.price_features, features.calendar_features]
    window_features = features.with_ema(
        build_demand_panel(history), alongside=feature_groups
    )

    actual = features.build_series_features(history)
    assert set(re.findall(r"RowFrame, (.*?),", get_physical_plan(actual))) == {
        "unboundedpreceding$()"
    }
    expected = window_features.filter(features.is_after_warm_up(history))
    assert sorted(actual.columns) == sorted([*expected.columns, "recent_momentum"])
    actual = actual.select(*expected.columns, "recent_momentum")
    assert_same_rows(actual, expected.withColumn("recent_momentum", momentum()))


def test_sku_median_skips_partial_aggregation_before_shuffle(spark):
    history = make_sales_history(spark, {"A": [1, 0, 9, 2], "B": [4, 6]})
    with recorded_plans() as plans:
        identity = compute_sku_identity(history)
    assert plans[0].count("Exchange") == 1
    assert "Aggregate" not in plans[0].partition("Exchange")[2]
    assert collect_sorted_tuples(
        identity, "sku", "sku_avg_volume", "sku_median_vol"
    ) == [("A", 4, 2), ("B", 5, 5)]


def test_outlier_date_warns_with_date_range_and_is_retained(spark):
    lines = make_df(
        spark,
        [make_invoice_line(), make_invoice_line(invoice_date="1/1/99")],
        LINE_SCHEMA,
    )
    with pytest.warns(OutlierDateWarning, match="from 2020-01-06 to 2099-01-01"):
        history = SalesHistory.from_lines(clean_lines(lines))
    assert collect_sorted_tuples(history.daily, "sale_date") == [
        (day(0),),
        (date(2099, 1, 1),),
    ]


def test_daily_sales_scans_input_once_and_checkpoints_only_aggregates(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = [make_invoice_line(unit_price=1.0)] * 99 + [
        make_invoice_line(quantity=101.0)
    ]
    raw_df = make_df(spark, lines, LINE_SCHEMA).coalesce(1)
    with recorded_plans() as plans:
        daily_sales = compute_daily_sales(
            clean_lines(raw_df.mapInArrow(count_rows, LINE_SCHEMA))
        )
    assert collect_sorted_tuples(daily_sales) == [
        ("A", day(0), pytest.approx(101), 1.01, 100)
    ]
    assert rows_read.value == 100
    assert "HashAggregate" in plans[0].splitlines()[2]


def test_tied_volumes_share_lowest_tier(spark):
    identity = compute_sku_identity(
        make_sales_history(spark, {"A": [0.1, 0.2], "B": [0.15], "C": [0, 0, 0, 0.15]})
    )
    actual = collect_sorted_tuples(identity, "sku_vol_tier", "sku_zero_propensity")
    assert actual == [(0, 0.5), (0, 0.75), (0, 0.75)]


def test_each_split_partition_is_independently_readable(spark, tmp_path):
    write_split_features(make_sales_history(spark, {"A": [1] * 100}), str(tmp_path))
    offsets_by_split = {
        "train": range(28, 40),
        "val": range(40, 70),
        "test": range(70, 100),
    }
    for split, offsets in offsets_by_split.items():
        split_df = spark.read.parquet(
            str(tmp_path / SPLIT_FEATURES_TABLE / f"split={split}")
        )
        assert collect_sorted_tuples(split_df, "sale_date") == [
            (day(offset),) for offset in offsets
        ]


def test_flags_stockouts_only_for_short_gaps_with_steady_demand_and_stable_price(spark):
    sales_with_gap = [10] * 30 + [0] * 7 + [10]
    sales = {"steady": sales_with_gap, "repriced": sales_with_gap, "half": [10, 0] * 19}
    prices = {"steady": [2] * 38, "repriced": [2] * 29 + [9] * 9, "half": [2] * 38}
    history = make_sales_history(spark, sales, prices)
    flags = flag_stockouts(history).checkpoint()

    assert (
        collect_sku_series(flags, "steady", "potential_oos")
        == [0] * 31 + [1] * 5 + [0] * 2
    )
    assert (
        collect_sku_series(flags, "repriced", "potential_oos")
        == [0] * 35 + [1] + [0] * 2
    )
    assert collect_sku_series(flags, "half", "potential_oos") == [0] * 38
    assert collect_sorted_tuples(
        find_stockout_episodes(history), "sku", "start_date", "n_days", "next_sale_date"
    ) == [
        ("repriced", day(35), 1, day(37)),
        ("steady", day(31), 5, day(37)),
    ]
