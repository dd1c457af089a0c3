"""Baseline forecasts that require no model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import yardsticks
from shelfcast.operators.features import build_series_features
from shelfcast.operators.splits import Holdout
from shelfcast.plans.inputs import read_history


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of a constant forecast: the mean of nonzero training sales."""
    return yardsticks.score_baseline(read_history(spark, data_dir))


def moving_average_worst_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by 7-day moving average forecast error over the last 30 days, worst first."""
    return yardsticks.moving_average_worst_skus(read_history(spark, data_dir))


def simple_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each history feature as a one-day-ahead forecast, in 30-day folds."""
    history = read_history(spark, data_dir)
    return yardsticks.backtest_simple_forecasts(
        build_series_features(history), history.last_day
    )


def best_method_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each SKU's best baseline method on the validation split and report its test error."""
    history = read_history(spark, data_dir)
    features = Holdout().with_split(build_series_features(history), history.last_day)
    return yardsticks.best_method_per_sku(features)


def croston_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 30 days for every eligible SKU using Croston's method."""
    return yardsticks.croston_forecast(read_history(spark, data_dir))
