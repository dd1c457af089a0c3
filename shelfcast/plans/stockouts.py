"""Queries that detect potential stockouts and validate the flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stockouts
from shelfcast.plans.inputs import read_history


def _load_flagged_test_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return stockouts.flag_test_stockouts(read_history(spark, data_dir))


def stockout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag panel rows after a short zero-sales streak with healthy demand and a stable price."""
    return stockouts.flag_stockouts(read_history(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged zero-sales days and estimate their lost units and revenue."""
    return stockouts.find_stockout_episodes(read_history(spark, data_dir))


def stockout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test-period sales recovery after flagged and unflagged zero-sales days."""
    return stockouts.stockout_recovery(_load_flagged_test_days(spark, data_dir))


def stockout_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test period's stockout flags per weekday."""
    return stockouts.stockout_rate_by_weekday(_load_flagged_test_days(spark, data_dir))


def top_stockout_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 SKUs with the highest stockout flag rate in the test period."""
    return stockouts.top_stockout_skus(_load_flagged_test_days(spark, data_dir))
