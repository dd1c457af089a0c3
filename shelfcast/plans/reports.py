"""Business reports on logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.reports import write_reports
from shelfcast.operators import accuracy, portfolio, revenue
from shelfcast.plans.inputs import read_forecasts, materialize_forecasts
from shelfcast.scaling.scratch import materialize, new_scratch_dir


def _load_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.aggregate_sku_totals(read_forecasts(spark, data_dir))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports for every run and return the headline figures."""
    forecasts = materialize_forecasts(spark, data_dir)
    return write_reports(forecasts, new_scratch_dir(spark, "reports"))[
        "headline_figures"
    ]


def accuracy_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's forecast accuracy and share of units by volume tier."""
    return portfolio.accuracy_by_tier(_load_sku_totals(spark, data_dir))


def monthly_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's forecast bias by calendar month."""
    return accuracy.monthly_bias(read_forecasts(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's revenue error for every SKU with revenue above 50."""
    return revenue.compute_revenue_at_risk(_load_sku_totals(spark, data_dir))


def top_revenue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 SKUs with the largest revenue error in each run."""
    return revenue.top_revenue_errors(revenue_at_risk(spark, data_dir))


def revenue_wape_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-SKU revenue WAPE for each run."""
    return revenue.revenue_wape_histogram(revenue_at_risk(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each run's revenue and revenue error over the SKUs with revenue above 50."""
    return revenue.revenue_totals(materialize(revenue_at_risk(spark, data_dir)))


def sku_accuracy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's SKUs with sales into four forecast accuracy bands."""
    return portfolio.accuracy_bands(_load_sku_totals(spark, data_dir))


def sku_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's SKUs with sales as fast movers, staples, spiky items or slow movers."""
    return portfolio.quadrants(_load_sku_totals(spark, data_dir))
