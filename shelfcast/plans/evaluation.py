"""Queries that evaluate, export and track logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.reports import write_evaluation
from shelfcast.jobs.tracking import RunLog, record_results
from shelfcast.operators import accuracy, runs
from shelfcast.plans.inputs import read_forecasts, materialize_forecasts
from shelfcast.scaling.scratch import new_scratch_dir
from shelfcast.sources.predictions import export_runs
from shelfcast.sources.tables import read_table


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's evaluation and return its model and baseline error metrics."""
    forecasts = materialize_forecasts(spark, data_dir)
    return write_evaluation(forecasts, new_scratch_dir(spark, "evaluation"))[
        "forecast_metrics"
    ]


def forecast_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's duplicate, invalid and missing rows, which its error metrics exclude."""
    return accuracy.audit_forecast_log(read_table(spark, data_dir, "forecast_log"))


def zero_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose predicted zero rate exceeds the actual rate by over 10 percentage points."""
    return accuracy.zero_rate_check(read_forecasts(spark, data_dir))


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics, bucketed by actual units sold."""
    return accuracy.bucket_metrics(read_forecasts(spark, data_dir))


def sku_wape_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's SKUs with at least 10 units sold by descending WAPE."""
    return accuracy.rank_sku_wape(
        accuracy.aggregate_sku_totals(read_forecasts(spark, data_dir))
    )


def sku_wape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's median and mean SKU WAPE, and count the SKUs with WAPE above 100%."""
    return accuracy.summarize_sku_wape(
        accuracy.aggregate_sku_totals(read_forecasts(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's p50, p90 and p99 absolute error in a single pass."""
    return accuracy.estimate_error_quantiles(read_forecasts(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest run with the previous run for each SKU."""
    tracked_runs = read_table(spark, data_dir, "tracked_runs")
    return runs.compare_latest_runs(read_forecasts(spark, data_dir), tracked_runs)


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's forecasts to CSV for planners and return the rows read back."""
    return export_runs(
        read_forecasts(spark, data_dir), new_scratch_dir(spark, "export")
    )


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's results into a copy of ``tracked_runs`` and return all its metrics."""
    run_log = RunLog(spark, new_scratch_dir(spark, "tracking"))
    run_log.start_from(read_table(spark, data_dir, "tracked_runs"))
    record_results(materialize_forecasts(spark, data_dir), run_log)
    return runs.explode_run_metrics(run_log.read())
