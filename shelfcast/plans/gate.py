"""Queries that blend and gate the stored stage model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import gate, intervals
from shelfcast.plans.inputs import read_scores
from shelfcast.scaling.scratch import materialize


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.filter_validation_scores(read_scores(spark, data_dir))


def blend_stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each row's stage scores into expected demand, conditional on a sale."""
    return gate.with_demand(read_scores(spark, data_dir)).select(
        "run_id", "sku", "sale_date", "split", "hi", "lo_clipped", "demand"
    )


def tune_zero_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation error at all 28 thresholds and flag the best one."""
    return gate.sweep_thresholds(_read_validation_scores(spark, data_dir)).select(
        "run_id",
        "step",
        "threshold",
        "mae",
        "pred_zero_rate",
        "actual_zero_rate",
        "is_best",
    )


def gated_test_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final test forecasts, gated at its validation-tuned threshold."""
    return gate.gate_test_scores(read_scores(spark, data_dir)).select(
        "run_id", "sku", "sale_date", "threshold", "predicted", "abs_error"
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation metrics per stage, to identify the weakest stage."""
    return gate.compute_stage_metrics(_read_validation_scores(spark, data_dir))


def gate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers' predicted probabilities with the observed validation rates."""
    return gate.calibration(_read_validation_scores(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals from each run's validation errors; check test coverage."""
    return intervals.compute_forecast_intervals(
        materialize(read_scores(spark, data_dir))
    )
