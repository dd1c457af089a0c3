"""Blend stage scores, and tune and evaluate the probability gate for zero forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.blend import (
    LOW_VOLUME_UNITS,
    SCORE_COLUMNS,
    blended_demand,
    apply_sale_threshold,
    high_volume_units,
    low_volume_units,
)
from shelfcast.functions.branching import all_of
from shelfcast.functions.numeric import (
    TOTAL_EPSILON,
    bin_index_left_closed,
    is_finite,
    settled,
    fraction_where,
)
from shelfcast.operators.splits import TEST, VAL, only
from shelfcast.scaling.joins import join_lookup

# Candidate gate thresholds: 0.100, 0.125, ..., 0.775.
THRESHOLDS = tuple(i / 40 for i in range(4, 32))
DEFAULT_THRESHOLD = 0.5

_CALIBRATION_EDGES = tuple(i / 10 for i in range(1, 10))


def clean_scores(scores: DataFrame) -> DataFrame:
    """Keep rows where all five scores are finite and drop exact duplicates."""
    return scores.filter(
        all_of(is_finite(F.col(name)) for name in SCORE_COLUMNS)
    ).distinct()


def filter_validation_scores(scores: DataFrame) -> DataFrame:
    """Return the validation rows whose actual sales are known."""
    return only(scores, VAL).filter(is_finite(F.col("sales")))


def with_demand(scores: DataFrame) -> DataFrame:
    """Add the two estimates in units, ``hi`` and ``lo_clipped``, and their blend ``demand``."""
    return scores.withColumns(
        {
            "hi": high_volume_units(),
            "lo_clipped": low_volume_units(),
            "demand": blended_demand(),
        }
    )


def _aggregate_by_threshold_bucket(
    scores: DataFrame, keys: Sequence[str], low_threshold: float
) -> DataFrame:
    """Pre-aggregate by threshold bucket, since each candidate gates a bucket's rows identically."""
    sales = F.col("sales")
    is_high = sales > low_threshold
    is_low = (sales > 0) & (sales <= low_threshold)
    bucket = bin_index_left_closed(F.col("prob_nz"), THRESHOLDS).alias("reached")
    return scores.groupBy(*keys, bucket).agg(
        F.count("*").alias("days"),
        F.count_if(sales > 0).alias("sale_days"),
        F.count_if(sales == 0).alias("zero_days"),
        F.count_if(is_high).alias("high_days"),
        F.count_if(is_low).alias("low_days"),
        F.sum(sales).alias("units"),
        F.sum(F.abs(sales - blended_demand(low_threshold))).alias("error_if_open"),
        F.sum(F.abs(sales)).alias("error_if_shut"),
        F.sum(F.when(is_high, F.abs(sales - high_volume_units()))).alias("high_error"),
        F.sum(F.when(is_low, F.abs(sales - low_volume_units(low_threshold)))).alias(
            "low_error"
        ),
    )


def _evaluate_thresholds(
    scores: DataFrame, keys: Sequence[str], low_threshold: float = LOW_VOLUME_UNITS
) -> DataFrame:
    predicts_sale = F.col("step") < F.col("reached")
    n_days = F.sum("days")
    total_error = F.sum(
        F.when(predicts_sale, F.col("error_if_open")).otherwise(F.col("error_if_shut"))
    )
    n_correct = F.when(predicts_sale, F.col("sale_days")).otherwise(
        F.col("days") - F.col("sale_days")
    )
    return (
        _aggregate_by_threshold_bucket(scores, keys, low_threshold)
        .select("*", F.posexplode(F.lit(list(THRESHOLDS))).alias("step", "threshold"))
        .groupBy(*keys, "step", "threshold")
        .agg(
            n_days.alias("n_rows"),
            (total_error / n_days).alias("mae"),
            (total_error / (F.sum("units") + TOTAL_EPSILON)).alias("wape"),
            (F.sum(F.when(predicts_sale, 0).otherwise(F.col("days"))) / n_days).alias(
                "pred_zero_rate"
            ),
            (F.sum("zero_days") / n_days).alias("actual_zero_rate"),
            (F.sum(n_correct) / n_days).alias("gate_accuracy"),
            F.try_divide(F.sum("high_error"), F.sum("high_days")).alias("high_mae"),
            F.try_divide(F.sum("low_error"), F.sum("low_days")).alias("low_mae"),
        )
    )


def _threshold_sort_order() -> list[Column]:
    return [settled(F.col("mae")), F.col("step")]


def _select_stage_metrics(
    threshold_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return threshold_metrics.select(
        *keys,
        "n_rows",
        "threshold",
        F.col("mae").alias("val_mae"),
        F.col("wape").alias("val_wape"),
        F.col("gate_accuracy").alias("s1_val_accuracy"),
        F.col("high_mae").alias("s3a_val_mae"),
        F.col("low_mae").alias("s3b_val_mae"),
    )


def sweep_thresholds(val_scores: DataFrame) -> DataFrame:
    """Evaluate every candidate threshold on each run's validation scores in a single pass.

    ``is_best`` marks a run's lowest mean absolute error; the smallest threshold wins a tie.
    """
    rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(*_threshold_sort_order())
    )
    return _evaluate_thresholds(val_scores, ["run_id"]).withColumn("is_best", rank == 1)


def compute_stage_metrics(val_scores: DataFrame) -> DataFrame:
    """Return each run's best threshold with its overall and per-stage validation metrics."""
    return _select_stage_metrics(
        sweep_thresholds(val_scores).filter("is_best"), ["run_id"]
    )


def tune_gate(
    val_scores: DataFrame, low_threshold: float = LOW_VOLUME_UNITS
) -> DataFrame:
    """Tune the threshold for a single forecaster and return one ``compute_stage_metrics`` row."""
    threshold_metrics = _evaluate_thresholds(val_scores, [], low_threshold)
    return _select_stage_metrics(
        threshold_metrics.orderBy(*_threshold_sort_order()).limit(1), []
    )


def gate_scores(scores: DataFrame) -> DataFrame:
    """Forecast every row with the ``threshold`` tuned on its run's validation rows."""
    best_thresholds = compute_stage_metrics(filter_validation_scores(scores)).select(
        "run_id", "threshold"
    )
    return (
        join_lookup(scores, best_thresholds, ["run_id"])
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn(
            "predicted", apply_sale_threshold(blended_demand(), F.col("threshold"))
        )
    )


def gate_test_scores(scores: DataFrame) -> DataFrame:
    """Return the test rows of ``gate_scores``, with absolute errors where sales are known."""
    sales = F.col("sales")
    error = F.when(is_finite(sales), F.abs(sales - F.col("predicted")))
    return only(gate_scores(scores), TEST).withColumn("abs_error", error)


def calibration(val_scores: DataFrame) -> DataFrame:
    """Compare both classifiers' probabilities with observed event rates, in bins of width 0.1."""
    sales = F.col("sales")

    def build_prediction(
        stage: str, probability_col: str, sales_threshold: float
    ) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.col(probability_col).alias("probability"),
            (sales > sales_threshold).alias("occurred"),
        )

    any_sale = build_prediction("stage1", "prob_nz", 0)
    high_volume = build_prediction("stage2", "prob_hi", LOW_VOLUME_UNITS)
    predictions = F.when(sales > 0, F.array(any_sale, high_volume)).otherwise(
        F.array(any_sale)
    )
    bin_no = bin_index_left_closed(F.col("probability"), _CALIBRATION_EDGES) + 1
    return (
        val_scores.select("run_id", F.inline(predictions))
        .groupBy("run_id", "stage", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("probability").alias("mean_prob"),
            fraction_where(F.col("occurred")).alias("observed_rate"),
        )
    )
