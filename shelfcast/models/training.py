"""Train the stage models and tune the zero-gate threshold.

``features`` is a feature table with a ``split`` column. It is scanned many times, so pass a
materialized table. Test rows are never read, and no model is refitted on validation rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.models.block_boosting import can_saturate_cores
from shelfcast.models.boosting import FitResult, feature_array, fit_boosted
from shelfcast.models.forecaster import Forecaster, with_scores
from shelfcast.models.settings import Settings, TreeSettings
from shelfcast.models.stages import MODEL_ROLES, NO_SALES, LevelCounts, Stage
from shelfcast.operators.features import FEATURES
from shelfcast.operators.gate import tune_gate
from shelfcast.operators.splits import TRAIN, VAL, only
from shelfcast.options import RunOptions
from shelfcast.session import run_concurrently

# Each task sends its histograms at every tree level; it takes about this many rows to amortize that.
_MIN_ROWS_PER_TASK = 100_000


def build_stage_examples(
    features: DataFrame, stage: Stage, split: str, counts: LevelCounts
) -> DataFrame:
    """Return the feature array, label and weight for a stage's rows in one split."""
    n_partitions = math.ceil(counts.rows(split, stage.levels) / _MIN_ROWS_PER_TASK)
    label = stage.label(counts.low_threshold)
    weight = stage.weight(counts)
    stage_df = only(features, split).filter(stage.covers(counts.low_threshold))
    examples = stage_df.select(
        feature_array(FEATURES), label.alias("label"), weight.alias("weight")
    )
    return examples.coalesce(n_partitions)


def count_and_validate_levels(features: DataFrame, options: RunOptions) -> LevelCounts:
    """Count rows per split and level, failing fast if a configured model has an empty split."""
    counts = LevelCounts.of(features, options.low_threshold)
    stages = [MODEL_ROLES[name].stage for name in options.settings]
    for stage in stages:
        stage.require_rows(counts)
    return replace(
        counts, fitted_rows=sum(counts.rows(TRAIN, stage.levels) for stage in stages)
    )


def fit_model(
    features: DataFrame, name: str, trees: TreeSettings, counts: LevelCounts
) -> FitResult:
    """Fit one model on its stage's training rows, with early stopping on its validation rows."""
    stage = MODEL_ROLES[name].stage
    train, val = (
        build_stage_examples(features, stage, split, counts) for split in (TRAIN, VAL)
    )
    n_rows = counts.rows(TRAIN, stage.levels)
    core_share = n_rows / max(counts.fitted_rows, n_rows)
    return fit_boosted(train, val, trees, stage.is_classifier, n_rows, core_share)


def fit_models(
    features: DataFrame, settings: Settings, counts: LevelCounts
) -> dict[str, FitResult]:
    """Fit the models configured in ``settings`` concurrently."""
    fit_fns = {
        name: partial(fit_model, features, name, settings[name], counts)
        for name in settings
    }
    return run_concurrently(features.sparkSession, fit_fns)


def fit_param_grid(
    features: DataFrame,
    name: str,
    param_grid: Sequence[TreeSettings],
    counts: LevelCounts,
) -> list[FitResult]:
    """Fit one model with each set of hyperparameters in ``param_grid``.

    Small fits run concurrently. Large fits run sequentially, since each caches all of its rows.
    """
    spark = features.sparkSession
    fit_fns = [
        partial(fit_model, features, name, settings, counts) for settings in param_grid
    ]
    if can_saturate_cores(spark, counts.rows(TRAIN, MODEL_ROLES[name].stage.levels)):
        return [fit_fn() for fit_fn in fit_fns]
    return list(run_concurrently(spark, dict(enumerate(fit_fns))).values())


def training_params(
    fits: Mapping[str, FitResult], counts: LevelCounts, options: RunOptions
) -> dict[str, str]:
    """Return the run record's parameters: options, boosting rounds, row counts and zero rates."""
    params: dict[str, object] = {"n_features": len(FEATURES), **options.as_params()}
    for split in (TRAIN, VAL):
        params[f"{split}_rows"] = counts.rows(split)
        params[f"{split}_zero_rate"] = round(
            counts.rows(split, [NO_SALES]) / counts.rows(split), 4
        )
    for name, fit in fits.items():
        params |= fit.settings.as_params(name)
        params |= {
            f"{name}_kept_round": fit.kept_round,
            f"{name}_last_round": len(fit.val_losses),
        }
        for split in (TRAIN, VAL):
            params[f"{name}_{split}_rows"] = counts.rows(
                split, MODEL_ROLES[name].stage.levels
            )
    return {name: str(value) for name, value in params.items()}


def validation_losses(fits: Mapping[str, FitResult]) -> dict[str, float]:
    """Return each model's best validation loss, keyed by its metric name in the run record."""
    return {f"{name}_val_loss": min(fit.val_losses) for name, fit in fits.items()}


def assemble_forecaster(
    features: DataFrame,
    fits: Mapping[str, FitResult],
    counts: LevelCounts,
    options: RunOptions,
) -> Forecaster:
    """Tune the gate on the five models' blended validation forecast and build a ``Forecaster``."""
    models = {name: fit.model for name, fit in fits.items()}
    val_scores = with_scores(only(features, VAL), models, FEATURES)
    metrics = (
        tune_gate(val_scores, options.low_threshold).drop("n_rows").first().asDict()
    )
    threshold = metrics.pop("threshold")
    params = training_params(fits, counts, options) | {
        "zero_gate_threshold": str(threshold)
    }
    return Forecaster(
        models, threshold, FEATURES, params, metrics | validation_losses(fits)
    )


def train_forecaster(
    features: DataFrame, options: RunOptions = RunOptions()
) -> Forecaster:
    """Fit all five models and tune the gate. ``features`` must be built with the same options."""
    counts = count_and_validate_levels(features, options)
    fits = fit_models(features, options.settings, counts)
    return assemble_forecaster(features, fits, counts, options)
