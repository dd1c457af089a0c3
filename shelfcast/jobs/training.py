"""Training jobs: fit on stored features, save the models and log their parameters and metrics."""

from __future__ import annotations

from ast import literal_eval
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.files import join_path
from shelfcast.jobs.tracking import (
    RunLog,
    RunUpdate,
    new_run_id,
    tolerating_tracking_failure,
)
from shelfcast.models.boosting import FitResult, best_round
from shelfcast.models.forecaster import Forecaster, with_scores
from shelfcast.models.insight import REPORTED_MODEL, feature_importance
from shelfcast.models.search import SearchSpace, search_settings
from shelfcast.models.stages import MODEL_ROLES, Stage
from shelfcast.models.training import (
    count_and_validate_levels,
    fit_models,
    train_forecaster,
    training_params,
    validation_losses,
)
from shelfcast.operators.features import FEATURES
from shelfcast.operators.splits import TEST, VAL, only
from shelfcast.operators.yardsticks import constant_baseline
from shelfcast.options import RunOptions
from shelfcast.sources.tables import create_small_dataframe, write_csv

BUNDLE_DIR = "bundle"


def train_and_save(
    features: DataFrame,
    output_dir: str,
    options: RunOptions = RunOptions(),
    run_id: str | None = None,
) -> Forecaster:
    """Train a forecaster, save it as ``bundle``, and record it under ``run_id`` or as a new run."""
    forecaster = train_forecaster(features, options)
    _save_and_record(
        features.sparkSession, forecaster, output_dir, run_id or new_run_id()
    )
    return forecaster


def forecast_test_days(features: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return one-step-ahead forecasts for the test split, with a constant ``baseline`` column."""
    baseline = F.lit(constant_baseline(features)).cast("double")
    return forecaster.predict(only(features, TEST)).withColumn("baseline", baseline)


def fit_and_record(
    features: DataFrame,
    output_dir: str,
    model_names: Sequence[str],
    options: RunOptions = RunOptions(),
) -> Mapping[str, FitResult]:
    """Fit a subset of the five models and record their settings as a run."""
    fit_options = replace(
        options, settings={name: options.settings[name] for name in model_names}
    )
    counts = count_and_validate_levels(features, fit_options)
    fits = fit_models(features, fit_options.settings, counts)
    with tolerating_tracking_failure():
        update = RunUpdate(
            "stage_fit",
            training_params(fits, counts, fit_options),
            validation_losses(fits),
        )
        RunLog(features.sparkSession, output_dir).note(update)
    return fits


def fit_and_score_stage(
    features: DataFrame,
    output_dir: str,
    stage: Stage,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Fit one stage, and return its validation and test rows with their ``label`` and scores."""
    model_names = [name for name, role in MODEL_ROLES.items() if role.stage == stage]
    fits = fit_and_record(features, output_dir, model_names, options)
    holdout = only(features, VAL, TEST).filter(stage.covers(options.low_threshold))
    scored = with_scores(
        holdout, {name: fit.model for name, fit in fits.items()}, FEATURES
    )
    return scored.withColumn("label", stage.label(options.low_threshold))


def explain_high_volume_model(
    features: DataFrame, output_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Fit and save the first high-volume model, and write its feature importances as CSV."""
    model = fit_and_record(features, output_dir, [REPORTED_MODEL], options)[
        REPORTED_MODEL
    ].model
    model.write().overwrite().save(join_path(output_dir, REPORTED_MODEL))
    importance = feature_importance(features.sparkSession, model, FEATURES)
    write_csv(importance, output_dir, "feature_importance")
    return importance


def tune_and_save(
    features: DataFrame,
    output_dir: str,
    options: RunOptions = RunOptions(),
    search_space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Tune hyperparameters, record each trial as a run, and save the best models as ``bundle``.

    Returns this search's trials, read back from the run log.
    """
    result = search_settings(features, options, search_space)
    search_id = new_run_id()
    updates = [
        RunUpdate(
            "trial",
            params={
                "search_id": search_id,
                "model": trial.model,
                **asdict(trial.settings),
                "kept_round": best_round(trial.val_losses),
                "is_best": trial in result.winners,
            },
            metrics={"val_loss": min(trial.val_losses)},
        )
        for trial in result.trials
    ]
    run_log = RunLog(features.sparkSession, output_dir)
    run_log.note(*updates)
    _save_and_record(features.sparkSession, result.forecaster, output_dir, search_id)
    return _select_trials(run_log.read(), search_id)


def describe_fits(features: DataFrame, output_dir: str, run_id: str) -> DataFrame:
    """Return each saved model's training summary from the run log, along with its test loss."""
    spark = features.sparkSession
    params, metrics = RunLog(spark, output_dir).params_and_metrics(run_id)
    forecaster = Forecaster.load(spark, join_path(output_dir, BUNDLE_DIR))
    low_threshold = forecaster.options.low_threshold
    loss_aggs = [
        role.mean_loss(low_threshold).alias(name) for name, role in MODEL_ROLES.items()
    ]
    test_losses = forecaster.predict(only(features, TEST)).agg(*loss_aggs).first()

    params_schema = (
        "max_rounds int, learning_rate double, train_rows bigint, val_rows bigint, "
    )
    params_schema += "kept_round int, last_round int"
    rows = [
        {
            "model": name,
            "val_loss": metrics[f"{name}_val_loss"],
            "test_loss": test_losses[name],
        }
        | {
            key: literal_eval(params[f"{name}_{key}"])
            for key in StructType.fromDDL(params_schema).names
        }
        for name in MODEL_ROLES
    ]
    return create_small_dataframe(
        spark, rows, f"model string, {params_schema}, val_loss double, test_loss double"
    )


def _select_trials(records: DataFrame, search_id: str) -> DataFrame:
    param_types = {
        "model": "string",
        "max_rounds": "int",
        "max_depth": "int",
        "learning_rate": "double",
        "kept_round": "int",
        "is_best": "boolean",
    }
    params = F.map_from_entries("params")
    return records.filter(F.array_contains("params.value", search_id)).select(
        "run_id",
        *[
            params[name].cast(data_type).alias(name)
            for name, data_type in param_types.items()
        ],
        F.map_from_entries("metrics")["val_loss"].alias("val_loss"),
    )


def _save_and_record(
    spark: SparkSession, forecaster: Forecaster, output_dir: str, run_id: str
) -> None:
    bundle_path = join_path(output_dir, BUNDLE_DIR)
    forecaster.save(spark, bundle_path)
    with tolerating_tracking_failure():
        update = RunUpdate(
            "training", forecaster.params, forecaster.metrics, [bundle_path], run_id
        )
        RunLog(spark, output_dir).note(update)
