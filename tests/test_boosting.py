"""Tests that early stopping retains the correct trees and reports the correct validation losses."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.models import boosting
from shelfcast.models.boosting import (
    best_round,
    feature_vector,
    fit_boosted,
    stopping_round,
    with_score,
)
from shelfcast.models.settings import TreeSettings
from shelfcast.options import RunOptions

OVERFIT_SETTINGS = TreeSettings(
    500, learning_rate=0.9, max_depth=4, min_leaf_rows=1, patience=2
)


def make_noisy_training_data(spark, seed: int, is_classifier: bool):
    df = spark.range(300, numPartitions=1).withColumns(
        {"x": F.rand(seed), "y": F.rand(seed + 9)}
    )
    target = F.col("x") + F.randn(seed + 99) / 3
    label = (target > 0.5).cast("double") if is_classifier else target
    return df.select(
        feature_vector(["x", "y"]), label.alias("label"), F.lit(1.0).alias("weight")
    )


@pytest.mark.parametrize(
    ("losses", "stop", "best"),
    [
        ([3, 2, 1], None, 3),
        ([1, 1, 1, 0], 3, 1),
        ([3, 4, 2, 5], None, 3),
        ([3, 4, 2, 5, 2, 0], 5, 3),
    ],
)
def test_patience_counts_from_first_minimum_loss(losses, stop, best):
    assert stopping_round(losses, patience=2) == stop
    assert best_round(losses[:stop]) == best


@pytest.mark.parametrize("is_classifier", [True, False])
def test_early_stopping_truncates_model_to_best_round(spark, tmp_path, is_classifier):
    train_df, val_df = (
        make_noisy_training_data(spark, seed, is_classifier) for seed in (1, 2)
    )
    fit = fit_boosted(train_df, val_df, OVERFIT_SETTINGS, is_classifier)
    assert len(fit.val_losses) == fit.kept_round + OVERFIT_SETTINGS.patience
    assert fit.model.getNumTrees == fit.kept_round

    fit.model.save(str(tmp_path / "model"))
    scored_df = with_score(
        val_df, type(fit.model).load(str(tmp_path / "model")), "score"
    )
    abs_error = F.abs(F.col("label") - F.col("score"))
    loss = scored_df.agg(
        F.avg(-F.log(1 - abs_error) if is_classifier else abs_error)
    ).first()[0]
    assert loss == pytest.approx(min(fit.val_losses))


def test_large_max_rounds_runs_one_trial_fit_and_matches_single_fit_losses(
    spark, monkeypatch
):
    round_budgets = []
    original_estimator = boosting._estimator

    def spy_estimator(settings, budget, is_classifier):
        round_budgets.append(budget)
        return original_estimator(settings, budget, is_classifier)

    monkeypatch.setattr(boosting, "_estimator", spy_estimator)
    train_df = make_noisy_training_data(spark, 1, is_classifier=True)
    tree_settings = TreeSettings(8, learning_rate=0.05, max_depth=2, patience=1)
    fit_with_trial = fit_boosted(train_df, train_df, tree_settings, is_classifier=True)
    single_fit = fit_boosted(
        train_df, train_df, replace(tree_settings, patience=50), is_classifier=True
    )
    assert round_budgets == [2, 8, 8]
    assert len(fit_with_trial.val_losses) == 8
    assert fit_with_trial.val_losses == pytest.approx(single_fit.val_losses)


def test_early_stopping_triggers_with_default_settings(spark):
    assert all(
        settings.max_rounds > settings.patience == 50
        for settings in RunOptions().settings.values()
    )
    settings = RunOptions().settings["stage3b"]
    train_df, val_df = (
        make_noisy_training_data(spark, seed, is_classifier=False) for seed in (1, 2)
    )
    fit = fit_boosted(train_df, val_df, settings, is_classifier=False)
    assert len(fit.val_losses) == fit.kept_round + 50 < settings.max_rounds
