"""Tests for forecaster predictions, bundle persistence and test set leakage."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.jobs.features import write_split_features
from shelfcast.jobs.tracking import RunLog
from shelfcast.jobs.training import train_and_save
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.stages import EmptyStageError
from shelfcast.models.training import train_forecaster
from shelfcast.operators.splits import TEST, VAL, only
from shelfcast.plans.inputs import read_history
from tests.building import TINY_RUN_OPTIONS, day
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def features(spark, awkward_dir, folder):
    return write_split_features(read_history(spark, awkward_dir), str(folder))


@pytest.fixture(scope="module")
def forecaster(features, folder) -> Forecaster:
    return train_and_save(features, str(folder), TINY_RUN_OPTIONS)


def test_gate_threshold_matches_brute_force_search(features, forecaster):
    val_pdf = forecaster.predict(only(features, VAL)).toPandas()
    high_demand = np.maximum(np.exp((val_pdf.hi_a + val_pdf.hi_b) / 2) - 1, 0)
    demand = val_pdf.prob_hi * high_demand + (1 - val_pdf.prob_hi) * np.clip(
        val_pdf.lo, 0, 5
    )
    mae_by_threshold = {
        step
        / 40: round(
            (val_pdf.sales - demand * (val_pdf.prob_nz >= step / 40)).abs().mean(), 9
        )
        for step in range(4, 32)
    }
    assert forecaster.threshold == min(mae_by_threshold, key=mae_by_threshold.get)
    assert forecaster.metrics["val_mae"] == pytest.approx(
        min(mae_by_threshold.values())
    )
    np.testing.assert_allclose(
        val_pdf.predicted, demand * (val_pdf.prob_nz >= forecaster.threshold)
    )


def test_loaded_bundle_matches_original_forecaster(spark, features, forecaster, folder):
    loaded = Forecaster.load(spark, str(folder / "bundle"))
    reordered_df = features.select(*reversed(features.columns))
    expected = forecaster.predict(features)
    assert_same_rows(loaded.predict(reordered_df).select(*expected.columns), expected)
    assert (loaded.params, loaded.metrics) == (forecaster.params, forecaster.metrics)


def test_training_logs_run_params(spark, forecaster, folder):
    (record,) = RunLog(spark, str(folder)).read().collect()
    params = dict(record.params)
    assert (params["train_rows"], params["val_rows"]) == (str(14 * 62), str(14 * 30))
    assert (params["stage3a_a_max_rounds"], params["stage3a_a_row_fraction"]) == (
        "2",
        "0.8",
    )
    assert float(params["zero_gate_threshold"]) == forecaster.threshold


def test_training_and_gate_tuning_ignore_test_split(features, forecaster):
    perturbed_sales = F.when(F.col("split") == TEST, 1000.0).otherwise(F.col("sales"))
    retrained = train_forecaster(
        features.withColumn("sales", perturbed_sales), TINY_RUN_OPTIONS
    )
    assert_same_rows(retrained.predict(features), forecaster.predict(features))


def test_predict_rejects_missing_feature_column(features, forecaster):
    with pytest.raises(ValueError, match="ema_7"):
        forecaster.predict(features.drop("ema_7"))


def test_load_rejects_missing_or_partially_overwritten_bundle(
    spark, forecaster, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, str(tmp_path))
    forecaster.save(spark, str(tmp_path))
    forecaster.models["stage2"].write().overwrite().save(str(tmp_path / "stage1"))
    with pytest.raises(ValueError, match="stage1 is of another save"):
        Forecaster.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("kept", "message"),
    [
        ("split != 'train'", "stage1 has no train rows"),
        ("split != 'val' OR sales = 0", "stage2 has no val rows"),
        ("sales <= 5", "stage3a has no train rows"),
        ("split != 'val' OR sales > 5", "stage3b has no val rows"),
    ],
)
def test_empty_stage_error_identifies_stage_and_split(features, kept, message):
    with pytest.raises(EmptyStageError, match=message):
        train_forecaster(features.filter(kept), TINY_RUN_OPTIONS)
