"""Predict with a trained forecaster, and save or load it as a model bundle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import join_path, is_write_committed
from shelfcast.functions.blend import blended_demand, apply_sale_threshold
from shelfcast.models.boosting import (
    VECTOR_COLUMN,
    BoostedModel,
    feature_vector,
    with_score,
)
from shelfcast.models.stages import MODEL_ROLES
from shelfcast.options import RunOptions
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import require_columns, create_small_dataframe

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "model_ids map<string, string>, threshold double, features array<string>, "
    "params map<string, string>, metrics map<string, double>"
)


def with_scores(
    df: DataFrame, models: Mapping[str, BoostedModel], features: Sequence[str]
) -> DataFrame:
    """Add each model's score column to a batch or streaming DataFrame, without a shuffle."""
    require_columns(df, features, "the rows to forecast")
    scored_df = df.withColumn(VECTOR_COLUMN, feature_vector(features))
    for name, model in models.items():
        scored_df = with_score(scored_df, model, MODEL_ROLES[name].score)
    return scored_df.drop(VECTOR_COLUMN)


@dataclass(frozen=True)
class Forecaster:
    """Five models with their sale threshold, feature order, training parameters and metrics."""

    models: Mapping[str, BoostedModel]
    threshold: float
    features: Sequence[str]
    params: Mapping[str, str]
    metrics: Mapping[str, float | None]

    @property
    def options(self) -> RunOptions:
        """The options used for training. Inference data must be prepared with the same options."""
        return RunOptions.from_params(self.params)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the five scores, blended ``demand``, ``threshold`` and thresholded ``predicted``."""
        blended_df = with_scores(df, self.models, self.features).withColumns(
            {
                "demand": blended_demand(self.options.low_threshold),
                "threshold": F.lit(self.threshold),
            }
        )
        return blended_df.withColumn(
            "predicted", apply_sale_threshold(F.col("demand"), self.threshold)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle to ``folder``, overwriting any existing one. Writes the manifest last."""
        save_tasks = {
            name: partial(model.write().overwrite().save, join_path(folder, name))
            for name, model in self.models.items()
        }
        run_concurrently(spark, save_tasks)
        manifest = {
            "model_ids": {name: model.uid for name, model in self.models.items()},
            "threshold": self.threshold,
            "features": list(self.features),
            "params": dict(self.params),
            "metrics": dict(self.metrics),
        }
        writer = create_small_dataframe(spark, [manifest], _MANIFEST_SCHEMA).write
        writer.mode("overwrite").json(join_path(folder, _MANIFEST))

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a bundle with a committed manifest."""
        return is_write_committed(spark, join_path(folder, _MANIFEST))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        """Load a bundle. Raises ``ValueError`` if it mixes models from different saves."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"{folder} holds no complete forecaster bundle")
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .json(join_path(folder, _MANIFEST))
            .first()
        )

        def load_model(name: str) -> BoostedModel:
            is_classifier = MODEL_ROLES[name].stage.is_classifier
            model_cls = GBTClassificationModel if is_classifier else GBTRegressionModel
            model = model_cls.load(join_path(folder, name))
            if model.uid != manifest.model_ids[name]:
                raise ValueError(
                    f"{folder} was only partly replaced: {name} is of another save"
                )
            return model

        models = run_concurrently(
            spark, {name: partial(load_model, name) for name in MODEL_ROLES}
        )
        return cls(
            models,
            manifest.threshold,
            manifest.features,
            manifest.params,
            manifest.metrics,
        )
