"""Input loaders shared by the queries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import join_path
from shelfcast.jobs.features import write_split_features
from shelfcast.jobs.training import BUNDLE_DIR, train_and_save
from shelfcast.operators.accuracy import clean_forecasts
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.gate import clean_scores
from shelfcast.operators.sales import SalesHistory
from shelfcast.scaling.scratch import materialize_as_table, new_scratch_dir
from shelfcast.sources.tables import read_invoice_lines, read_table


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``invoice_lines``."""
    return clean_lines(read_invoice_lines(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> SalesHistory:
    """Build the daily sales history from ``invoice_lines``."""
    return SalesHistory.from_lines(read_sales(spark, data_dir))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated rows of ``forecast_log``."""
    return clean_forecasts(read_table(spark, data_dir, "forecast_log"))


def materialize_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the result of ``read_forecasts`` for jobs that read it several times."""
    return materialize_as_table(read_forecasts(spark, data_dir))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated rows of ``stage_scores``."""
    return clean_scores(read_table(spark, data_dir, "stage_scores"))


class TrainingArtifacts(NamedTuple):
    """A saved forecaster's bundle path, and the history and split features used to train it."""

    history: SalesHistory
    features: DataFrame
    bundle: str


def train_and_save_forecaster(spark: SparkSession, data_dir: str) -> TrainingArtifacts:
    """Train a forecaster on ``invoice_lines`` and save it to a scratch directory."""
    history = read_history(spark, data_dir)
    output_dir = new_scratch_dir(spark, "training")
    features = write_split_features(history, output_dir)
    train_and_save(features, output_dir)
    return TrainingArtifacts(history, features, join_path(output_dir, BUNDLE_DIR))
