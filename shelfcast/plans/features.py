"""Queries for the full feature table and for individual feature groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.functions.signals import momentum
from shelfcast.jobs.features import write_features, write_split_features
from shelfcast.jobs.incremental import SalesStore
from shelfcast.operators import features
from shelfcast.operators.identity import compute_sku_identity
from shelfcast.operators.outlook import next_day_outlook, with_outlook_features
from shelfcast.operators.panel import build_demand_panel
from shelfcast.operators.splits import Holdout, profile_splits
from shelfcast.plans.inputs import read_history
from shelfcast.scaling.scratch import new_scratch_dir
from shelfcast.sources.tables import read_invoice_lines, read_table


def _build_panel_with_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column]
) -> DataFrame:
    return build_demand_panel(read_history(spark, data_dir)).withColumns(dict(columns))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged sales, rolling means and momentum for every panel row."""
    panel = _build_panel_with_columns(
        spark, data_dir, features.lags() | features.rolling_means()
    )
    return panel.withColumn("recent_momentum", momentum()).drop("sales", "unit_price")


def exponential_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average (span 7) of prior sales for every panel row."""
    panel = build_demand_panel(read_history(spark, data_dir))
    return features.with_ema(panel).drop("unit_price")


def zero_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive zero-sales days preceding every panel row."""
    return _build_panel_with_columns(spark, data_dir, features.zero_streaks()).drop(
        "unit_price"
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price, price relative to the SKU mean and rolling volatility per panel row."""
    return _build_panel_with_columns(spark, data_dir, features.price_features()).drop(
        "sales"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and same-weekday mean sales for every panel row."""
    return _build_panel_with_columns(
        spark, data_dir, features.calendar_features()
    ).drop("sales", "unit_price")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the table of all 26 model features from the raw invoice lines."""
    return write_features(
        read_history(spark, data_dir), new_scratch_dir(spark, "features")
    )


def build_features_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table using SKU volume statistics from the training period only."""
    history = read_history(spark, data_dir)
    identity = compute_sku_identity(history, Holdout().val_cutoff(history.last_day))
    return features.build_features(history, identity)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then refresh it after merging ``invoice_feed``."""
    store = SalesStore(spark, new_scratch_dir(spark, "sales"))
    store.start_from(read_invoice_lines(spark, data_dir))
    store.refresh_features()
    store.merge(read_table(spark, data_dir, "invoice_feed"))
    store.refresh_features()
    return store.features.read()


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next day's 26 model features for every eligible SKU."""
    outlook = next_day_outlook(read_history(spark, data_dir))
    return with_outlook_features(outlook).select("sku", "sale_date", *features.FEATURES)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature table's size, zero rate, date range and missing values in one row."""
    return features.profile_features(
        features.build_features(read_history(spark, data_dir))
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features as training, validation and test splits, and profile each."""
    history = read_history(spark, data_dir)
    return profile_splits(
        write_split_features(history, new_scratch_dir(spark, "features"))
    )
