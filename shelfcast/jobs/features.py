"""Jobs that build, write and profile the feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.numeric import settled
from shelfcast.jobs.tracking import format_metrics
from shelfcast.operators.features import build_features, feature_quality_aggs
from shelfcast.operators.identity import compute_sku_identity
from shelfcast.operators.sales import SalesHistory
from shelfcast.options import RunOptions
from shelfcast.scaling.scratch import materialize
from shelfcast.sources.tables import create_small_dataframe, write_table

log = logging.getLogger(__name__)

SPLIT_FEATURES_TABLE = "features_by_split"
FEATURE_PROFILE = "feature_profile"
SPLIT_PROFILES = "split_profiles"

_PROFILE_SCHEMA = (
    "n_rows bigint, n_skus bigint, zero_rate double, first_date date, last_date date, "
    "missing_cells bigint"
)


def write_features(history: SalesHistory, output_dir: str) -> DataFrame:
    """Write the ``features`` table and a ``feature_profile`` computed in the same pass."""
    observation = Observation()
    # Observations do not support distinct counts, but every SKU has one row on the last day.
    quality_aggs = feature_quality_aggs(
        n_skus=F.count_if(F.col("sale_date") == history.last_day)
    )
    features = write_table(
        build_features(history).observe(observation, *quality_aggs),
        output_dir,
        "features",
    )
    log.info("Built features: %s", format_metrics(observation.get))
    profile = create_small_dataframe(
        features.sparkSession, [observation.get], _PROFILE_SCHEMA
    )
    write_table(profile, output_dir, FEATURE_PROFILE)
    return features


def build_sales_history(lines: DataFrame, options: RunOptions) -> SalesHistory:
    """Cap and aggregate cleaned invoice lines according to the run options."""
    return SalesHistory.from_lines(lines, options.min_sale_days, options.cap_quantile)


def build_run_features(history: SalesHistory, options: RunOptions) -> DataFrame:
    """Build the feature table according to the run options."""
    cutoff = options.holdout.val_cutoff(history.last_day)
    identity = compute_sku_identity(
        history, cutoff if options.identity_from_training else None
    )
    return build_features(history, identity, options.stockout_rule)


def write_split_features(
    history: SalesHistory, output_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Write the features partitioned by ``split`` so each split can be read independently."""
    split_features = options.holdout.with_split(
        build_run_features(history, options), history.last_day
    )
    return write_table(split_features, output_dir, SPLIT_FEATURES_TABLE, ["split"])


def write_profiles(
    features: DataFrame, output_dir: str, options: RunOptions
) -> dict[str, DataFrame]:
    """Profile split features in one pass and write ``feature_profile`` and ``split_profiles``."""
    profiles = materialize(
        features.rollup("split").agg(
            *feature_quality_aggs(F.count_distinct("sku")),
            F.sum("sales").alias("total_sales"),
            F.count_if(F.col("potential_oos") == 1).alias("flagged_days"),
            F.count_if(settled(F.col("sales")) > options.low_threshold).alias(
                "high_rows"
            ),
            F.avg("sku_avg_volume").alias("mean_sku_volume"),
        )
    )
    tables = {
        FEATURE_PROFILE: profiles.filter("split IS NULL").drop("split"),
        SPLIT_PROFILES: profiles.filter("split IS NOT NULL"),
    }
    return {name: write_table(df, output_dir, name) for name, df in tables.items()}
