"""Forecast accuracy by SKU segment. Each report takes the output of ``aggregate_sku_totals``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.branching import first_match, label_at
from shelfcast.functions.numeric import (
    RATIO_EPSILON,
    TOTAL_EPSILON,
    bin_index_right_closed,
    settled,
)
from shelfcast.scaling.quantiles import with_quantiles

MIN_AVG_SALES = 0.1

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_TIER_NAMES = ("Low", "Mid-Low", "Mid-High", "High")

# SKUs with all-zero forecasts have nearly identical WAPEs, so banding needs extra precision.
_BAND_DECIMALS = 12


def _quartile_number(value: Column, decimals: int = 9) -> Column:
    """Return the quartile, 1 to 4. Unlike ``ntile``, ties always fall in the same quartile."""
    edges = [settled(F.col(name), decimals) for name in _QUARTILES]
    return bin_index_right_closed(settled(value, decimals), edges) + 1


def accuracy_by_tier(totals: DataFrame) -> DataFrame:
    """Compute WAPE and share of units per SKU volume tier, using quartiles weighted by SKU-days."""
    volume, units = F.col("avg_sales"), F.col("units")
    tiers = (
        with_quantiles(totals, ["run_id"], volume, _QUARTILES, weight=F.col("n_rows"))
        .groupBy("run_id", _quartile_number(volume).alias("tier_no"))
        .agg(
            F.count("*").alias("n_skus"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_error").alias("error"),
            F.sum("total_sales").alias("units"),
        )
    )
    run_units = F.sum(units).over(Window.partitionBy("run_id"))
    return tiers.select(
        "run_id",
        "tier_no",
        label_at(F.col("tier_no") - 1, _TIER_NAMES).alias("tier"),
        "n_skus",
        "n_rows",
        (100 * F.col("error") / (units + TOTAL_EPSILON)).alias("wape_pct"),
        F.try_divide(100 * units, run_units).alias("units_pct"),
    )


def accuracy_bands(
    totals: DataFrame, min_avg_sales: float = MIN_AVG_SALES
) -> DataFrame:
    """Band the SKUs above ``min_avg_sales`` by WAPE quartile, from 1 (best) to 4 (worst)."""
    sku_wape = F.col("total_error") / (F.col("total_sales") + RATIO_EPSILON)
    active_skus = totals.filter(
        settled(F.col("avg_sales"), _BAND_DECIMALS) > min_avg_sales
    ).select(
        "run_id",
        "sku",
        "avg_sales",
        "zero_rate",
        "total_sales",
        "total_error",
        sku_wape.alias("wape"),
    )
    return (
        with_quantiles(active_skus, ["run_id"], F.col("wape"), _QUARTILES)
        .withColumn("band", _quartile_number(F.col("wape"), _BAND_DECIMALS))
        .drop(*_QUARTILES)
    )


def quadrants(totals: DataFrame, min_avg_sales: float = MIN_AVG_SALES) -> DataFrame:
    """Segment the SKUs above ``min_avg_sales`` at the median zero rate and median log volume."""
    volume = F.col("avg_sales")
    zero_rate = F.col("zero_rate")
    is_intermittent = settled(zero_rate) > settled(F.col("zero_divider"))
    is_high_volume = settled(volume) > settled(F.col("volume_divider"))
    segment = first_match(
        [
            (is_intermittent & is_high_volume, "spiky"),
            (is_intermittent, "slow mover"),
            (is_high_volume, "fast mover"),
        ],
        otherwise="staple",
    )
    return (
        totals.filter(settled(volume) > min_avg_sales)
        .select("run_id", "sku", "avg_sales", "zero_rate")
        .transform(with_quantiles, ["run_id"], zero_rate, {"zero_divider": 0.5})
        .transform(
            with_quantiles, ["run_id"], F.log(volume), {"median_log_volume": 0.5}
        )
        .withColumn("volume_divider", F.exp("median_log_volume"))
        .withColumn("segment", segment)
        .drop("median_log_volume")
    )
