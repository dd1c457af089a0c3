"""SKU identity features: volume, variability, intermittency and volume tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import RATIO_EPSILON, bin_index_right_closed, settled
from shelfcast.operators.panel import build_demand_panel
from shelfcast.operators.sales import SalesHistory
from shelfcast.scaling.quantiles import with_quantiles

IDENTITY_COLUMNS = (
    "sku_avg_volume",
    "sku_median_vol",
    "sku_std_vol",
    "sku_cv",
    "sku_zero_propensity",
    "sku_vol_tier",
)

# Quantiles of average volume that separate low-, medium- and high-volume SKUs.
_TIER_EDGES = {"_low_edge": 0.33, "_high_edge": 0.67}

_SHORTEST_MONTH_DAYS = 28


def _volume_aggs(condition: Column) -> list[Column]:
    """Build volume aggregates over days matching ``condition`` (at most one value per SKU-day)."""
    sales = F.when(condition, F.col("sales"))
    stddev = F.when(F.count(sales) == 1, 0.0).otherwise(F.stddev_samp(sales))
    return [
        F.count(sales).alias("sale_days"),
        F.avg(sales).alias("sku_avg_volume"),
        F.median(sales).alias("sku_median_vol"),
        stddev.alias("sku_std_vol"),
        (stddev / (F.avg(sales) + RATIO_EPSILON)).alias("sku_cv"),
    ]


def with_volume_tier(sku_stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``sku_vol_tier`` from the quantiles of ``sku_avg_volume`` within each ``keys`` group."""
    volume = F.col("sku_avg_volume")
    tier = bin_index_right_closed(
        settled(volume), [settled(F.col(edge)) for edge in _TIER_EDGES]
    )
    with_edges = with_quantiles(sku_stats, keys, volume, _TIER_EDGES)
    return with_edges.withColumn("sku_vol_tier", tier.cast("double")).drop(*_TIER_EDGES)


def _compute_sku_stats(history: SalesHistory, cutoff: Column | None) -> DataFrame:
    within_cutoff = F.lit(True) if cutoff is None else F.col("sale_date") <= cutoff
    # A median needs every value, so partial aggregation would just shuffle a buffer per SKU and task.
    sku_stats = (
        history.daily.repartition("sku")
        .groupBy("sku")
        .agg(F.count("*").alias("active_days"), *_volume_aggs(within_cutoff))
        .filter(F.col("active_days") >= history.min_sale_days)
        .withColumn(
            "sku_zero_propensity", 1 - F.col("active_days") / history.total_days
        )
    )
    return with_volume_tier(sku_stats)


def compute_sku_identity(
    history: SalesHistory, cutoff: Column | None = None
) -> DataFrame:
    """Compute identity features for each eligible SKU from its days with sales.

    With a ``cutoff`` date, volumes and tiers use only the days up to it, and SKUs first sold
    later are excluded. Zero propensity always covers the full history.
    """
    sku_stats = _compute_sku_stats(history, cutoff).filter(F.col("sale_days") > 0)
    return sku_stats.select("sku", *IDENTITY_COLUMNS)


def audit_identity_leakage(history: SalesHistory, cutoff: Column) -> DataFrame:
    """Compare each SKU's full-history identity features with those as of ``cutoff``."""

    def alias_features(suffix: str) -> list[Column]:
        return [
            F.col("sku_avg_volume").alias(f"avg_{suffix}"),
            F.col("sku_cv").alias(f"cv_{suffix}"),
            F.col("sku_vol_tier").cast("int").alias(f"tier_{suffix}"),
        ]

    full_stats = _compute_sku_stats(history, None).select(
        "sku", *alias_features("full")
    )
    return full_stats.join(
        _compute_sku_stats(history, cutoff).hint("merge"), "sku"
    ).select(
        "sku",
        F.col("sale_days").alias("days_before"),
        (F.col("active_days") - F.col("sale_days")).alias("days_after"),
        "avg_full",
        "cv_full",
        "tier_full",
        *alias_features("cutoff"),
        (~F.col("tier_full").eqNullSafe(F.col("sku_vol_tier"))).alias("tier_changed"),
    )


def compute_rolling_identity(history: SalesHistory, window_days: int = 90) -> DataFrame:
    """Compute rolling features per eligible SKU at month ends with ``window_days`` of history."""
    day, as_of = F.col("sale_date"), F.col("as_of")
    month_offsets = range(window_days // _SHORTEST_MONTH_DAYS + 1)
    month_ends = F.array(
        *[F.last_day(F.add_months(day, offset)) for offset in month_offsets]
    )
    first_as_of = F.date_add(history.first_day, window_days - 1)

    # Always keep month-end rows so that windows with no sales still produce an output row.
    window_stats = (
        build_demand_panel(history)
        .filter((F.col("sales") > 0) | (day == F.last_day(day)))
        .withColumn("as_of", F.explode(month_ends))
        .filter(as_of.between(first_as_of, history.last_day))
        .filter(F.datediff(as_of, day) < window_days)
        .groupBy("sku", "as_of")
        .agg(*_volume_aggs(F.col("sales") > 0))
    )
    return with_volume_tier(window_stats, ["as_of"]).select(
        "sku",
        "as_of",
        "sale_days",
        (1 - F.col("sale_days") / window_days).alias("sku_zero_propensity"),
        "sku_avg_volume",
        "sku_median_vol",
        "sku_cv",
        "sku_vol_tier",
    )
