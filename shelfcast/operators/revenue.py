"""Revenue impact of forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import RATIO_EPSILON, bin_index_left_closed, settled
from shelfcast.scaling.quantiles import aggregate_with_median
from shelfcast.scaling.ranking import top_n_per_group

MIN_REVENUE = 50

_HISTOGRAM_BINS = 20
_BINS_PER_UNIT = 10


def compute_revenue_at_risk(
    totals: DataFrame, min_revenue: float = MIN_REVENUE
) -> DataFrame:
    """Return revenue and its error for SKUs in ``aggregate_sku_totals`` above ``min_revenue``."""
    revenue = F.col("revenue")
    rev_wape = F.col("rev_error") / (revenue + RATIO_EPSILON)
    return totals.filter(settled(revenue) > min_revenue).select(
        "run_id", "sku", "revenue", "rev_error", rev_wape.alias("rev_wape")
    )


def top_revenue_errors(risk: DataFrame, limit: int = 20) -> DataFrame:
    """Return each run's SKUs with the largest revenue errors, breaking ties by SKU."""
    sort_order = [settled(F.col("rev_error")).desc(), F.col("sku")]
    return top_n_per_group(risk, ["run_id"], sort_order, limit, "error_rank").select(
        "run_id", "error_rank", "sku", "revenue", "rev_error", "rev_wape"
    )


def revenue_wape_histogram(risk: DataFrame) -> DataFrame:
    """Count SKUs by ``rev_wape`` in 20 bins of 0.1, empty ones included; the last is open-ended."""
    inner_edges = [i / _BINS_PER_UNIT for i in range(1, _HISTOGRAM_BINS)]
    wape_bin = bin_index_left_closed(F.col("rev_wape"), inner_edges) + 1
    counts = (
        risk.groupBy("run_id", wape_bin.alias("bin_no"))
        .count()
        .groupBy("run_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "by_bin"
            )
        )
    )
    bin_no = F.col("bin_no")
    all_bins = F.explode(F.sequence(F.lit(1), F.lit(_HISTOGRAM_BINS)))
    return counts.withColumn("bin_no", all_bins).select(
        "run_id",
        "bin_no",
        ((bin_no - 1) / _BINS_PER_UNIT).alias("bin_low"),
        (bin_no / _BINS_PER_UNIT).alias("bin_high"),
        F.coalesce(F.try_element_at("by_bin", bin_no), F.lit(0)).alias("n_skus"),
    )


def revenue_totals(risk: DataFrame) -> DataFrame:
    """Aggregate revenue and revenue error per run from ``compute_revenue_at_risk`` output."""
    aggs = [
        F.count("*").alias("n_skus"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("rev_error").alias("total_error"),
        F.try_divide(100 * F.sum("rev_error"), F.sum("revenue")).alias("rev_wape_pct"),
    ]
    return aggregate_with_median(
        risk, ["run_id"], aggs, F.col("rev_wape"), "median_rev_wape"
    )
