"""Forecast error metrics.

Forecasts have the columns ``run_id``, ``sku``, ``sale_date``, ``sales``, ``predicted``,
``baseline`` and, optionally, ``unit_price``. All metrics are computed per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.branching import all_of, label_at
from shelfcast.functions.numeric import (
    TOTAL_EPSILON,
    bin_index_right_closed,
    is_finite,
    is_non_negative,
    settled,
    fraction_where,
)
from shelfcast.scaling.quantiles import aggregate_with_median
from shelfcast.scaling.ranking import with_rank
from shelfcast.scaling.scratch import materialize
from shelfcast.session import compute_task_count

MODEL = "model"
BASELINE = "baseline"
MODEL_NONZERO = "model_nonzero"
ZERO_RATE_MARGIN = 0.10
MIN_SKU_SALES = 10

# Inclusive upper bounds and display names of the units-sold buckets.
BUCKET_EDGES = (0, 5, 15, 30, 60)
_BUCKET_NAMES = ("0 (zero)", "1–5", "6–15", "16–30", "31–60", "60+")
_MIN_MEAN_SALES = 0.01


def is_valid_forecast() -> Column:
    """Return true where sales and both forecasts are finite and non-negative."""
    return all_of(
        is_non_negative(F.col(name)) for name in ("sales", "predicted", "baseline")
    )


def clean_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Drop invalid rows from a forecast log and deduplicate the rest.

    Deduplication runs after the shuffle to bound the number of rows each task holds in memory.
    """
    n_partitions = compute_task_count(forecast_log.sparkSession, forecast_log.count())
    valid_df = forecast_log.filter(is_valid_forecast())
    return valid_df.repartition(n_partitions, "run_id", "sku", "sale_date").distinct()


def audit_forecast_log(forecast_log: DataFrame) -> DataFrame:
    """Count duplicate, invalid and missing rows per run, since skipping hard days hides error.

    A run is expected to cover all its SKUs on every day in its date range. ``coverage`` is the
    fraction of these SKU-days that have a valid row.
    """
    sku_days = forecast_log.groupBy("run_id", "sku", "sale_date").agg(
        F.count("*").alias("times_logged"),
        F.bool_or(is_valid_forecast()).alias("is_usable"),
    )
    n_logged = F.count("*")
    n_valid = F.count_if("is_usable")
    n_skus = F.count_distinct("sku")
    n_expected = n_skus * (F.datediff(F.max("sale_date"), F.min("sale_date")) + 1)
    return sku_days.groupBy("run_id").agg(
        n_skus.alias("n_skus"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        (F.sum("times_logged") - n_logged).alias("copied_rows"),
        n_valid.alias("usable_rows"),
        (n_logged - n_valid).alias("unusable_rows"),
        (n_expected - n_logged).alias("missing_rows"),
        (n_valid / n_expected).alias("coverage"),
    )


def abs_error(forecast_col: str = "predicted") -> Column:
    """Return the absolute error of a forecast column against actual sales."""
    return F.abs(F.col("sales") - F.col(forecast_col))


def price_or_zero(forecasts: DataFrame) -> Column:
    """Return ``unit_price``, or 0 where it is missing or not finite."""
    if "unit_price" not in forecasts.columns:
        return F.lit(0.0)
    price = F.col("unit_price")
    return F.when(is_finite(price), price).otherwise(0.0)


def wape(error: Column) -> Column:
    """Return an aggregate for weighted absolute percentage error, as a fraction of units sold."""
    return F.sum(error) / (F.sum("sales") + TOTAL_EPSILON)


def mae_improvement_pct() -> Column:
    """Return an aggregate for the model's percentage reduction in MAE relative to the baseline."""
    baseline_mae = F.avg(abs_error("baseline"))
    return F.try_divide(100 * (baseline_mae - F.avg(abs_error())), baseline_mae)


def compute_error_metrics(
    df: DataFrame, keys: Sequence[str], forecast_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute row count, MAE, RMSE, WAPE, MAPE and exact median absolute error per group."""
    error = abs_error(forecast_col)
    sales = F.col("sales")
    aggs = [
        F.count("*").alias("n_rows"),
        F.avg(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        wape(error).alias("wape"),
        F.avg(F.when(sales > 0, error / sales)).alias("mape"),
    ]
    return aggregate_with_median(df, keys, [*aggs, *extra_aggs], error, "med_ae")


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Evaluate the model, the baseline, and the model on days with sales; one row per ``label``."""
    label = F.col("label")
    forecast = F.when(label == BASELINE, F.col("baseline")).otherwise(
        F.col("predicted")
    )
    labelled_df = (
        forecasts.withColumn(
            "label", F.explode(F.lit([MODEL, BASELINE, MODEL_NONZERO]))
        )
        .filter((label != MODEL_NONZERO) | (F.col("sales") > 0))
        .withColumn("forecast", forecast)
    )
    improvement = F.when(label == MODEL, mae_improvement_pct()).alias(
        "mae_improvement_pct"
    )
    return compute_error_metrics(
        labelled_df, ["run_id", "label"], "forecast", improvement
    ).select(
        "run_id",
        "label",
        "n_rows",
        "mae",
        "rmse",
        "med_ae",
        "wape",
        "mape",
        "mae_improvement_pct",
    )


def zero_rate_aggs(margin: float = ZERO_RATE_MARGIN) -> list[Column]:
    """Return aggregates for the predicted and actual zero rates, plus an alert flag.

    The alert is set when the predicted rate exceeds the actual rate by more than ``margin``.
    """
    predicted_zero = F.col("predicted") == 0
    actual_zero = F.col("sales") == 0
    # Divide integer counts once, so a gap equal to the margin is not rounded above it.
    excess = (F.count_if(predicted_zero) - F.count_if(actual_zero)) / F.count("*")
    return [
        fraction_where(predicted_zero).alias("pred_zero_rate"),
        fraction_where(actual_zero).alias("actual_zero_rate"),
        (excess > margin).alias("alert"),
    ]


def zero_rate_check(
    forecasts: DataFrame, margin: float = ZERO_RATE_MARGIN
) -> DataFrame:
    """Flag runs whose predicted zero rate exceeds the actual rate by more than ``margin``."""
    return forecasts.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), *zero_rate_aggs(margin)
    )


def bucket_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per bucket of actual units sold."""
    bucket_no = bin_index_right_closed(F.col("sales"), BUCKET_EDGES).alias("bucket_no")
    buckets = forecasts.groupBy("run_id", bucket_no).agg(
        F.count("*").alias("n_rows"),
        F.avg("sales").alias("mean_sales"),
        F.avg(abs_error()).alias("mae"),
    )
    scale = F.greatest("mean_sales", F.lit(_MIN_MEAN_SALES))
    run_row_count = F.sum("n_rows").over(Window.partitionBy("run_id"))
    return buckets.select(
        "run_id",
        "bucket_no",
        label_at(F.col("bucket_no"), _BUCKET_NAMES).alias("bucket"),
        "n_rows",
        "mean_sales",
        "mae",
        F.bround(100 * F.col("mae") / scale, 1).alias("rel_mae_pct"),
        F.bround(100 * F.col("n_rows") / run_row_count, 1).alias("rows_pct"),
    )


def monthly_bias(forecasts: DataFrame) -> DataFrame:
    """Compute mean signed error on days with sales by calendar month, pooled across years.

    Positive values indicate over-forecasting.
    """
    sales = F.col("sales")
    predicted = F.col("predicted")
    return (
        forecasts.filter(sales > 0)
        .groupBy("run_id", F.month("sale_date").alias("month"))
        .agg(
            F.monthname(F.min("sale_date")).alias("month_name"),
            F.count("*").alias("n_rows"),
            F.avg(predicted - sales).alias("mean_error"),
            (100 * fraction_where(predicted > sales)).alias("over_pct"),
        )
    )


def headline_figures(forecasts: DataFrame) -> DataFrame:
    """Compute the business report's summary metrics. ``revenue_error`` covers every row."""
    error = abs_error()
    aggs = [
        F.avg(error).alias("mae"),
        wape(error).alias("wape"),
        mae_improvement_pct().alias("mae_improvement_pct"),
        F.sum(error * price_or_zero(forecasts)).alias("revenue_error"),
    ]
    return aggregate_with_median(forecasts, ["run_id"], aggs, error, "med_ae").select(
        "run_id", "mae", "med_ae", "wape", "mae_improvement_pct", "revenue_error"
    )


def estimate_error_quantiles(
    forecasts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles of the absolute error from one sketch per run."""
    probabilities = [percentile / 100 for percentile in percentiles]
    run_stats = forecasts.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(abs_error(), probabilities, round(1 / rank_error)).alias(
            "errors"
        ),
    )
    error_by_pct = F.map_from_arrays(F.lit(list(percentiles)), "errors")
    estimates = run_stats.select(
        "run_id", "n_rows", F.explode(error_by_pct).alias("pct", "abs_error")
    )
    return estimates.select("run_id", "pct", "n_rows", "abs_error")


def aggregate_sku_totals(forecasts: DataFrame) -> DataFrame:
    """Aggregate sales and errors per run and SKU. All SKU-level reports derive from this table."""
    sales = F.col("sales")
    price = price_or_zero(forecasts)
    return forecasts.groupBy("run_id", "sku").agg(
        F.count("*").alias("n_rows"),
        F.avg(sales).alias("avg_sales"),
        fraction_where(sales == 0).alias("zero_rate"),
        F.sum(sales).alias("total_sales"),
        F.sum(abs_error()).alias("total_error"),
        F.sum(sales * price).alias("revenue"),
        F.sum(abs_error() * price).alias("rev_error"),
    )


def _sku_wape(min_sales: float) -> Column:
    """Return a SKU's WAPE, or null if its sales are too low for the ratio to be meaningful."""
    total_sales = F.col("total_sales")
    return F.when(
        settled(total_sales) >= min_sales, F.try_divide("total_error", total_sales)
    )


def rank_sku_wape(
    totals: DataFrame,
    keys: Sequence[str] = ("run_id",),
    min_sales: float = MIN_SKU_SALES,
) -> DataFrame:
    """Rank SKUs that sold at least ``min_sales`` by descending WAPE, breaking ties by SKU."""
    wape_df = totals.select(
        *keys, "sku", "total_sales", "total_error", _sku_wape(min_sales).alias("wape")
    ).dropna(subset=["wape"])
    return with_rank(
        wape_df, keys, [settled(F.col("wape")).desc(), F.col("sku")], "wape_rank"
    )


def summarize_sku_wape(
    totals: DataFrame, min_sales: float = MIN_SKU_SALES
) -> DataFrame:
    """Summarize the WAPE distribution across SKUs that sold at least ``min_sales``."""
    wape_df = materialize(totals.select("run_id", _sku_wape(min_sales).alias("wape")))
    sku_wape = F.col("wape")
    aggs = [
        F.count(sku_wape).alias("n_skus"),
        F.avg(sku_wape).alias("sku_wape_mean"),
        F.count_if(settled(sku_wape) > 1).alias("n_over_100"),
    ]
    return aggregate_with_median(
        wape_df, ["run_id"], aggs, sku_wape, "sku_wape_median"
    ).select("run_id", "n_skus", "sku_wape_median", "sku_wape_mean", "n_over_100")
