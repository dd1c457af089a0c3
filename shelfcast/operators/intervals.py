"""Prediction intervals estimated from the validation residuals of similar forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.blend import blended_demand
from shelfcast.functions.numeric import bin_index_right_closed, is_finite, settled
from shelfcast.operators.accuracy import BUCKET_EDGES
from shelfcast.operators.gate import gate_scores, filter_validation_scores
from shelfcast.operators.splits import TEST, only
from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.quantiles import compute_exact_quantiles

_CALIBRATION_GROUP_KEYS = ["run_id", "is_open", "demand_bucket"]


def compute_forecast_intervals(
    scores: DataFrame, lower: float = 0.05, upper: float = 0.95
) -> DataFrame:
    """Compute an interval per gated test forecast and flag whether it ``covered`` actual sales.

    A row's calibration group is the validation rows with the same run, gate decision and ungated
    demand bucket. The bounds add the group's ``lower`` and ``upper`` residual quantiles to the
    forecast, are clipped at 0, and are null for an empty group. ``scores`` is read several times.
    """
    sales = F.col("sales")
    predicted = F.col("predicted")
    forecasts = gate_scores(scores).withColumns(
        {
            "is_open": F.col("prob_nz") >= F.col("threshold"),
            "demand_bucket": bin_index_right_closed(
                settled(blended_demand()), BUCKET_EDGES
            ),
        }
    )
    val_forecasts = filter_validation_scores(forecasts)
    quantiles = {"lower_bound": lower, "upper_bound": upper}
    residual_quantiles = compute_exact_quantiles(
        val_forecasts, _CALIBRATION_GROUP_KEYS, sales - predicted, quantiles
    ).join(
        val_forecasts.groupBy(*_CALIBRATION_GROUP_KEYS)
        .agg(F.count("*").alias("n_peers"))
        .hint("merge"),
        _CALIBRATION_GROUP_KEYS,
    )
    has_calibration_rows = F.col("n_peers").isNotNull()
    bounds = {
        name: F.when(
            has_calibration_rows, F.greatest(predicted + F.col(name), F.lit(0.0))
        )
        for name in quantiles
    }
    is_covered = settled(sales).between(*map(settled, bounds.values()))
    return join_lookup(
        only(forecasts, TEST), residual_quantiles, _CALIBRATION_GROUP_KEYS
    ).select(
        "run_id",
        "sku",
        "sale_date",
        "predicted",
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
        *(bound.alias(name) for name, bound in bounds.items()),
        F.when(is_finite(sales), is_covered).alias("covered"),
    )
