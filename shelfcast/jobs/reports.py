"""Jobs that write evaluation and business reports for stored forecasts.

Each report is a Parquet table that is overwritten on every write. The forecasts are scanned
several times, so pass a materialized table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import join_path
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.insight import REPORTED_MODEL, feature_importance
from shelfcast.operators import accuracy, portfolio, revenue, stockouts
from shelfcast.scaling.scratch import materialize
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import write_table

log = logging.getLogger(__name__)

EVALUATION, REPORTS = "evaluation", "reports"


def write_evaluation(forecasts: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write per-run error metrics under ``evaluation`` and warn if a run predicts too many zeros."""
    builders = {
        "forecast_metrics": partial(accuracy.forecast_metrics, forecasts),
        "zero_rate_check": partial(accuracy.zero_rate_check, forecasts),
        "bucket_metrics": partial(accuracy.bucket_metrics, forecasts),
        "sku_wape_summary": partial(
            accuracy.summarize_sku_wape, accuracy.aggregate_sku_totals(forecasts)
        ),
    }
    tables = _write_tables(
        forecasts.sparkSession, builders, join_path(output_dir, EVALUATION)
    )
    for run in tables["zero_rate_check"].filter("alert").toLocalIterator():
        log.warning(
            "Run %s forecasts zero on %.1f%% of SKU-days, but only %.1f%% had no sales",
            run.run_id,
            100 * run.pred_zero_rate,
            100 * run.actual_zero_rate,
        )
    return tables


def write_reports(
    forecasts: DataFrame, output_dir: str, forecaster: Forecaster | None = None
) -> dict[str, DataFrame]:
    """Write the business dashboard tables under ``reports``.

    Stockout reports require a single run's forecasts with ``potential_oos``, and feature
    importances require that run's ``forecaster``. Reports with missing inputs are skipped.
    """
    sku_totals = materialize(accuracy.aggregate_sku_totals(forecasts))
    revenue_at_risk = revenue.compute_revenue_at_risk(sku_totals)
    builders = {
        "headline_figures": partial(accuracy.headline_figures, forecasts),
        "accuracy_by_tier": partial(portfolio.accuracy_by_tier, sku_totals),
        "monthly_bias": partial(accuracy.monthly_bias, forecasts),
        "revenue_at_risk": lambda: revenue_at_risk,
        "top_revenue_errors": partial(revenue.top_revenue_errors, revenue_at_risk),
        "revenue_wape_histogram": partial(
            revenue.revenue_wape_histogram, revenue_at_risk
        ),
        "revenue_totals": partial(revenue.revenue_totals, revenue_at_risk),
        "sku_accuracy_bands": partial(portfolio.accuracy_bands, sku_totals),
        "sku_quadrants": partial(portfolio.quadrants, sku_totals),
    }
    if "potential_oos" in forecasts.columns:
        builders |= {
            "stockout_recovery": partial(stockouts.stockout_recovery, forecasts),
            "stockout_rate_by_weekday": partial(
                stockouts.stockout_rate_by_weekday, forecasts
            ),
            "top_stockout_skus": partial(stockouts.top_stockout_skus, forecasts),
        }
    if forecaster is not None:
        model = forecaster.models[REPORTED_MODEL]
        builders["feature_importance"] = partial(
            feature_importance, forecasts.sparkSession, model, forecaster.features
        )
    return _write_tables(
        forecasts.sparkSession, builders, join_path(output_dir, REPORTS)
    )


def _write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), output_dir, name)

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in builders}
    )
