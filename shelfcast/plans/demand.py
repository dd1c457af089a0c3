"""Queries for daily sales, the demand panel and per-SKU demand statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.incremental import SalesStore
from shelfcast.operators import identity, panel, replenishment, sales
from shelfcast.operators.splits import Holdout
from shelfcast.plans.inputs import read_history, read_sales
from shelfcast.scaling.scratch import new_scratch_dir
from shelfcast.sources.tables import read_invoice_lines, read_table


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each clean line's quantity at its SKU's 99th percentile."""
    return sales.cap_outliers(read_sales(spark, data_dir)).select(
        "invoice_no", "sku", "invoice_ts", "quantity", "cap", "capped_quantity"
    )


def approx_quantity_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's 99th-percentile quantity in a single pass."""
    return sales.estimate_quantity_caps(read_sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate capped units, mean price and line count per SKU and sale date."""
    return sales.compute_daily_sales(read_sales(spark, data_dir))


def merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sales table, merge ``invoice_feed`` into it, and flag the changed rows."""
    store = SalesStore(spark, new_scratch_dir(spark, "sales"))
    store.start_from(read_invoice_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, "invoice_feed"))
    return store.daily_changes()


def sku_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs with the 30 sale days required for forecasting and report their share of units."""
    return sales.compute_sku_eligibility(read_history(spark, data_dir))


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel of eligible SKUs, zero-filling sales and imputing prices in gaps."""
    return panel.build_demand_panel(read_history(spark, data_dir))


def sku_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible SKU's volume, variability, intermittency and volume tier."""
    return identity.compute_sku_identity(read_history(spark, data_dir))


def identity_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SKU identity features computed with and without the validation and test days."""
    history = read_history(spark, data_dir)
    return identity.audit_identity_leakage(
        history, Holdout().val_cutoff(history.last_day)
    )


def rolling_sku_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU identity features over a trailing 90-day window at each month end."""
    return identity.compute_rolling_identity(read_history(spark, data_dir))


def replenishment_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU reorder levels (7-day lead time) and how often recent demand exceeded them."""
    return replenishment.compute_reorder_levels(read_history(spark, data_dir))
