"""Reorder levels based on each SKU's historical lead-time demand. No forecast is required."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import settled
from shelfcast.operators.panel import (
    filter_eligible_sale_days,
    fill_calendar,
    sku_date_window,
)
from shelfcast.operators.sales import SalesHistory


def compute_reorder_levels(
    history: SalesHistory,
    lead_days: int = 7,
    service_level: float = 0.95,
    test_days: int = 30,
) -> DataFrame:
    """Compute and backtest a reorder level for every SKU, regardless of how often it sells.

    Demand is summed over rolling windows of ``lead_days`` from the SKU's first sale. The level is
    the ``service_level`` quantile of the windows before the last ``test_days``. Windows within the
    test period count as short if their demand exceeds it. SKUs too new to have a training window
    get nulls. A SKU's windows are bounded by the number of calendar days and are never shuffled.
    """
    sale_days = filter_eligible_sale_days(replace(history, min_sale_days=1))
    panel = fill_calendar(sale_days, F.col("carried_from"), history.last_day)
    lead_time_window = sku_date_window().rowsBetween(1 - lead_days, 0)
    is_full_window = F.row_number().over(sku_date_window()) >= lead_days
    rolling_demand = panel.withColumn(
        "demand", F.when(is_full_window, F.sum("sales").over(lead_time_window))
    )

    days_ago = F.datediff(history.last_day, "sale_date")
    reorder_level = F.col("reorder_level")
    train_demand = F.when(days_ago >= test_days, F.col("demand"))
    sku_stats = rolling_demand.groupBy("sku").agg(
        F.count(train_demand).alias("n_windows"),
        F.avg(train_demand).alias("mean_demand"),
        F.percentile(train_demand, service_level).alias("reorder_level"),
        F.collect_list(
            F.when(days_ago <= test_days - lead_days, F.col("demand"))
        ).alias("tested"),
    )
    stockout_demands = F.filter(
        "tested", lambda demand: settled(demand) > settled(reorder_level)
    )
    backtest_metrics = {
        "short_windows": F.size(stockout_demands).cast("long"),
        "max_shortfall": F.coalesce(
            F.array_max(stockout_demands) - reorder_level, F.lit(0.0)
        ),
    }
    masked_metrics = {
        name: F.when(reorder_level.isNotNull(), value)
        for name, value in backtest_metrics.items()
    }
    return sku_stats.withColumns(masked_metrics).drop("tested")
