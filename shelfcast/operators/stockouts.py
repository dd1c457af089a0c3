"""Stockout detection, and diagnostics for validating the stockout flag.

There is no inventory feed, so stockouts are inferred from sales and price history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.signals import StockoutRule
from shelfcast.operators.features import (
    is_after_warm_up,
    price_features,
    rolling_means,
    zero_streaks,
)
from shelfcast.operators.panel import (
    sku_unbounded_window,
    filter_eligible_sale_days,
    fill_calendar,
    sku_date_window,
)
from shelfcast.operators.sales import SalesHistory
from shelfcast.operators.splits import Holdout

_DEMAND_DAYS = 28
_MIN_DEMAND_DAYS = 7


def _flag_stockout_days(
    history: SalesHistory, first_day: Column, rule: StockoutRule
) -> DataFrame:
    sale_days = filter_eligible_sale_days(history).withColumn(
        "sku_avg_volume", F.avg("sales").over(sku_unbounded_window())
    )
    (mean_sales,) = rolling_means([_DEMAND_DAYS]).values()
    recent_demand = F.when(
        F.row_number().over(sku_date_window()) > _MIN_DEMAND_DAYS, mean_sales
    )
    return (
        fill_calendar(sale_days, first_day, history.last_day)
        .withColumns(
            zero_streaks() | price_features() | {"recent_demand": recent_demand}
        )
        .withColumn("potential_oos", rule.flag(F.col("recent_demand")))
    )


def flag_stockouts(
    history: SalesHistory, rule: StockoutRule = StockoutRule()
) -> DataFrame:
    """Return ``potential_oos`` and its three input signals for every panel row.

    ``recent_demand`` is null, and nothing is flagged, until a week of history exists.
    """
    return _flag_stockout_days(history, history.first_day, rule).select(
        "sku",
        "sale_date",
        "zero_streak",
        "recent_demand",
        "price_std_7",
        "potential_oos",
    )


def flag_test_stockouts(
    history: SalesHistory,
    holdout: Holdout = Holdout(),
    rule: StockoutRule = StockoutRule(),
) -> DataFrame:
    """Return sales and ``potential_oos`` for the test split without building the feature table.

    Only the test period and the rule's lookback window are generated.
    """
    cutoff = holdout.test_cutoff(history.last_day)
    lookback = max(_DEMAND_DAYS, rule.max_streak + 1)
    return (
        _flag_stockout_days(
            history, F.greatest(history.first_day, F.date_sub(cutoff, lookback)), rule
        )
        .filter((F.col("sale_date") > cutoff) & is_after_warm_up(history))
        .select("sku", "sale_date", "sales", "potential_oos")
    )


def find_stockout_episodes(
    history: SalesHistory, rule: StockoutRule = StockoutRule()
) -> DataFrame:
    """Group consecutive flagged zero-sales days into episodes and estimate their lost sales."""
    flagged_days = _flag_stockout_days(history, history.first_day, rule).filter(
        (F.col("potential_oos") == 1) & (F.col("sales") == 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    episode_id = F.unix_date("sale_date") - F.row_number().over(sku_date_window())
    return (
        flagged_days.withColumn("stretch", episode_id)
        .groupBy("sku", "stretch")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("recent_demand").alias("missed_units"),
            F.sum(F.col("recent_demand") * F.col("unit_price")).alias("missed_revenue"),
            F.min("next_sale_date").alias("next_sale_date"),
        )
        .drop("stretch")
    )


def stockout_recovery(test_days: DataFrame) -> DataFrame:
    """Compare mean sales around flagged and unflagged zero-sales days.

    Sales should recover after a true stockout.
    ``mean_next7`` uses a 7-day trailing mean of next-day sales, so it covers days t - 5 to t + 1.
    ``mean_forward7`` is strictly forward-looking and covers days t + 1 to t + 7.
    """
    window = sku_date_window()
    window_means = {
        "next7": F.avg("next_sales").over(window.rowsBetween(-6, 0)),
        "forward7": F.avg("sales").over(window.rowsBetween(1, 7)),
    }
    return (
        test_days.withColumn("next_sales", F.lead("sales").over(window))
        .withColumns(window_means)
        .filter(F.col("sales") == 0)
        .groupBy("potential_oos")
        .agg(
            F.count("*").alias("zero_days"),
            *[F.avg(name).alias(f"mean_{name}") for name in window_means],
        )
    )


def _stockout_flag_aggs() -> list[Column]:
    n_flagged = F.count_if(F.col("potential_oos") == 1)
    return [
        n_flagged.alias("flagged_days"),
        (100 * n_flagged / F.count("*")).alias("flag_pct"),
    ]


def stockout_rate_by_weekday(test_days: DataFrame) -> DataFrame:
    """Count flags per weekday and in total, to check whether they only reflect weekend dips."""
    weekday_stats = test_days.groupBy(F.weekday("sale_date").alias("dow")).agg(
        F.dayname(F.min("sale_date")).alias("dow_name"),
        F.count("*").alias("n_rows"),
        *_stockout_flag_aggs(),
    )
    summary = weekday_stats.agg(
        F.collect_list(F.struct("*")).alias("seven_rows"),
        F.sum("flagged_days").alias("total_flagged"),
    )
    return summary.select(F.inline("seven_rows"), "total_flagged")


def top_stockout_skus(test_days: DataFrame, limit: int = 15) -> DataFrame:
    """Return the SKUs with the highest stockout flag rate, breaking ties by SKU."""
    sku_stats = test_days.groupBy("sku").agg(*_stockout_flag_aggs())
    sort_key = F.struct((-F.col("flag_pct")).alias("order"), *sku_stats.columns)
    top_skus = sku_stats.orderBy(sort_key).limit(limit)
    return (
        top_skus.agg(F.sort_array(F.collect_list(sort_key)).alias("top"))
        .select(F.posexplode("top").alias("position", "entry"))
        .select((F.col("position") + 1).alias("flag_rank"), "entry.*")
        .drop("order")
    )
