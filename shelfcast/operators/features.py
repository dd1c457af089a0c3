"""Feature engineering for each SKU-day.

Feature groups are named window expressions over a demand panel with one row per SKU-day:
``panel.withColumns(lags() | price_features())``. Groups added together are computed in one pass
without a shuffle, because the panel is already partitioned by SKU. Each takes ``days``, a window
partitioned by SKU and ordered by date, which defaults to ``sku_date_window()``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numeric import fraction_where
from shelfcast.functions.signals import (
    StockoutRule,
    calendar_fields,
    momentum,
    price_levels,
)
from shelfcast.operators.identity import IDENTITY_COLUMNS, compute_sku_identity
from shelfcast.operators.panel import build_demand_series, sku_date_window
from shelfcast.operators.sales import SalesHistory
from shelfcast.operators.smoothing import (
    ORDER_COLUMNS,
    smoothing_window,
    with_decayed_sums,
)

FeatureGroup = Callable[..., dict[str, Column]]

LAGS = (1, 7, 14, 28)
ROLLING_DAYS = (3, 7, 28)
SAME_WEEKDAY_LAGS = (7, 14, 21, 28)
EMA_SPAN = 7
PRICE_STD_DAYS = 7
WARM_UP_DAYS = max(LAGS)

# Feature names and types, in feature vector order.
_FEATURE_TYPES = {
    "lag_1": "double",
    "lag_7": "double",
    "lag_14": "double",
    "lag_28": "double",
    "rolling_mean_3": "double",
    "rolling_mean_7": "double",
    "rolling_mean_28": "double",
    "ema_7": "double",
    "zero_streak": "int",
    "days_since_sale": "int",
    "recent_momentum": "double",
    "potential_oos": "int",
    "sku_avg_volume": "double",
    "sku_median_vol": "double",
    "sku_cv": "double",
    "sku_zero_propensity": "double",
    "sku_vol_tier": "double",
    "unit_price": "double",
    "log_price": "double",
    "price_vs_avg": "double",
    "dow": "int",
    "month": "int",
    "is_weekend": "int",
    "is_month_end": "int",
    "week_of_year": "int",
    "same_dow_mean": "double",
}
_TABLE_TYPES = {
    "sku": "string",
    "sale_date": "date",
    "sales": "double",
    "sku_std_vol": "double",
    **_FEATURE_TYPES,
}
FEATURES = tuple(_FEATURE_TYPES)
FEATURE_TABLE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TABLE_TYPES.items()
)


def _preceding_rows_window(days: WindowSpec) -> WindowSpec:
    return days.rowsBetween(Window.unboundedPreceding, -1)


def lags(
    offsets: Sequence[int] = LAGS, days: WindowSpec | None = None
) -> dict[str, Column]:
    """Return ``lag_k``: sales k days earlier, or null if that is before the panel starts."""
    days = days or sku_date_window()
    return {f"lag_{offset}": F.lag("sales", offset).over(days) for offset in offsets}


def rolling_means(
    sizes: Sequence[int] = ROLLING_DAYS, days: WindowSpec | None = None
) -> dict[str, Column]:
    """Return ``rolling_mean_n``: mean sales over the previous n days, allowing partial windows."""
    days, mean = days or sku_date_window(), F.avg("sales")
    return {
        f"rolling_mean_{size}": mean.over(days.rowsBetween(-size, -1)) for size in sizes
    }


def zero_streaks(days: WindowSpec | None = None) -> dict[str, Column]:
    """Return ``zero_streak``: the number of consecutive zero-sales days up to the previous day.

    ``days_since_sale`` has the same value, so it is also 0 on the day after a sale.
    """
    preceding_window = _preceding_rows_window(days or sku_date_window())
    last_sale_date = F.max(F.when(F.col("sales") > 0, F.col("sale_date"))).over(
        preceding_window
    )
    n_preceding_days = F.count("*").over(preceding_window).cast("int")
    streak = F.coalesce(F.datediff("sale_date", last_sale_date) - 1, n_preceding_days)
    return {"zero_streak": streak, "days_since_sale": streak}


def price_features(days: WindowSpec | None = None) -> dict[str, Column]:
    """Return ``log_price``, ``price_vs_avg`` and ``price_std_7``, which includes the current day."""
    days = days or sku_date_window()
    full_window = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    trailing_window = days.rowsBetween(1 - PRICE_STD_DAYS, Window.currentRow)
    return price_levels(F.avg("unit_price").over(full_window)) | {
        "price_std_7": F.coalesce(
            F.stddev_samp("unit_price").over(trailing_window), F.lit(0.0)
        )
    }


def calendar_features(days: WindowSpec | None = None) -> dict[str, Column]:
    """Return calendar fields and ``same_dow_mean``: mean same-weekday sales over four prior weeks.

    The panel's first week has no earlier matching weekday, so it uses the mean of all prior days.
    """
    days = days or sku_date_window()
    preceding_window = _preceding_rows_window(days)
    weekday_lags = [
        F.lag("sales", offset, 0.0).over(days) for offset in SAME_WEEKDAY_LAGS
    ]
    n_weeks = F.least(
        F.floor(F.count("*").over(preceding_window) / 7), F.lit(len(weekday_lags))
    )
    mean = F.when(n_weeks > 0, reduce(operator.add, weekday_lags) / n_weeks)
    return calendar_fields() | {
        "same_dow_mean": mean.otherwise(F.avg("sales").over(preceding_window))
    }


def ema_decay(span: int = EMA_SPAN) -> float:
    """Return the daily decay factor of an exponential moving average with the given span."""
    return 1 - 2 / (span + 1)


def with_ema(
    panel: DataFrame, span: int = EMA_SPAN, alongside: Sequence[FeatureGroup] = ()
) -> DataFrame:
    """Add ``ema_<span>``: the exponential moving average of sales over all preceding days.

    Feature groups in ``alongside`` are also added, sharing a single sort of the panel.
    """
    terms = {"_weighted_sales": F.col("sales"), "_weights": F.lit(1.0)}
    sums_df = with_decayed_sums(
        panel, F.unix_date("sale_date"), ema_decay(span), terms, include_current=False
    )
    columns = {f"ema_{span}": F.try_divide(*terms)}
    for feature_group in alongside:
        columns |= feature_group(days=smoothing_window())
    return sums_df.withColumns(columns).drop(*terms, *ORDER_COLUMNS)


def with_sku_identity(df: DataFrame, identity: DataFrame) -> DataFrame:
    """Left join SKU identity onto a DataFrame partitioned by SKU; only ``identity`` is shuffled."""
    return df.join(identity.hint("merge"), "sku", "left")


def is_after_warm_up(history: SalesHistory) -> Column:
    """Return true for dates whose longest lag falls within the history."""
    return F.col("sale_date") >= F.date_add(history.first_day, WARM_UP_DAYS)


def build_series_features(history: SalesHistory) -> DataFrame:
    """Build the panel with all features derived from each SKU's own series, excluding the warm-up.

    Values match the feature groups above. A sliding window would re-aggregate its frame for every
    row, so each row instead looks up preceding days in its SKU's arrays, which are never copied.
    """
    offsets_by_series = {
        "daily_sales": range(WARM_UP_DAYS + 1),
        "daily_prices": range(PRICE_STD_DAYS),
        "daily_streaks": [0],
    }
    sales, prices, streaks = (
        {lag: F.col(f"{series}_{lag}") for lag in offsets}
        for series, offsets in offsets_by_series.items()
    )
    lookup_exprs = [
        f"get({series}, _day - {lag}) AS {series}_{lag}"
        for series, offsets in offsets_by_series.items()
        for lag in offsets
    ]

    def mean_sales(offsets: Sequence[int]) -> Column:
        return reduce(operator.add, [sales[lag] for lag in offsets]) / len(offsets)

    columns = {
        "sale_date": F.date_add(history.first_day, F.col("_day")),
        "sales": sales[0],
        "unit_price": prices[0],
        **{f"lag_{offset}": sales[offset] for offset in LAGS},
        **{
            f"rolling_mean_{size}": mean_sales(range(size, 0, -1))
            for size in ROLLING_DAYS
        },
        "zero_streak": streaks[0],
        "price_std_7": _sample_std(list(prices.values())),
        "same_dow_mean": mean_sales(SAME_WEEKDAY_LAGS),
    }
    price_sum = F.aggregate("daily_prices", F.lit(0.0), lambda acc, price: acc + price)
    panel = (
        build_demand_series(history)
        .withColumn("_mean_price", F.try_divide(price_sum, F.size("daily_prices")))
        .select("*", F.posexplode("daily_sales").alias("_day", "_sales"))
        .selectExpr("sku", "_day", "_mean_price", *lookup_exprs)
        .select(
            "sku",
            "_mean_price",
            *[column.alias(name) for name, column in columns.items()],
        )
    )
    derived_cols = {
        "days_since_sale": F.col("zero_streak"),
        "recent_momentum": momentum(),
        **price_levels(F.col("_mean_price")),
        **calendar_fields(),
    }
    features = with_ema(panel).filter(is_after_warm_up(history))
    return features.withColumns(derived_cols).drop("_mean_price")


def _sample_std(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation across columns.

    Values are shifted by the first one, so identical values give exactly zero.
    """
    deltas = [value - values[0] for value in values[1:]]
    total = reduce(operator.add, deltas)
    sum_sq = reduce(operator.add, [d * d for d in deltas])
    return F.sqrt((sum_sq - total * total / len(values)) / len(deltas))


def build_features(
    history: SalesHistory,
    identity: DataFrame | None = None,
    stockout_rule: StockoutRule = StockoutRule(),
) -> DataFrame:
    """Build the feature table, with one row per eligible SKU and day after the warm-up.

    By default, ``identity`` is computed from the full history. Pass
    ``compute_sku_identity(history, cutoff)`` to keep later days from leaking into the volume
    statistics; SKUs without an identity are then zero-filled. Caps, eligibility and prices always
    use the full history.
    """
    identity = compute_sku_identity(history) if identity is None else identity
    return (
        with_sku_identity(build_series_features(history), identity)
        .withColumn("potential_oos", stockout_rule.flag(F.col("rolling_mean_28")))
        .fillna(0.0, [name for name in IDENTITY_COLUMNS if name in FEATURES])
        .select(*_TABLE_TYPES)
    )


def feature_quality_aggs(n_skus: Column) -> list[Column]:
    """Return aggregates for row and SKU counts, zero rate, date range and missing feature values."""
    missing_count_sql = " + ".join(
        f"int({name} IS NULL OR isnan({name}))" for name in FEATURES
    )
    return [
        F.count("*").alias("n_rows"),
        n_skus.alias("n_skus"),
        fraction_where(F.col("sales") == 0).alias("zero_rate"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.coalesce(F.sum(F.expr(missing_count_sql)), F.lit(0)).alias("missing_cells"),
    ]


def profile_features(features: DataFrame) -> DataFrame:
    """Return a single-row data quality profile of a feature table."""
    return features.agg(*feature_quality_aggs(F.count_distinct("sku")))
