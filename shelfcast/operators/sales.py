"""Aggregate clean invoice lines into daily sales per SKU, with bulk orders capped.

The lines are read once and pre-aggregated into *quantity counts*: one row per SKU, day and
quantity, with the line count and the sum of prices. Caps and daily totals both derive from these.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.quantiles import compute_exact_quantiles
from shelfcast.scaling.scratch import materialize, materialize_with_metrics

SALE_COLUMNS = ("sku", "sale_date", "quantity", "unit_price")
QUANTITY_COUNTS_SCHEMA = (
    "sku string, sale_date date, quantity double, n_lines bigint, price_sum double"
)
DAY_KEYS = ["sku", "sale_date"]
DAILY_SCHEMA = (
    "sku string, sale_date date, sales double, unit_price double, n_lines bigint"
)
CAP_QUANTILE = 0.99
MIN_SALE_DAYS = 30

# The quantile sketch's relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_EPOCH = date(1970, 1, 1)
_MAX_IDLE_DAYS = 365


class OutlierDateWarning(UserWarning):
    """Most days in the date range have no sales, e.g. because a line is misdated by decades."""


@dataclass(frozen=True, eq=False)
class SalesHistory:
    """Materialized daily sales with their date range and approximate SKU count.

    ``first_day`` and ``last_day`` are date literals, null if there are no sales. They span all
    SKUs, including those with fewer than ``min_sale_days`` sale days, which are not forecast.
    """

    daily: DataFrame
    first_day: Column
    last_day: Column
    total_days: int
    approx_skus: int
    min_sale_days: int = MIN_SALE_DAYS

    @classmethod
    def from_daily(
        cls,
        daily: DataFrame,
        min_sale_days: int = MIN_SALE_DAYS,
        since: date | None = None,
        through: date | None = None,
    ) -> SalesHistory:
        """Materialize rows in the ``compute_daily_sales`` schema, collecting metrics in one pass.

        The date range runs from the first sale to the last, unless overridden by ``since`` and
        ``through``. Every SKU gets a row for each day in it, so an ``OutlierDateWarning`` is issued
        when an inferred range consists mostly of days without sales. No dates are dropped.
        """
        epoch_day = F.unix_date("sale_date")
        first = F.min(epoch_day) if since is None else F.lit((since - _EPOCH).days)
        last = F.max(epoch_day) if through is None else F.lit((through - _EPOCH).days)
        materialized, metrics = materialize_with_metrics(
            daily.select("sku", "sale_date", "sales", "unit_price"),
            first=first,
            last=last,
            days=F.coalesce(last - first + 1, F.lit(0)),
            sale_days=F.approx_count_distinct(epoch_day, rsd=0.2),
            skus=F.approx_count_distinct("sku", rsd=0.2),
        )
        idle_days = metrics["days"] - metrics["sale_days"]
        if since is None and idle_days > max(3 * metrics["sale_days"], _MAX_IDLE_DAYS):
            start, end = (np.datetime64(metrics[key], "D") for key in ("first", "last"))
            warnings.warn(
                f"The sales span {metrics['days']} days, from {start} to {end}, but only about "
                f"{metrics['sale_days']} of them have any. Check for a misdated line.",
                OutlierDateWarning,
                stacklevel=2,
            )
        first_day, last_day = (
            F.date_from_unix_date(F.lit(metrics[key])) for key in ("first", "last")
        )
        return cls(
            materialized,
            first_day,
            last_day,
            metrics["days"],
            metrics["skus"],
            min_sale_days,
        )

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        min_sale_days: int = MIN_SALE_DAYS,
        quantile: float = CAP_QUANTILE,
    ) -> SalesHistory:
        """Build a history from clean invoice lines by capping quantities and summing by day."""
        return cls.from_daily(compute_daily_sales(lines, quantile), min_sale_days)


def capped_quantity() -> Column:
    """Return ``quantity`` limited to ``cap``; a null cap means no limit."""
    return F.least("quantity", "cap")


def compute_quantity_caps(
    lines: DataFrame, quantile: float = CAP_QUANTILE, n_lines: Column | None = None
) -> DataFrame:
    """Compute each SKU's ``cap`` as an exact quantity quantile, weighting rows by ``n_lines``."""
    return compute_exact_quantiles(
        lines, ["sku"], F.col("quantity"), {"cap": quantile}, n_lines
    )


def estimate_quantity_caps(
    lines: DataFrame, quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Estimate each SKU's cap in one pass with a sketch, along with its exact count and maximum."""
    return lines.groupBy("sku").agg(
        F.count("*").alias("n_lines"),
        F.max("quantity").alias("max_quantity"),
        F.percentile_approx("quantity", quantile, SKETCH_ACCURACY).alias("cap"),
    )


def cap_outliers(lines: DataFrame, quantile: float = CAP_QUANTILE) -> DataFrame:
    """Add ``cap`` and ``capped_quantity`` to every line, so that bulk orders don't skew demand."""
    with_caps = join_lookup(lines, compute_quantity_caps(lines, quantile), ["sku"])
    return with_caps.withColumn("capped_quantity", capped_quantity())


def count_lines_by_quantity(lines: DataFrame) -> DataFrame:
    """Aggregate clean lines into quantity counts. Map-side aggregation avoids skew by SKU."""
    return lines.groupBy("sku", "sale_date", "quantity").agg(
        F.count("*").alias("n_lines"), F.sum("unit_price").alias("price_sum")
    )


def sum_by_day(quantity_counts: DataFrame, caps: DataFrame) -> DataFrame:
    """Compute capped units, unweighted mean price and line count per SKU and day."""
    with_caps = join_lookup(quantity_counts, caps, ["sku"])
    return with_caps.groupBy("sku", "sale_date").agg(
        F.sum(capped_quantity() * F.col("n_lines")).alias("sales"),
        (F.sum("price_sum") / F.sum("n_lines")).alias("unit_price"),
        F.sum("n_lines").alias("n_lines"),
    )


def aggregate_capped_sales(
    quantity_counts: DataFrame, quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Aggregate materialized quantity counts into daily sales, applying per-SKU quantile caps."""
    return sum_by_day(
        quantity_counts,
        compute_quantity_caps(quantity_counts, quantile, F.col("n_lines")),
    )


def compute_daily_sales(lines: DataFrame, quantile: float = CAP_QUANTILE) -> DataFrame:
    """Compute capped daily sales per SKU in a single pass over the clean lines."""
    return aggregate_capped_sales(materialize(count_lines_by_quantity(lines)), quantile)


def compute_sku_eligibility(history: SalesHistory) -> DataFrame:
    """Flag SKUs with enough sale days to be forecast, and compute each SKU's share of all units."""
    grand_total = history.daily.agg(F.sum("sales")).scalar()
    per_sku = history.daily.groupBy("sku").agg(
        F.count("*").alias("active_days"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.sum("sales").alias("total_sales"),
    )
    return per_sku.withColumns(
        {
            "is_eligible": F.col("active_days") >= history.min_sale_days,
            "total_days": F.lit(history.total_days),
            "sales_pct": 100 * F.col("total_sales") / grand_total,
        }
    )
