"""Features derived from other columns of the same SKU-day.

History is computed differently for past and future dates, but both share these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import RATIO_EPSILON, settled


@dataclass(frozen=True)
class StockoutRule:
    """Thresholds for a likely stockout: a short sales gap despite recent demand and a stable price."""

    min_streak: int = 1
    max_streak: int = 5
    min_demand_ratio: float = 0.5
    max_price_std: float = 0.5

    def flag(self, recent_demand: Column) -> Column:
        """Return 1 for a likely stockout, and 0 otherwise or if any input is null.

        Requires the ``zero_streak``, ``sku_avg_volume`` and ``price_std_7`` columns.
        """
        demand_threshold = F.col("sku_avg_volume") * self.min_demand_ratio
        is_likely_stockout = (
            F.col("zero_streak").between(self.min_streak, self.max_streak)
            & (settled(recent_demand) > settled(demand_threshold))
            & (settled(F.col("price_std_7")) < self.max_price_std)
        )
        return F.when(is_likely_stockout, 1).otherwise(0)


def momentum() -> Column:
    """Return the ratio of 3-day to 28-day mean demand. Values above 1 indicate rising demand."""
    return F.col("rolling_mean_3") / (F.col("rolling_mean_28") + RATIO_EPSILON)


def price_levels(mean_price: Column) -> dict[str, Column]:
    """Return ``unit_price`` on a log scale and relative to the SKU's mean price."""
    price = F.col("unit_price")
    return {
        "log_price": F.log1p(price),
        "price_vs_avg": price / (mean_price + RATIO_EPSILON),
    }


def calendar_fields() -> dict[str, Column]:
    """Derive weekday (Monday = 0), month, weekend/month-end flags and ISO week from ``sale_date``."""
    sale_date, saturday = F.col("sale_date"), 5
    return {
        "dow": F.weekday(sale_date),
        "month": F.month(sale_date),
        "is_weekend": (F.weekday(sale_date) >= saturday).cast("int"),
        "is_month_end": (sale_date == F.last_day(sale_date)).cast("int"),
        "week_of_year": F.weekofyear(sale_date),
    }
