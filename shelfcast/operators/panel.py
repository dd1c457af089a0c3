"""Build the dense SKU-by-day demand panel.

Only days with sales are shuffled. Missing days are generated within each partition, so the dense
table is already partitioned for downstream per-SKU windows. A SKU's partition size is bounded by
the number of calendar days, regardless of how many invoice lines it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.sales import SalesHistory
from shelfcast.session import compute_task_count

PANEL_COLUMNS = ("sku", "sale_date", "sales", "unit_price")


def sku_date_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return Window.partitionBy("sku").orderBy("sale_date")


def sku_unbounded_window() -> WindowSpec:
    """Return an unbounded per-SKU window, ordered by date to share a pass with other windows."""
    return sku_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _repartition_daily_by_sku(history: SalesHistory) -> DataFrame:
    # Adaptive execution would size partitions for the sparse input, not for the expanded panel.
    n_partitions = compute_task_count(
        history.daily.sparkSession, history.approx_skus * history.total_days
    )
    # A single partition would not count as partitioned by SKU, so a join would shuffle it again.
    return history.daily.repartition(max(n_partitions, 2), "sku")


def filter_eligible_sale_days(history: SalesHistory) -> DataFrame:
    """Return daily sales for SKUs with enough sale days to be forecast, partitioned by SKU."""
    with_counts = _repartition_daily_by_sku(history).withColumn(
        "_sale_days", F.count("*").over(sku_unbounded_window())
    )
    return with_counts.filter(F.col("_sale_days") >= history.min_sale_days).drop(
        "_sale_days"
    )


def fill_calendar(
    sale_days: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Fill date gaps so each SKU has a row for every day from ``first_day`` to ``last_day``.

    Missing days get ``sales`` 0. Other columns are forward-filled from the previous sale day, or
    back-filled from the SKU's first one. ``carried_from`` is the sale day the values came from and
    ``next_sale_date`` is the sale day after that one.
    """
    spans = sale_days.withColumns(
        {
            "_is_first": F.row_number().over(sku_date_window()) == 1,
            "next_sale_date": F.lead("sale_date").over(sku_date_window()),
        }
    ).withColumnRenamed("sale_date", "carried_from")

    start = F.when(F.col("_is_first"), first_day).otherwise(
        F.greatest("carried_from", first_day)
    )
    end = F.least(F.date_sub("next_sale_date", 1), last_day)
    has_sales = F.col("sale_date") == F.col("carried_from")
    return (
        spans.withColumn(
            "_day", F.explode(F.when(start <= end, _epoch_day_sequence(start, end)))
        )
        .withColumn("sale_date", F.date_from_unix_date("_day"))
        .withColumn("sales", F.when(has_sales, F.col("sales")).otherwise(0.0))
        .drop("_is_first", "_day")
    )


def _epoch_day_sequence(start: Column, end: Column) -> Column:
    return F.sequence(F.unix_date(start), F.unix_date(end))


def build_demand_panel(history: SalesHistory, since: Column | None = None) -> DataFrame:
    """Return one row per eligible SKU and day of the history, optionally starting at ``since``."""
    first_day = (
        history.first_day if since is None else F.greatest(history.first_day, since)
    )
    panel = fill_calendar(
        filter_eligible_sale_days(history), first_day, history.last_day
    )
    return panel.select(*PANEL_COLUMNS)


def build_demand_series(history: SalesHistory) -> DataFrame:
    """Return the demand panel as one row of arrays per SKU, partitioned by SKU.

    The arrays ``daily_sales``, ``daily_prices`` and ``daily_streaks`` start on the history's first
    day. A streak counts the consecutive zero-sales days immediately before a given day, so
    ``daily_streaks`` has one extra element for the day after the history ends.
    """
    n_days = history.total_days
    sale_days = F.col("_sale_days")
    day_index = F.datediff("sale_date", history.first_day).alias("day")
    sorted_sale_days = F.sort_array(
        F.collect_list(F.struct(day_index, "sales", "unit_price"))
    )

    def clamp(day: Column) -> Column:
        return F.greatest(F.least(day, F.lit(n_days)), F.lit(0))

    def fill_gaps(
        days: Column,
        make_prefix: Callable[[Column], Column],
        make_span: Callable[[Column, Column], Column],
    ) -> Column:
        """Build a dense array: a prefix before ``days``, then a span from each day to the next."""
        next_days = F.slice(days["day"], 2, F.size(days))
        spans = F.zip_with(
            days,
            next_days,
            lambda entry, end: make_span(entry, clamp(end) - clamp(entry["day"])),
        )
        return F.concat(make_prefix(clamp(F.get(days, 0)["day"])), F.flatten(spans))

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0.0), count)

    sales = fill_gaps(
        F.col("_inside"),
        zeros,
        lambda entry, count: F.concat(F.array(entry["sales"]), zeros(count - 1)),
    )
    prices = fill_gaps(
        sale_days,
        lambda count: F.array_repeat(sale_days[0]["unit_price"], count),
        lambda entry, count: F.array_repeat(entry["unit_price"], count),
    )
    streaks = fill_gaps(
        F.col("_sold"),
        lambda count: F.sequence(F.lit(0), count),
        lambda _, count: F.sequence(F.lit(0), count - 1),
    )
    return (
        _repartition_daily_by_sku(history)
        .groupBy("sku")
        .agg(sorted_sale_days.alias("_sale_days"))
        .filter(F.size(sale_days) >= history.min_sale_days)
        .withColumn(
            "_inside",
            F.filter(sale_days, lambda entry: entry["day"].between(0, n_days - 1)),
        )
        .withColumn("_sold", F.filter("_inside", lambda entry: entry["sales"] > 0))
        .withColumns(
            {"daily_sales": sales, "daily_prices": prices, "daily_streaks": streaks}
        )
        .drop("_sale_days", "_inside", "_sold")
    )
