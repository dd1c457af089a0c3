"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. That is fastest for
low-cardinality values such as order quantities, regardless of row count. If a group has more than
``spark.shelfcast.maxQuantileValues`` distinct values, a distributed sort finds the two values that
bracket each quantile instead. Both strategies give the same result and ignore nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.ranking import range_partition_and_sort
from shelfcast.scaling.scratch import materialize_with_metrics
from shelfcast.session import MAX_QUANTILE_VALUES, get_size_limit


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, and a quantile column per named fraction.

    ``weight`` is each row's integer frequency. ``rows`` is scanned once.
    """
    quantiles = _compute_quantiles(
        _select_weighted_values(rows, keys, value, weight), keys, fractions
    )
    return _expand_quantile_columns(quantiles, fractions)


def with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Materialize ``rows`` and add each group's quantiles to its rows."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    quantile_fn = (
        _quantiles_by_aggregation
        if metrics["n_rows"] <= _get_max_quantile_values(rows)
        else _compute_quantiles
    )
    quantiles = quantile_fn(
        _select_weighted_values(materialized, keys, value, weight), keys, fractions
    )
    if keys:
        return _expand_quantile_columns(
            join_lookup(materialized, quantiles, keys), fractions
        )
    return _expand_quantile_columns(
        materialized.withColumn("_quantiles", quantiles.scalar()), fractions
    )


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact median of ``value`` per group. Scans ``rows`` twice."""
    aggregated = rows.groupBy(*keys).agg(*agg_exprs)
    medians = compute_exact_quantiles(rows, keys, value, {name: 0.5})
    if keys:
        return aggregated.join(medians.hint("merge"), list(keys), "left")
    return aggregated.withColumn(name, medians.scalar())


def _get_max_quantile_values(rows: DataFrame) -> int:
    return get_size_limit(rows.sparkSession, MAX_QUANTILE_VALUES)


def _select_weighted_values(
    rows: DataFrame, keys: Sequence[str], value: Column, weight: Column | None
) -> DataFrame:
    frequency = F.lit(1) if weight is None else weight
    values = rows.select(
        *keys, value.alias("_value"), frequency.cast("long").alias("_weight")
    )
    return values.filter(F.col("_value").isNotNull())


def _expand_quantile_columns(
    rows: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    quantile_cols = {
        name: F.col("_quantiles")[index] for index, name in enumerate(fractions)
    }
    return rows.withColumns(quantile_cols).drop("_quantiles")


def _compute_quantiles(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    value_counts, metrics = materialize_with_metrics(
        values.groupBy(*keys, "_value").agg(F.sum("_weight").alias("_weight")),
        n_rows=F.count("*"),
    )
    limit = _get_max_quantile_values(values)
    if metrics["n_rows"] <= limit or _get_max_group_size(value_counts, keys) <= limit:
        return _quantiles_by_aggregation(value_counts, keys, fractions)
    return _quantiles_by_range_sort(value_counts, keys, fractions)


def _get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0]


def _quantiles_by_aggregation(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    quantiles = F.percentile("_value", list(fractions.values()), F.col("_weight"))
    return values.groupBy(*keys).agg(quantiles.alias("_quantiles"))


def _quantiles_by_range_sort(
    value_counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Range-partition the values and compute running weights only in ranges holding a quantile."""
    value = F.col("_value")
    running_total = F.col("_running_total")
    ranges = range_partition_and_sort(value_counts, keys, [value], F.col("_weight"))
    positions = [
        (F.col("_group_weight") - 1) * fraction for fraction in fractions.values()
    ]

    def contains_quantile_bound(position: Column) -> Column:
        return (F.col("_weight_before") <= F.ceil(position)) & (
            F.col("_weight_through") > position
        )

    def interpolate(position: Column) -> Column:
        lower = F.min(F.when(running_total > F.floor(position), value))
        upper = F.min(F.when(running_total > F.ceil(position), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    target_ranges = ranges.summaries.filter(
        F.exists(F.array(*positions), contains_quantile_bound)
    )
    range_window = Window.partitionBy(*ranges.keys).orderBy("_id")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        join_lookup(ranges.rows, target_ranges, ranges.keys)
        .filter(F.col("_weight_before").isNotNull())
        .withColumn(
            "_running_total",
            F.col("_weight_before") + F.sum("_weight").over(running_window),
        )
        .groupBy(*keys)
        .agg(F.array(*map(interpolate, positions)).alias("_quantiles"))
    )
