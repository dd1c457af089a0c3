"""Scalable sorting and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.scratch import materialize


class RangePartitions(NamedTuple):
    """Sorted, range-partitioned rows, with one summary row per group and partition.

    ``keys`` are the join keys between ``rows`` and ``summaries``. In each summary, ``_weight_before``
    and ``_weight_through`` are the group's cumulative weight at the start and end of the partition,
    ``_group_weight`` is its total, and ``_first_id`` is the first of its consecutive ``_id`` values.
    """

    rows: DataFrame
    summaries: DataFrame
    keys: list[str]


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> RangePartitions:
    """Sort groups with range partitioning, since a window would sort each group in a single task.

    Only per-partition subtotals go through a window. ``order_by`` must be unique within a group.
    """
    partitioned_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_all": F.lit(True),
                "_range": F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    # Range boundaries are sampled, so materialize to keep them stable across both reads.
    partitioned_df = materialize(partitioned_df)

    group_keys = list(keys) or ["_all"]
    group_window = Window.partitionBy(*group_keys)
    subtotal = F.col("subtotal")
    running_total = F.sum(subtotal).over(group_window.orderBy("_range"))
    summaries_df = (
        partitioned_df.groupBy(*group_keys, "_range")
        .agg(F.sum(weight).alias("subtotal"), F.min("_id").alias("_first_id"))
        .withColumns(
            {
                "_weight_before": running_total - subtotal,
                "_weight_through": running_total,
                "_group_weight": F.sum(subtotal).over(group_window),
            }
        )
        .drop("subtotal")
    )
    return RangePartitions(partitioned_df, summaries_df, [*group_keys, "_range"])


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``. Scales to any group size."""
    partitions = range_partition_and_sort(df, keys, order_by, F.lit(1))
    rank = F.col("_weight_before") + F.col("_id") - F.col("_first_id") + 1
    joined_df = join_lookup(partitions.rows, partitions.summaries, partitions.keys)
    return joined_df.select(*df.columns, rank.alias(rank_col))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their row numbers.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
