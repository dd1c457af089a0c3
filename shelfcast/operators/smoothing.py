"""Exponential smoothing implemented as window aggregates, without looping over a series."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Total weight decay over one block: far below double-precision epsilon, but large enough that its
# reciprocal does not overflow.
_BLOCK_DECAY = 1e-100

ORDER_COLUMNS = ("_block", "_offset")


def smoothing_window() -> WindowSpec:
    """Return a per-SKU window in step order that reuses the sort from ``with_decayed_sums``."""
    return Window.partitionBy("sku").orderBy(*ORDER_COLUMNS)


def with_decayed_sums(
    df: DataFrame,
    step: Column,
    decay: float,
    terms: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add a per-SKU running sum of each named term, weighted by ``decay^(steps ago)``.

    ``step`` must number each SKU's rows consecutively. The result is a rescaled running sum of
    ``term / decay^step``. Because that would overflow on a long series, the exponent resets in each
    block, and each block carries over the previous block's total. The ``ORDER_COLUMNS`` are kept
    so that downstream uses of ``smoothing_window`` need no additional sort.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = math.ceil(math.log(_BLOCK_DECAY, decay))
    block_columns = {
        "_block": F.floor(step / block_size),
        "_offset": F.pmod(step, F.lit(block_size)),
        "_weight": F.pow(F.lit(decay), F.pmod(step, F.lit(block_size))),
    }
    # Both windows need the order (sku, block, offset), so the rows are sorted only once.
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("sku", "_block")
        .orderBy("_offset")
        .rowsBetween(*preceding_frame)
    )
    series_window = smoothing_window().rowsBetween(*preceding_frame)
    zero, weight = F.lit(0.0), F.col("_weight")

    def sum_within_block(term: Column) -> Column:
        return F.coalesce(F.sum(term / weight).over(block_window), zero)

    def rescale(name: str, term: Column) -> Column:
        block_total = F.when(
            F.col("_offset") == block_size - 1, F.col(name) + term / weight
        )
        prev_block_total = F.coalesce(
            F.last(block_total, ignorenulls=True).over(series_window), zero
        )
        preceding_sum = (F.col(name) + prev_block_total * decay**block_size) * weight
        return preceding_sum + term if include_current else preceding_sum

    return (
        df.withColumns(block_columns)
        .withColumns({name: sum_within_block(term) for name, term in terms.items()})
        .withColumns({name: rescale(name, term) for name, term in terms.items()})
        .drop("_weight")
    )
