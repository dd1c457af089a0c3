"""Validation, comparison and binning helpers for floating-point columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.branching import first_match

# Added to denominators to avoid division by zero in ratios of means and of totals, respectively.
RATIO_EPSILON = 1e-6
TOTAL_EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Return true unless infinite or NaN (which Spark orders above infinity). Nulls propagate."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return whether ``value`` is finite and positive."""
    return (value > 0) & (value < math.inf)


def is_non_negative(value: Column) -> Column:
    """Return whether ``value`` is finite and non-negative."""
    return (value >= 0) & (value < math.inf)


def settled(value: Column, decimals: int = 9) -> Column:
    """Round off floating-point summation error so comparisons do not depend on row order.

    Unlike ``round``, this avoids allocating a ``BigDecimal`` per row.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a non-null value to ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(float(lower))), F.lit(float(upper)))


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching ``condition``, or null if there are no rows."""
    return F.avg(condition.cast("double"))


def bin_index_right_closed(value: Column, edges: Sequence[Column | float]) -> Column:
    """Return the right-closed bin index: the number of ascending ``edges`` < ``value``."""
    cases = [(value <= edge, index) for index, edge in enumerate(edges)]
    return first_match([*cases, (value.isNotNull(), len(edges))])


def bin_index_left_closed(value: Column, edges: Sequence[Column | float]) -> Column:
    """Return the left-closed bin index: the number of ascending ``edges`` <= ``value``."""
    cases = [(value < edge, index) for index, edge in enumerate(edges)]
    return first_match([*cases, (value.isNotNull(), len(edges))])
