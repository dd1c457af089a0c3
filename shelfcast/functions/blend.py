"""Expressions that blend the five stage scores into a single forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip

SCORE_COLUMNS = ("prob_nz", "prob_hi", "hi_a", "hi_b", "lo")

# Default ``low_threshold``: a day with at most this many units is low-volume.
LOW_VOLUME_UNITS = 5.0


def high_volume_units() -> Column:
    """Average the two high-volume predictions in log space and convert back to units."""
    return F.greatest(F.expm1((F.col("hi_a") + F.col("hi_b")) / 2), F.lit(0.0))


def low_volume_units(low_threshold: float = LOW_VOLUME_UNITS) -> Column:
    """Clip the low-volume prediction to ``[0, low_threshold]``."""
    return clip(F.col("lo"), 0, low_threshold)


def blended_demand(low_threshold: float = LOW_VOLUME_UNITS) -> Column:
    """Return expected units given a sale: the probability-weighted mean of both predictions."""
    prob_hi = F.col("prob_hi")
    return prob_hi * high_volume_units() + (1 - prob_hi) * low_volume_units(
        low_threshold
    )


def apply_sale_threshold(units: Column, threshold: Column | float) -> Column:
    """Return ``units`` if the sale probability is at least ``threshold``, otherwise 0."""
    return F.when(F.col("prob_nz") >= threshold, units).otherwise(0.0)
