"""Time-based train, validation and test splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.branching import first_match
from shelfcast.functions.numeric import fraction_where

TRAIN, VAL, TEST = "train", "val", "test"


@dataclass(frozen=True)
class Holdout:
    """The last ``test_days`` are for testing and the ``val_days`` before them for validation."""

    test_days: int = 30
    val_days: int = 30

    def test_cutoff(self, last_day: Column) -> Column:
        """Return the last day before the test period."""
        return F.date_sub(last_day, self.test_days)

    def val_cutoff(self, last_day: Column) -> Column:
        """Return the last day of the training period."""
        return F.date_sub(last_day, self.test_days + self.val_days)

    def split_of(self, day: Column, last_day: Column) -> Column:
        """Return the name of the split that contains ``day``."""
        periods = [
            (day > self.test_cutoff(last_day), TEST),
            (day > self.val_cutoff(last_day), VAL),
        ]
        return first_match(periods, otherwise=TRAIN)

    def with_split(self, df: DataFrame, last_day: Column) -> DataFrame:
        """Add a ``split`` column based on ``sale_date``.

        Build features first, because their lookback windows cross split boundaries.
        """
        return df.withColumn("split", self.split_of(F.col("sale_date"), last_day))


def only(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the rows in the given splits."""
    return df.filter(F.col("split").isin(*splits))


def profile_splits(df: DataFrame) -> DataFrame:
    """Return the row count, zero-sales rate and date range of each split."""
    return df.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        fraction_where(F.col("sales") == 0).alias("zero_rate"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
