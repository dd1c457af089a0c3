"""Row filters, labels and sample weights for each stage of the forecaster.

Each SKU-day has one of three sales levels: no sales, low volume or high volume. Stage 1 classifies
zero vs. nonzero sales, stage 2 classifies low vs. high volume, and stages 3a and 3b predict units
sold on high- and low-volume days. Rows are selected by actual sales, so the stages can be trained
concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.blend import LOW_VOLUME_UNITS
from shelfcast.functions.branching import first_match
from shelfcast.functions.numeric import settled
from shelfcast.operators.splits import TRAIN, VAL, only

NO_SALES, LOW_VOLUME, HIGH_VOLUME = ALL_LEVELS = (0, 1, 2)


class EmptyStageError(ValueError):
    """Raised when a stage has no training rows or no validation rows."""


def sales_level(low_threshold: float) -> Column:
    """Return each row's sales level: ``NO_SALES``, ``LOW_VOLUME`` or ``HIGH_VOLUME``."""
    sales = F.col("sales")
    levels = [(sales <= 0, NO_SALES), (settled(sales) <= low_threshold, LOW_VOLUME)]
    return first_match(levels, otherwise=HIGH_VOLUME)


@dataclass(frozen=True)
class LevelCounts:
    """Training and validation row counts per sales level, with the low-volume threshold.

    ``fitted_rows`` is the total training row count across concurrently fitted models, if known.
    """

    by_split_and_level: Mapping[tuple[str, int], int]
    low_threshold: float
    fitted_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, low_threshold: float) -> LevelCounts:
        """Count rows by ``split`` and ``sales`` level, collecting at most six counts."""
        counts = (
            only(df, TRAIN, VAL).groupBy("split", sales_level(low_threshold)).count()
        )
        return cls(
            {(split, level): n for split, level, n in counts.collect()}, low_threshold
        )

    def rows(self, split: str, levels: Sequence[int] = ALL_LEVELS) -> int:
        """Return the split's row count across the given levels."""
        return sum(self.by_split_and_level.get((split, level), 0) for level in levels)


@dataclass(frozen=True)
class Stage:
    """A learning task on the rows whose sales level is in ``levels``.

    The stage is a classifier if ``positive_levels`` is set, otherwise a regressor of units sold.
    """

    name: str
    levels: tuple[int, ...]
    positive_levels: tuple[int, ...] = ()
    log_scale: bool = False

    @property
    def is_classifier(self) -> bool:
        """Whether the stage predicts a probability rather than units sold."""
        return bool(self.positive_levels)

    def covers(self, low_threshold: float) -> Column:
        """Return a predicate that selects the stage's rows."""
        return sales_level(low_threshold).isin(*self.levels)

    def label(self, low_threshold: float) -> Column:
        """Return the stage's label expression."""
        if self.is_classifier:
            return sales_level(low_threshold).isin(*self.positive_levels).cast("double")
        return F.log1p("sales") if self.log_scale else F.col("sales")

    def weight(self, counts: LevelCounts) -> Column:
        """Return sample weights that balance classes or upweight high-volume SKUs in training."""
        return F.when(F.col("split") == TRAIN, self._train_weight(counts)).otherwise(
            1.0
        )

    def require_rows(self, counts: LevelCounts) -> None:
        """Raise ``EmptyStageError`` if the stage's training or validation split is empty."""
        for split in (TRAIN, VAL):
            if not counts.rows(split, self.levels):
                raise EmptyStageError(f"{self.name} has no {split} rows")

    def _train_weight(self, counts: LevelCounts) -> Column:
        if not self.is_classifier:
            return F.log1p("sku_avg_volume") if self.log_scale else F.lit(1.0)
        n_positive = counts.rows(TRAIN, self.positive_levels)
        n_negative = counts.rows(TRAIN, self.levels) - n_positive
        is_positive = self.label(counts.low_threshold) == 1
        class_count = F.when(is_positive, float(n_positive)).otherwise(
            float(n_negative)
        )
        return F.try_divide(F.lit(float(max(n_positive, n_negative))), class_count)


NONZERO_CLASSIFIER_STAGE = Stage(
    "stage1", ALL_LEVELS, positive_levels=(LOW_VOLUME, HIGH_VOLUME)
)
VOLUME_CLASSIFIER_STAGE = Stage(
    "stage2", (LOW_VOLUME, HIGH_VOLUME), positive_levels=(HIGH_VOLUME,)
)
HIGH_VOLUME_REGRESSOR_STAGE = Stage("stage3a", (HIGH_VOLUME,), log_scale=True)
LOW_VOLUME_REGRESSOR_STAGE = Stage("stage3b", (LOW_VOLUME,))
STAGES = (
    NONZERO_CLASSIFIER_STAGE,
    VOLUME_CLASSIFIER_STAGE,
    HIGH_VOLUME_REGRESSOR_STAGE,
    LOW_VOLUME_REGRESSOR_STAGE,
)


@dataclass(frozen=True)
class ModelRole:
    """A model's stage and the name of its score column."""

    stage: Stage
    score: str

    def mean_loss(self, low_threshold: float) -> Column:
        """Return an aggregate for the unweighted mean log loss or MAE on the stage's rows."""
        abs_error = F.abs(self.stage.label(low_threshold) - F.col(self.score))
        loss = -F.log1p(-abs_error) if self.stage.is_classifier else abs_error
        return F.avg(F.when(self.stage.covers(low_threshold), loss))


MODEL_ROLES = {
    "stage1": ModelRole(NONZERO_CLASSIFIER_STAGE, "prob_nz"),
    "stage2": ModelRole(VOLUME_CLASSIFIER_STAGE, "prob_hi"),
    "stage3a_a": ModelRole(HIGH_VOLUME_REGRESSOR_STAGE, "hi_a"),
    "stage3a_b": ModelRole(HIGH_VOLUME_REGRESSOR_STAGE, "hi_b"),
    "stage3b": ModelRole(LOW_VOLUME_REGRESSOR_STAGE, "lo"),
}


def build_stage_training_sets(
    df: DataFrame, low_threshold: float = LOW_VOLUME_UNITS
) -> DataFrame:
    """Return a labelled, weighted row for each stage and training or validation SKU-day it covers.

    ``df`` must have ``split``, ``sales`` and ``sku_avg_volume``, and is scanned twice.
    """
    counts = LevelCounts.of(df, low_threshold)
    examples = [
        F.struct(
            stage.covers(low_threshold).alias("is_covered"),
            F.lit(stage.name).alias("stage"),
            stage.label(low_threshold).alias("label"),
            stage.weight(counts).alias("weight"),
        )
        for stage in STAGES
    ]
    return (
        only(df, TRAIN, VAL)
        .select("sku", "sale_date", "split", F.inline(F.array(*examples)))
        .filter("is_covered")
        .select("stage", "sku", "sale_date", "split", "label", "weight")
    )
