"""Fit a gradient-boosted model with early stopping and truncate it to its best round."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.models.binning import compute_bin_edges
from shelfcast.models.block_boosting import CORES, MAX_BINS, boost
from shelfcast.models.settings import TreeSettings
from shelfcast.models.trees import BoostedModel, to_mllib_model
from shelfcast.scaling.scratch import get_shared_dir
from shelfcast.session import MAX_ROWWISE_FIT_ROWS, get_size_limit

VECTOR_COLUMN = "features"

# MLlib cannot add trees to a fitted model, so a long fit is preceded by a short trial that often
# triggers early stopping. If it does not, at most this fraction of the round budget is wasted.
_TRIAL_FRACTION = 0.25
_TRIAL_PATIENCE_MULTIPLIER = 10


@dataclass(frozen=True)
class FitResult:
    """A model truncated to its best round, with validation losses up to the stopping round."""

    model: BoostedModel
    settings: TreeSettings
    val_losses: Sequence[float]

    @property
    def kept_round(self) -> int:
        """The number of trees in the model."""
        return best_round(self.val_losses)


def feature_array(names: Sequence[str]) -> Column:
    """Assemble columns into an array of doubles, which is much cheaper to build than a vector."""
    cast_exprs = ", ".join(f"double(`{name}`)" for name in names)
    return F.expr(f"array({cast_exprs})").alias(VECTOR_COLUMN)


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble columns into the dense feature vector that the models expect."""
    return array_to_vector(feature_array(names)).alias(VECTOR_COLUMN)


def best_round(losses: Sequence[float]) -> int:
    """Return the first round (1-based) with the lowest loss."""
    return losses.index(min(losses)) + 1


def stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the first round (1-based) with no improvement for ``patience`` rounds, or None."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return index + 1
    return None


def fit_boosted(
    train: DataFrame,
    val: DataFrame,
    settings: TreeSettings,
    is_classifier: bool,
    n_rows: int | None = None,
    core_share: float = 1.0,
) -> FitResult:
    """Fit a model on ``features``, ``label`` and ``weight`` using log loss or absolute loss.

    MLlib's built-in early stopping triggers on the first round without improvement, so patience
    is applied here to the per-round validation loss. Pass ``n_rows`` to avoid counting ``train``.
    ``features`` may be vectors or arrays; arrays are much faster to read for large datasets. For
    concurrent fits, set ``core_share`` to this fit's share of the cluster to launch fewer tasks.
    """
    n_rows = train.count() if n_rows is None else n_rows
    # A checkpoint directory lets MLlib truncate the lineage, which grows with every tree.
    get_shared_dir(train.sparkSession)
    trial_rounds = min(
        int(settings.max_rounds * _TRIAL_FRACTION),
        _TRIAL_PATIENCE_MULTIPLIER * settings.patience,
    )
    trial_budgets = [trial_rounds] if trial_rounds >= 2 * settings.patience else []
    for budget in [*trial_budgets, settings.max_rounds]:
        model = _fit(
            train,
            n_rows,
            replace(settings, max_rounds=budget),
            is_classifier,
            core_share,
        )
        losses = _loss_by_round(model, _as_vectors(val))
        if stop_round := stopping_round(losses, settings.patience):
            break
    return FitResult(
        truncate_model(model, best_round(losses[:stop_round])),
        settings,
        losses[:stop_round],
    )


def with_score(features_df: DataFrame, model: BoostedModel, name: str) -> DataFrame:
    """Score ``features`` and add the prediction, or a classifier's probability of label 1."""
    if isinstance(model, GBTClassificationModel):
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.col("prediction")
    scored_df = model.transform(features_df).withColumn(name, score)
    return scored_df.drop("rawPrediction", "probability", "prediction")


def truncate_model(model: BoostedModel, n_trees: int) -> BoostedModel:
    """Keep the first ``n_trees`` trees, using a JVM constructor that PySpark does not expose."""
    if n_trees == model.getNumTrees:
        return model
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    args = [
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
        model.numFeatures,
    ]
    if isinstance(model, GBTClassificationModel):
        args.append(model.numClasses)
    return type(model)(getattr(jvm, java_model.getClass().getName())(model.uid, *args))


def _as_vectors(df: DataFrame) -> DataFrame:
    if isinstance(df.schema[VECTOR_COLUMN].dataType, ArrayType):
        return df.withColumn(VECTOR_COLUMN, array_to_vector(VECTOR_COLUMN))
    return df


def _fit(
    train: DataFrame,
    n_rows: int,
    settings: TreeSettings,
    is_classifier: bool,
    core_share: float,
) -> BoostedModel:
    """Fit with MLlib on small datasets and with block boosting on large ones.

    MLlib has lower task startup overhead, while block boosting has a much lower cost per row.
    """
    spark = train.sparkSession
    estimator = _estimator(settings, settings.max_rounds, is_classifier)
    if (
        n_rows <= get_size_limit(spark, MAX_ROWWISE_FIT_ROWS)
        or settings.max_bins > MAX_BINS
    ):
        return estimator.fit(_as_vectors(train))
    with CORES.together():
        edges = compute_bin_edges(train, n_rows, settings.max_bins, settings.seed)
    trees = boost(train, n_rows, edges, settings, is_classifier, core_share)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return to_mllib_model(spark, trees, edges, params, is_classifier)


def _estimator(
    settings: TreeSettings, budget: int, is_classifier: bool
) -> GBTClassifier | GBTRegressor:
    estimator_cls, loss = (
        (GBTClassifier, "logistic") if is_classifier else (GBTRegressor, "absolute")
    )
    return estimator_cls(
        lossType=loss,
        weightCol="weight",
        maxIter=budget,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxBins=settings.max_bins,
        seed=settings.seed,
    )


def _loss_by_round(model: BoostedModel, val: DataFrame) -> list[float]:
    if isinstance(model, GBTClassificationModel):
        # MLlib's logistic loss is twice the negative log-likelihood of the true label.
        return [loss / 2 for loss in model.evaluateEachIteration(val)]
    return list(model.evaluateEachIteration(val, "absolute"))
