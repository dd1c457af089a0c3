"""Regression trees over binned features, and their conversion into an MLlib model."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.files import join_path
from shelfcast.models.binning import PackedBins
from shelfcast.scaling.scratch import new_scratch_dir
from shelfcast.sources.tables import create_small_dataframe

BoostedModel = GBTClassificationModel | GBTRegressionModel

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class Node:
    """A node's row count, weight sum, weighted target sum and optional split.

    Rows whose ``feature`` bin is at most ``last_bin`` go to node ``left``, the rest to ``left + 1``.
    """

    rows: float
    weight: float
    total: float
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int = -1

    @property
    def is_split(self) -> bool:
        """Whether the node has children."""
        return self.left >= 0

    @property
    def mean(self) -> float:
        """The node's prediction: the weighted mean of its targets."""
        return self.total / self.weight if self.weight else 0.0


# The root is at index 0, and every node precedes its children.
Tree = list[Node]


def find_leaf_indices(
    tree: Tree, bins: np.ndarray | PackedBins, node_codes: Sequence[int] | None = None
) -> np.ndarray:
    """Return the leaf index for each row of a block, or that leaf's entry in ``node_codes``.

    Each split selects between its subtrees' results using vectorized arithmetic on byte columns.
    """
    node_codes = range(len(tree)) if node_codes is None else node_codes
    dtype = np.min_scalar_type(max(node_codes)).type
    return np.full(
        bins.shape[1],
        _traverse_subtree(tree, 0, bins, [dtype(code) for code in node_codes]),
    )


def _traverse_subtree(
    tree: Tree,
    node_id: int,
    bins: np.ndarray | PackedBins,
    node_codes: Sequence[np.integer],
) -> np.ndarray | np.integer:
    if not tree or not (node := tree[node_id]).is_split:
        return node_codes[node_id]
    left_codes = _traverse_subtree(tree, node.left, bins, node_codes)
    result = left_codes ^ _traverse_subtree(tree, node.left + 1, bins, node_codes)
    result *= (bins[node.feature] > node.last_bin).view(np.uint8)
    result ^= left_codes
    return result


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[tuple[Tree, float]],
    bin_edges: Sequence[np.ndarray],
    params: Mapping[str, object],
    is_classifier: bool,
) -> BoostedModel:
    """Write weighted trees and ``params`` in MLlib's persistence format and load the model."""
    model_cls = GBTClassificationModel if is_classifier else GBTRegressionModel
    model_dir = new_scratch_dir(spark, "trees")

    def serialize_metadata(
        class_name: str, param_map: Mapping[str, object], **extra: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"gbt_{uuid.uuid4().hex[:12]}",
            "paramMap": dict(param_map),
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra)

    class_name = (
        f"{model_cls.__module__.removeprefix('pyspark.ml.')}.{model_cls.__name__}"
    )
    model_metadata = serialize_metadata(
        class_name, params, numFeatures=len(bin_edges), numTrees=len(trees)
    )
    create_small_dataframe(
        spark, [{"value": model_metadata}], "value string"
    ).write.text(join_path(model_dir, "metadata"))

    tree_class_name = "regression.DecisionTreeRegressionModel"
    tree_metadata = [
        {
            "treeID": tree_id,
            "metadata": serialize_metadata(tree_class_name, {}),
            "weights": weight,
        }
        for tree_id, (_, weight) in enumerate(trees)
    ]
    writer = create_small_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write
    writer.parquet(join_path(model_dir, "treesMetadata"))

    nodes = [
        {"treeID": tree_id, "nodeData": _serialize_node(node_id, node, bin_edges)}
        for tree_id, (tree, _) in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    schema = StructType.fromDDL(_NODE_SCHEMA)
    nodes_df = spark.createDataFrame(
        pa.Table.from_pylist(nodes, to_arrow_schema(schema)), schema
    )
    nodes_df.coalesce(1).write.parquet(join_path(model_dir, "data"))
    return model_cls.load(model_dir)


def _serialize_node(
    node_id: int, node: Node, bin_edges: Sequence[np.ndarray]
) -> dict[str, object]:
    threshold = [float(bin_edges[node.feature][node.last_bin])] if node.is_split else []
    # Node variance is not tracked, since neither predictions nor feature importances use it.
    return {
        "id": node_id,
        "prediction": node.mean,
        "impurity": np.nan,
        "impurityStats": [node.weight, node.total, np.nan],
        "rawCount": int(node.rows),
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.left + 1 if node.is_split else -1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        },
    }
