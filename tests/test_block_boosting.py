"""Tests that block-wise boosting for large datasets matches MLlib's row-wise fit."""

from __future__ import annotations

import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from shelfcast.models import block_boosting
from shelfcast.models.binning import (
    Block,
    DictionaryEncodedColumn,
    PackedBins,
    compute_bin_edges,
    build_binned_blocks,
)
from shelfcast.models.boosting import feature_vector, fit_boosted, with_score
from shelfcast.models.settings import TreeSettings
from shelfcast.models.trees import Node, find_leaf_indices
from shelfcast.session import (
    MAX_ROWWISE_FIT_ROWS,
    add_library_to_worker_path,
    run_concurrently,
)
from tests.building import session_settings, collect_sorted_tuples

TREE_SETTINGS = TreeSettings(4, learning_rate=0.3, max_depth=3, min_leaf_rows=30)


def make_training_data(spark, is_classifier: bool):
    features = {
        "x": F.rand(1),
        "y": F.greatest(F.randn(12), F.lit(0.0)),
        "weekday": F.col("id") % 7,
        "constant": F.lit(1),
    }
    df = spark.range(1500, numPartitions=2).withColumns(features)
    target = F.col("x") + F.col("y") * (F.col("weekday") - 3) / 4 + F.randn(23) / 3
    label = (target > 0.5).cast("double") if is_classifier else target
    weight = (F.rand(34) + 0.5).alias("weight")
    return df.select("id", feature_vector(list(features)), label.alias("label"), weight)


def fit_in_blocks(df, settings: TreeSettings, is_classifier: bool):
    row_limit_override = session_settings(
        df.sparkSession, {MAX_ROWWISE_FIT_ROWS: "1000"}
    )
    with row_limit_override, pytest.MonkeyPatch.context() as patch:
        patch.setattr(Estimator, "fit", lambda *_: pytest.fail("fitted row by row"))
        return fit_boosted(df, df, settings, is_classifier)


def collect_scores(df, fit) -> list[tuple]:
    return collect_sorted_tuples(with_score(df, fit.model, "score"), "id", "score")


@pytest.mark.parametrize("is_classifier", [True, False])
def test_block_fit_matches_mllib_scores_losses_and_importances(
    spark, monkeypatch, is_classifier
):
    monkeypatch.setattr(block_boosting, "_MAX_PENDING_NODES", 16)
    monkeypatch.setattr(block_boosting, "_CACHES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(block_boosting, "_MIN_TASK_ROWS", 500)
    df = make_training_data(spark, is_classifier)
    expected = fit_boosted(df, df, TREE_SETTINGS, is_classifier)
    fit = fit_in_blocks(df, TREE_SETTINGS, is_classifier)
    assert fit.val_losses == pytest.approx(expected.val_losses, rel=1e-9)
    np.testing.assert_allclose(
        collect_scores(df, fit), collect_scores(df, expected), atol=1e-9
    )
    importances = (
        result.model.featureImportances.toArray() for result in (fit, expected)
    )
    np.testing.assert_allclose(*importances, atol=1e-9)


def test_block_subsampling_is_deterministic_and_respects_row_fraction(spark, tmp_path):
    df = make_training_data(spark, is_classifier=False)
    subsample_settings = replace(
        TREE_SETTINGS, max_rounds=2, row_fraction=0.8, feature_fraction=0.7
    )
    first_fit, second_fit = (
        fit_in_blocks(df, subsample_settings, is_classifier=False) for _ in range(2)
    )
    assert collect_scores(df, first_fit) == collect_scores(df, second_fit)

    first_fit.model.save(str(tmp_path / "model"))
    nodes = (
        spark.read.parquet(str(tmp_path / "model" / "data"))
        .select("nodeData.*")
        .collect()
    )
    assert all(1140 < node.rawCount < 1260 for node in nodes if node.id == 0)
    assert min(node.rawCount for node in nodes) >= subsample_settings.min_leaf_rows


def test_concurrent_deep_tree_fits_match_mllib_losses(spark):
    deep_settings = replace(TREE_SETTINGS, max_rounds=2, max_depth=7, min_leaf_rows=5)
    dfs = {
        is_classifier: make_training_data(spark, is_classifier)
        for is_classifier in (True, False)
    }
    fit_tasks = {
        kind: partial(fit_boosted, dfs[kind], dfs[kind], deep_settings, kind)
        for kind in dfs
    }
    expected = run_concurrently(spark, fit_tasks)
    row_limit_override = session_settings(spark, {MAX_ROWWISE_FIT_ROWS: "1000"})
    with row_limit_override, pytest.MonkeyPatch.context() as patch:
        patch.setattr(Estimator, "fit", lambda *_: pytest.fail("fitted row by row"))
        for kind, fit in run_concurrently(spark, fit_tasks).items():
            assert fit.val_losses == pytest.approx(expected[kind].val_losses, rel=1e-9)


def test_block_fit_detects_class_weights_and_matches_mllib(spark, monkeypatch):
    recorded_weights = []
    original_grow = block_boosting._grow

    def spy_grow(blocks, round_context, rng):
        recorded_weights.append(round_context.class_weights.tolist())
        return original_grow(blocks, round_context, rng)

    monkeypatch.setattr(block_boosting, "_grow", spy_grow)
    df = make_training_data(spark, is_classifier=True).withColumn(
        "weight", 1 + 1.5 * F.col("label")
    )
    expected = fit_boosted(df, df, TREE_SETTINGS, True)
    fit = fit_in_blocks(df, TREE_SETTINGS, True)
    assert recorded_weights == [[1, 2.5]] * TREE_SETTINGS.max_rounds
    np.testing.assert_allclose(
        collect_scores(df, fit), collect_scores(df, expected), atol=1e-9
    )


def test_blocks_encode_low_cardinality_labels_and_weights_in_one_byte_each(spark):
    df = make_training_data(spark, is_classifier=True).withColumn("weight", F.lit(1.0))
    add_library_to_worker_path(spark)
    blocks = build_binned_blocks(df, compute_bin_edges(df, 1500, 32, seed=1)).collect()
    bin_bytes = 4
    label_and_weight_bytes = 2
    score_bytes = 8
    assert (
        len(pickle.dumps(blocks)) // 1500
        == bin_bytes + label_and_weight_bytes + score_bytes
    )


def test_leaf_indices_do_not_overflow_uint8():
    tree = []
    for last_bin in range(200):
        tree += [
            Node(0, 0, 0, feature=0, last_bin=last_bin, left=len(tree) + 1),
            Node(0, 0, 0),
        ]
    bins = np.arange(203, dtype=np.uint8)[None]
    assert find_leaf_indices([*tree, Node(0, 0, 0)], bins).tolist() == [
        *range(1, 400, 2),
        400,
        400,
        400,
    ]


@pytest.mark.parametrize(
    ("sizes", "n_bytes"), [([32] * 6 + [2, 1, 2], 4), ([3, 256, 256], 4), ([1], 2)]
)
def test_bit_packed_bins_are_compact_and_lossless(sizes, n_bytes):
    bins = (
        np.random.default_rng(1)
        .integers(sizes, size=(5000, len(sizes)))
        .T.astype(np.uint8)
    )
    packed = PackedBins.of(bins)
    assert packed.words.nbytes == 5000 * n_bytes
    np.testing.assert_array_equal(packed.at(None), bins)
    np.testing.assert_array_equal(
        [packed[feature] for feature in range(len(sizes))], bins
    )
    for row_indices in (np.arange(3, 5000, 7), np.arange(0)):
        np.testing.assert_array_equal(packed.at(row_indices), bins[:, row_indices])


@pytest.mark.parametrize(("n_nodes", "n_bytes"), [(2, 2), (16, 2), (17, 4)])
def test_histogram_cell_indices_use_smallest_sufficient_dtype(
    monkeypatch, n_nodes, n_bytes
):
    item_sizes = set()
    original_cells = block_boosting._cells

    def spy_cells(*args):
        item_sizes.add((cell_indices := original_cells(*args)).itemsize)
        return cell_indices

    monkeypatch.setattr(block_boosting, "_cells", spy_cells)
    tree = []
    for last_bin in range(n_nodes - 1):
        tree += [
            Node(0, 0, 0, feature=0, last_bin=last_bin, left=len(tree) + 1),
            Node(0, 0, 0),
        ]
    tree.append(Node(0, 0, 0))
    leaf_indices = [i for i, node in enumerate(tree) if not node.is_split]
    bins = np.indices((32, 32, 2), np.uint8).reshape(3, -1)
    ones = DictionaryEncodedColumn.of(np.ones(2048))
    block = Block((0, 0), bins, ones, ones, np.zeros(2048)).packed()
    round_context = block_boosting._RoundContext(
        0, [], [{0: 32, 1: 32, 2: 2}], TREE_SETTINGS, False, None
    )
    (histograms,) = round_context.histograms(tree, leaf_indices, [block])

    expected = np.zeros((n_nodes, 3, 32))
    np.add.at(
        expected, (np.minimum(bins[0], n_nodes - 1), np.arange(3)[:, None], bins), 1
    )
    np.testing.assert_array_equal(histograms, [expected] * 3)
    assert item_sizes == {n_bytes}
