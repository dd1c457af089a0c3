"""Gradient boosting for large datasets, matching MLlib's losses, splits and leaf values.

Each tree level takes one aggregation over cached blocks: tasks aggregate their rows into
histograms, and only the histograms are sent to the driver. Only the smaller of two sibling nodes
is aggregated, because the other can be derived by histogram subtraction from the parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.binning import (
    Block,
    build_binned_blocks,
    group_joint_features,
    take_rows,
)
from shelfcast.models.settings import TreeSettings
from shelfcast.models.trees import Node, Tree, find_leaf_indices
from shelfcast.session import (
    ReadWriteLock,
    expect_short_tasks,
    add_library_to_worker_path,
)

MAX_BINS = 256

# Blocks stay on the executor that caches them, and every tree level runs there. If concurrent fits
# occupied most cores, a single free core would cache every block, so caching takes this lock
# exclusively.
CORES = ReadWriteLock()

# Tasks are relaunched at every tree level, so use few tasks and size them to run in full waves.
_MIN_TASK_ROWS = 400_000
_MAX_TASK_ROWS = 4_000_000
_HISTOGRAMS_PER_MERGE = 64

# New trees are applied on the fly until they total this many nodes; then the scores are cached.
_MAX_PENDING_NODES = 360
_CACHES_PER_CHECKPOINT = 40

# Gains below _MIN_GAIN are rounding noise. Gains within the relative _GAIN_TOLERANCE are ties.
_MIN_GAIN, _GAIN_TOLERANCE = 1e-15, 1e-9

_ROWS, _WEIGHT, _TOTAL = _SUMS = range(3)


@dataclass(frozen=True)
class _RoundContext:
    """The state a task needs to build histograms from its blocks in one boosting round."""

    number: int
    pending: Sequence[tuple[Tree, float]]
    groups: Sequence[dict[int, int]]
    settings: TreeSettings
    is_classifier: bool
    class_weights: np.ndarray | None

    def histograms(
        self, tree: Tree, node_ids: Sequence[int], blocks: Iterable[Block]
    ) -> Iterator[np.ndarray]:
        """Yield one array of row count, weight and weighted target sums by node, feature and bin.

        Row counts and weighted targets are accumulated in one pass, as the real and imaginary
        parts of a complex number. Each node has one slot per target sign, which usually allows
        the weight sums to be derived. Only rows in ``node_ids`` are unpacked and scored.
        """
        expect_short_tasks()
        n_slots = 2 * len(node_ids)
        slot_by_node = np.full(max(len(tree), 1), n_slots)
        slot_by_node[node_ids] = range(0, n_slots, 2)
        sizes = [math.prod(group.values()) for group in self.groups]
        n_passes = 1 if self._weights_follow else 2
        joint_histograms = [
            np.zeros((n_passes, 2 * len(node_ids) * size), complex) for size in sizes
        ]
        cell_dtype = np.min_scalar_type(n_slots * max(sizes) - 1)
        for block in blocks:
            node_slots = find_leaf_indices(tree, block.bins, slot_by_node.tolist())
            row_mask = self._drawn(block, node_slots < n_slots)
            row_indices = None if row_mask.all() else np.flatnonzero(row_mask)
            bins = block.bins.at(row_indices)
            weight = block.weight.at(row_indices)
            score = _scores(take_rows(block.score, row_indices), bins, self.pending)
            target = self._targets(block.label.at(row_indices), score)
            slots = (take_rows(node_slots, row_indices) + ~np.signbit(target)).astype(
                cell_dtype
            )
            cell_indices = np.empty(len(slots), np.intp)
            increments = np.ones((n_passes, len(slots)), complex)
            increments.imag[0], increments.imag[1:] = weight * target, weight
            for group, histogram in zip(self.groups, joint_histograms, strict=True):
                cell_indices[:] = _cells(slots, bins, group)
                for pass_sums, pass_increments in zip(
                    histogram, increments, strict=True
                ):
                    np.add.at(pass_sums, cell_indices, pass_increments)
        yield self._three_sums(self._by_feature(joint_histograms, len(node_ids)))

    @property
    def _weights_follow(self) -> bool:
        """Whether weight sums can be derived: each class has one weight, or targets are 1 or -1."""
        return self.class_weights is not None if self.is_classifier else self.number > 0

    def _drawn(self, block: Block, row_mask: np.ndarray) -> np.ndarray:
        if self.settings.row_fraction == 1:
            return row_mask
        random = np.random.default_rng(
            [abs(self.settings.seed), self.number, *block.key]
        )
        return row_mask & (
            random.random(len(row_mask), np.float32) < self.settings.row_fraction
        )

    def _targets(self, label: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Return the label for the first tree, and the loss's negative gradient for later trees."""
        if self.is_classifier:
            label = 2 * label - 1
        if self.number == 0:
            return label
        if self.is_classifier:
            with np.errstate(over="ignore"):
                return 4 * label / (1 + np.exp(2 * label * score))
        return 1 - 2.0 * (label < score)

    def _by_feature(
        self, joint_histograms: Sequence[np.ndarray], n_nodes: int
    ) -> np.ndarray:
        """Marginalize joint histograms into sums by pass, node, feature, bin and target sign."""
        n_passes = len(joint_histograms[0])
        n_features = sum(map(len, self.groups))
        marginals = np.zeros(
            (n_passes, n_nodes, n_features, self.settings.max_bins, 2), complex
        )
        for group, histogram in zip(self.groups, joint_histograms, strict=True):
            for feature, n_bins in group.items():
                reshaped = histogram.reshape(n_passes, n_nodes, 2, n_bins, -1)
                marginals[:, :, feature, :n_bins] = reshaped.sum(axis=4).swapaxes(2, 3)
                histogram = reshaped.sum(axis=3)
        return marginals

    def _three_sums(self, sums_by_sign: np.ndarray) -> np.ndarray:
        counts = sums_by_sign[0].real
        target_sums = sums_by_sign[0].imag
        if not self._weights_follow:
            weight_sums = sums_by_sign[1].imag
        else:
            weight_sums = (
                counts * self.class_weights
                if self.is_classifier
                else np.abs(target_sums)
            )
        return np.stack(
            [sums[..., 0] + sums[..., 1] for sums in (counts, weight_sums, target_sums)]
        )


def can_saturate_cores(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a fit on ``n_rows`` rows is large enough to give every core a task."""
    return math.ceil(n_rows / _MIN_TASK_ROWS) >= spark.sparkContext.defaultParallelism


def boost(
    train: DataFrame,
    n_rows: int,
    edges: Sequence[np.ndarray],
    settings: TreeSettings,
    is_classifier: bool,
    core_share: float = 1.0,
) -> list[tuple[Tree, float]]:
    """Train ``settings.max_rounds`` trees on all of ``train`` and return (tree, weight) pairs.

    A smaller ``core_share`` assigns the same blocks to fewer tasks, so the trees do not change.
    """
    spark = train.sparkSession
    add_library_to_worker_path(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS))
    n_tasks = min(math.ceil(n_rows / _MIN_TASK_ROWS), n_waves * n_cores)
    blocks = build_binned_blocks(train.coalesce(n_tasks), edges).map(Block.packed)
    target_tasks = math.ceil(max(core_share * n_cores, n_rows / _MAX_TASK_ROWS))
    blocks = _repartition_round_robin(
        blocks, math.ceil(n_tasks / max(n_tasks // target_tasks, 1))
    )
    with CORES.together():
        # Fetching one block forces all rows to be binned, which takes far longer than caching them.
        blocks.map(lambda block: block.key).take(1)
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    groups = group_joint_features(edges)
    random = np.random.default_rng(abs(settings.seed))
    trees, pending_trees, cached_rdds, n_caches = [], [], [blocks], 0
    try:
        with CORES.alone():
            blocks.count()
            class_weights = _class_weights(blocks) if is_classifier else None
        for round_index in range(settings.max_rounds):
            if sum(len(tree) for tree, _ in pending_trees) >= _MAX_PENDING_NODES:
                n_caches += 1
                blocks = _update_scores(
                    blocks, pending_trees, n_caches % _CACHES_PER_CHECKPOINT == 0
                )
                pending_trees, cached_rdds = [], [*cached_rdds, blocks]
            this_round = _RoundContext(
                round_index,
                pending_trees,
                groups,
                settings,
                is_classifier,
                class_weights,
            )
            with CORES.together():
                tree = _grow(blocks, this_round, random)
            trees.append((tree, settings.learning_rate if round_index else 1.0))
            pending_trees = [*pending_trees, trees[-1]]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def _repartition_round_robin(blocks: RDD[Block], n_partitions: int) -> RDD[Block]:
    """Distribute blocks round-robin across partitions.

    Input files produce skewed partitions, and each tree level waits for the largest one.
    """
    keyed_blocks = blocks.keyBy(lambda block: block.key)
    return keyed_blocks.repartitionAndSortWithinPartitions(n_partitions, sum).values()


def _class_weights(blocks: RDD[Block]) -> np.ndarray | None:
    """Return the row weights for labels 0 and 1, or None unless each has exactly one weight."""

    def get_weight_bounds(block: Block) -> set[tuple[float, float]]:
        labels = block.label.at(None)
        row_weights = block.weight.at(None)
        by_label = {label: row_weights[labels == label] for label in block.label.values}
        return {
            (label, agg(weights))
            for label, weights in by_label.items()
            for agg in (np.min, np.max)
        }

    bounds = sorted(blocks.map(get_weight_bounds).fold(set(), set.union))
    return np.array(bounds)[:, 1] if [label for label, _ in bounds] == [0, 1] else None


def _cells(slots: np.ndarray, bins: np.ndarray, group: dict[int, int]) -> np.ndarray:
    """Compute each row's flat index in a group's histogram, using the narrow dtype of ``slots``."""
    cell_indices = slots.copy()
    for feature, n_bins in group.items():
        cell_indices *= n_bins
        cell_indices += bins[feature]
    return cell_indices


def _scores(
    score: np.ndarray, bins: np.ndarray, trees: Sequence[tuple[Tree, float]]
) -> np.ndarray:
    for tree, weight in trees:
        node_values = np.array([node.mean * weight for node in tree])
        score = score + node_values.take(find_leaf_indices(tree, bins))
    return score


def _update_scores(
    blocks: RDD[Block], trees: Sequence[tuple[Tree, float]], should_checkpoint: bool
) -> RDD[Block]:
    """Add the output of ``trees`` to the block scores. The result is cached on the next action."""
    updated_blocks = blocks.map(
        lambda block: block._replace(
            score=_scores(block.score, block.bins.at(None), trees)
        )
    )
    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if should_checkpoint:
        updated_blocks.checkpoint()
    return updated_blocks


def _grow(
    blocks: RDD[Block], this_round: _RoundContext, random: np.random.Generator
) -> Tree:
    settings, tree = this_round.settings, []
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1
    )

    def aggregate_histograms(node_ids: list[int]) -> dict[int, np.ndarray]:
        partial_sums = blocks.mapPartitions(
            partial(this_round.histograms, tree, node_ids)
        )
        return dict(
            zip(
                node_ids,
                partial_sums.treeReduce(np.add, reduce_depth).swapaxes(0, 1),
                strict=True,
            )
        )

    histograms = aggregate_histograms([0])
    tree.append(Node(*histograms[0][:, 0].sum(axis=1).tolist()))
    for depth in range(1, settings.max_depth + 1):
        splits = []
        for node_id, histogram in sorted(histograms.items()):
            if _try_split_node(tree, node_id, histogram, settings, random):
                children = sorted(
                    [len(tree) - 2, len(tree) - 1], key=lambda i: tree[i].rows
                )
                splits.append((histogram, *children))
        if not splits or depth == settings.max_depth:
            break
        histograms = aggregate_histograms([smaller for _, smaller, _ in splits])
        histograms |= {
            larger: parent - histograms[smaller] for parent, smaller, larger in splits
        }
    return tree


def _try_split_node(
    tree: Tree,
    number: int,
    histogram: np.ndarray,
    settings: TreeSettings,
    random: np.random.Generator,
) -> bool:
    """Apply the split with the largest variance reduction, choosing the first on a tie.

    Returns False if no valid split reduces the node's variance.
    """
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[_TOTAL] / left[_WEIGHT] - right[_TOTAL] / right[_WEIGHT]
        gains = left[_WEIGHT] * right[_WEIGHT] * (mean_diff / tree[number].weight) ** 2
    has_min_rows = np.minimum(left[_ROWS], right[_ROWS]) >= settings.min_leaf_rows
    gains[~(has_min_rows & np.isfinite(gains))] = 0
    gains[
        random.permutation(len(gains))[
            math.ceil(settings.feature_fraction * len(gains)) :
        ]
    ] = 0
    best_gain = float(gains.max())
    if best_gain <= _MIN_GAIN:
        return False
    node = tree[number]
    node.feature, node.last_bin = np.argwhere(
        gains >= best_gain * (1 - _GAIN_TOLERANCE)
    )[0].tolist()
    node.gain, node.left = best_gain, len(tree)
    tree.extend(
        Node(*side[:, node.feature, node.last_bin].tolist()) for side in (left, right)
    )
    return True
