"""Group documents from banded LSH signatures without enumerating every pair in a bucket.

1. Documents with equal digests are collapsed into one *node*, so exact duplicates add no more work.
2. Each node is verified against its most frequent bucket *leader* (the smallest node id in a
   bucket). This connects a group of near duplicates with one comparison per member.
3. Overlapping buckets that still span several components are merged into *areas*. An area's nodes
   are compared in tiles (pairs of blocks) of bounded size, each returning only enough edges to
   connect its matches. An area that needs several tiles is first split where no edge can cross.

No candidate is dropped, so the result is the same as verifying every pair in every bucket.
Band keys and contents always use shuffle joins. Lists of ids and digests may be broadcast.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.scaling.joins import shuffle_join_lookup, join_lookup, semi_join_keys
from shelfcast.scaling.scratch import materialize, materialize_as_table

BLOCK_WEIGHT = 500_000
_NODE_WEIGHT = 500


class SimilarityRule(Protocol):
    """Interface for generating and verifying near-duplicate candidates."""

    def signature(self, text: str) -> Column:
        """Return the content's ``size``, ``digest`` and ``bands``. A null digest never matches."""

    def content(self, text: str) -> Column:
        """Return the representation of the text used for verification."""

    def is_link(self, content: Column, other: Column) -> Column:
        """Return whether a candidate pair is a match."""

    def links_between(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare two blocks of nodes and return the row indices of the pairs that connect them."""

    def regroup(self, nodes: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` such that a path connects any two potentially similar nodes."""


def group_documents(
    docs: DataFrame, similarity: SimilarityRule, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` and ``component_id`` (the smallest connected id).

    Each task holds two blocks of nodes, each with a total content size of about ``block_weight``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = texts.select("doc_id", similarity.signature("text").alias("signature"))
    signatures = materialize_as_table(signatures.select("doc_id", "signature.*"))
    nodes = materialize_as_table(
        signatures.dropna(subset=["doc_id", "digest"])
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("n_copies"),
            F.first("bands").alias("bands"),
        )
    )
    components = _link_nodes(texts, nodes, similarity, block_weight)

    duplicates = nodes.filter("n_copies > 1").select("digest", "node")
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    doc_nodes = join_lookup(
        signatures.drop("bands"), duplicates, ["digest"]
    ).withColumn("node", node)
    return join_lookup(doc_nodes, components, ["node"]).select(
        "doc_id", "size", F.coalesce("component", "node").alias("component_id")
    )


def _link_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityRule, block_weight: int
) -> DataFrame:
    buckets = _find_shared_buckets(nodes)
    contents = _load_contents(
        texts, semi_join_keys(nodes, buckets.select("node").distinct()), similarity
    )
    components = connected_components(_link_to_leaders(buckets, contents, similarity))

    members = _find_unresolved_buckets(buckets, components, block_weight)
    oversized = members.filter("is_heavy").drop("is_heavy")
    members = members.filter("NOT is_heavy").drop("is_heavy")
    if not oversized.isEmpty():
        subareas = connected_components(
            similarity.regroup(_join_contents(oversized, contents))
        )
        members = members.unionByName(
            oversized.drop("area").join(subareas.toDF("node", "area"), "node")
        )
    tile_edges = _link_components_by_tile(members, contents, similarity, block_weight)
    return connected_components(components.toDF("a", "b").union(tile_edges))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``weight`` and ``leader`` for buckets with multiple nodes."""
    weight = (F.col("size") + _NODE_WEIGHT).alias("weight")
    entries = nodes.select("node", weight, F.explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.count("*").alias("count"),
    )
    shared = materialize_as_table(bucket_stats.filter("leader != last").drop("last"))
    joined = shuffle_join_lookup(
        entries, shared.drop("count"), ["bucket"], shared.drop("leader")
    )
    return materialize_as_table(joined.filter("leader IS NOT NULL"))


def _load_contents(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Re-read the texts of the few candidate nodes, to avoid storing every node's content."""
    sizes = candidates.select("node", "size")
    rows = join_lookup(texts.withColumnRenamed("doc_id", "node"), sizes, ["node"])
    rows = rows.filter("size IS NOT NULL").distinct()
    return materialize_as_table(
        rows.withColumn("content", similarity.content("text")).drop("text")
    )


def _join_contents(nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Inner-join ``contents`` with ``nodes``, keeping the columns of both."""
    flagged_nodes = nodes.withColumn("is_wanted", F.lit(True))
    return (
        join_lookup(contents, flagged_nodes, ["node"])
        .filter("is_wanted")
        .drop("is_wanted")
    )


def _link_to_leaders(
    buckets: DataFrame, contents: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    non_leaders = buckets.filter("node != leader").groupBy("node")
    pairs = materialize(
        non_leaders.agg(F.mode("leader", deterministic=True).alias("leader"))
    )
    leader_lookup = contents.select("node", "content").toDF("leader", "other")
    leaders = semi_join_keys(leader_lookup, pairs.select("leader").distinct())
    members = _join_contents(pairs, contents)
    candidates = shuffle_join_lookup(
        members, leaders, ["leader"], pairs.groupBy("leader").count()
    )
    matches = candidates.filter(similarity.is_link(F.col("content"), F.col("other")))
    return matches.select("node", "leader").toDF("a", "b")


def _find_unresolved_buckets(
    buckets: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Return the nodes of buckets that span multiple components, each with its ``area``."""
    labelled = join_lookup(buckets, components, ["node"])
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    is_split = F.min("component") != F.max("component")
    split_buckets = (
        labelled.groupBy("bucket").agg(is_split.alias("is_split")).filter("is_split")
    )
    unresolved = semi_join_keys(labelled, split_buckets.select("bucket"))

    areas = connected_components(unresolved.select("node", "leader").toDF("a", "b"))
    members = unresolved.select("node", "component", "weight").distinct()
    members = materialize(members.join(areas.toDF("node", "area"), "node"))
    area_flags = members.groupBy("area").agg(
        (F.sum("weight") > block_weight).alias("is_heavy")
    )
    return join_lookup(members, area_flags, ["area"])


def _link_components_by_tile(
    members: DataFrame,
    contents: DataFrame,
    similarity: SimilarityRule,
    block_weight: int,
) -> DataFrame:
    """Return edges between the components within each ``area``.

    An area that exceeds ``block_weight`` is partitioned into blocks. Its largest component by
    weight (the core) gets dedicated blocks, which are compared only with non-core blocks.
    """
    weights = members.groupBy("area", "component").agg(F.sum("weight").alias("weight"))
    total, largest = F.sum("weight"), F.max("weight")
    layouts = weights.groupBy("area").agg(
        F.when(total > block_weight, F.max_by("component", "weight")).alias("core"),
        F.ceil((total - largest) / block_weight).alias("n_outer"),
        F.when(total > block_weight, F.ceil(largest / block_weight))
        .otherwise(0)
        .alias("n_core"),
    )
    in_core = F.col("component").eqNullSafe(F.col("core"))
    node_hash = F.xxhash64("node")
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    block = F.when(in_core, n_outer + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + n_core)
    tiled = (
        _join_contents(
            join_lookup(members, layouts, ["area"]).filter(n_outer > 0), contents
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        a = b = np.empty(0, np.int64)
        if len(left) and len(right):
            left_idx, right_idx = similarity.links_between(left, right)
            a, b = local_connected_components(
                left["component"].to_numpy()[left_idx],
                right["component"].to_numpy()[right_idx],
            )
        return pa.table({"a": a, "b": b})

    return tiled.groupBy("area", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )
