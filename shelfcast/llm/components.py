"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.scratch import materialize, materialize_with_metrics
from shelfcast.session import add_library_to_worker_path

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with the smallest id in its component.

    The graph is contracted through shuffles until at most ``max_task_links`` edges remain, which a
    single task then processes. Nothing is collected to the driver, and nodes may have any degree.
    """
    add_library_to_worker_path(edges_df.sparkSession)
    return _compute_components(edges_df, max_task_links, depth=0)


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the smallest id in each one's component, computed in memory."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _compute_components(
    edges_df: DataFrame, max_task_links: int, depth: int
) -> DataFrame:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df, metrics = materialize_with_metrics(
        canonical_df.filter("a != b").distinct(), n=F.count("*")
    )
    if metrics["n"] <= max_task_links:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _compute_partition_components, "node long, component long"
            )
        )

    # Map each node to the lowest-hash node among itself and its neighbours, salted per round.
    endpoints = F.array("a", "b")
    neighbours_df = edges_df.select(
        F.explode(endpoints).alias("node"), "a", "b"
    ).withColumn("to", F.explode(endpoints))
    representative = F.min_by("to", F.xxhash64("to", F.lit(depth)))
    mapping_df = materialize(
        neighbours_df.groupBy("node").agg(representative.alias("to"))
    )
    for endpoint in ("a", "b"):
        joined_df = join_lookup(
            edges_df, mapping_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("to", endpoint)

    contracted_df = _compute_components(edges_df, max_task_links, depth + 1).toDF(
        "to", "label"
    )
    labelled_df = join_lookup(mapping_df, contracted_df, ["to"])
    labelled_df = materialize(
        labelled_df.select("node", F.coalesce("label", "to").alias("label"))
    )
    min_node_df = labelled_df.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        join_lookup(labelled_df, min_node_df, ["label"]).select("node", "component")
    )


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, components = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
