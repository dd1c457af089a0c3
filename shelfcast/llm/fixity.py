"""Fixity audits of web archive replicas using Merkle trees.

One tree is built per file and replica. Records are the leaves, and each internal node covers a
fixed byte range, so corresponding nodes cover the same part of the file in every replica. Matching
roots mean identical files. When roots differ, only the children of mismatched nodes are compared,
and only the mismatched records are re-read to determine which replica is at fault.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.blocks import map_batches
from shelfcast.llm.warc import hash_records, open_archive, parse_record
from shelfcast.scaling.joins import semi_join_keys
from shelfcast.scaling.scratch import materialize, materialize_as_table


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as ``levels``, ordered from the leaf records to the roots.

    Every level has ``replica``, ``archive``, ``offset`` and ``digest`` columns. A node at level
    ``i + 1`` covers ``widths[i]`` bytes starting at its offset.
    """

    levels: Sequence[DataFrame]
    widths: Sequence[int]


class FixityAudit(NamedTuple):
    """Audit result: one ``roots`` row per file and replica, one ``faults`` row per bad record."""

    roots: DataFrame
    faults: DataFrame


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 64 << 10,
    fanout: int = 16,
) -> FixityAudit:
    """Compare WARC files across replica directories, matching them by relative path.

    ``roots`` has ``archive``, ``replica``, ``root_sha256`` (null if the file is missing or empty),
    ``n_records`` and ``roots_agree``. ``faults`` has ``archive``, ``replica``, ``offset``,
    ``length`` and ``fault``, which is one of:

    - ``corrupt``: the record fails its own checksums;
    - ``altered``: the record is valid, but more replicas have a different valid version;
    - ``disputed``: an equal number of replicas have a different valid version;
    - ``unexpected``: most replicas have no record starting at this offset;
    - ``missing``: this replica has no record at an offset where at least half the replicas do,
      and at least one of those records is valid.

    Inserted or deleted bytes shift all later records in the file, so those are reported as faults
    too. Corruption shared by all replicas is not detected. Empty directories give empty DataFrames.
    """
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas")
    forest = build_forest(hash_records(spark, replicas), range_bytes, fanout)
    mismatched_records = find_mismatched_records(forest, len(replicas))
    return FixityAudit(
        _compare_roots(forest, list(replicas)),
        _classify_faults(mismatched_records, list(replicas)),
    )


def build_forest(records: DataFrame, range_bytes: int, fanout: int) -> MerkleForest:
    """Build Merkle trees over ranges of ``range_bytes``, merging ``fanout`` ranges per parent.

    A node with a single child inherits that child's digest, so a root does not depend on the size
    of the other files in the forest.
    """
    if range_bytes < 1 or fanout < 2:
        raise ValueError(
            "A tree needs ranges of at least one byte and a fanout of at least two"
        )
    levels = [materialize_as_table(records).withColumn("n_records", F.lit(1))]
    max_offset = levels[0].agg(F.max("offset")).first()[0] or 0
    widths = [range_bytes]
    while widths[-1] <= max_offset:
        widths.append(widths[-1] * fanout)

    children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    serialized_children = F.transform(
        children, lambda child: F.concat_ws(":", child.offset, F.hex(child.digest))
    )
    combined_digest = F.unhex(F.sha2(F.array_join(serialized_children, ","), 256))
    for width in widths:
        digest = F.when(F.size(children) == 1, children[0]["digest"]).otherwise(
            combined_digest
        )
        nodes = levels[-1].groupBy(
            "replica", "archive", _range_start(width).alias("start")
        )
        nodes = nodes.agg(digest.alias("digest"), F.sum("n_records").alias("n_records"))
        levels.append(materialize(nodes.withColumnRenamed("start", "offset")))
    return MerkleForest(levels, widths)


def find_mismatched_records(forest: MerkleForest, n_replicas: int) -> DataFrame:
    """Return the records at offsets where the replicas differ."""
    nodes = forest.levels[-1]
    for level, width in zip(forest.levels[-2::-1], reversed(forest.widths)):
        mismatched_parents = _filter_mismatched_nodes(
            nodes, n_replicas
        ).withColumnRenamed("offset", "parent")
        nodes = semi_join_keys(
            level.withColumn("parent", _range_start(width)), mismatched_parents
        )
    return semi_join_keys(nodes, _filter_mismatched_nodes(nodes, n_replicas))


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _filter_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    is_mismatched = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    comparisons = nodes.groupBy("archive", "offset").agg(is_mismatched.alias("differs"))
    return comparisons.filter("differs").drop("differs")


def _fill_missing_replicas(
    df: DataFrame, keys: Sequence[str], replicas: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each replica that has no row for a key."""
    values = F.struct(*(name for name in df.columns if name not in (*keys, "replica")))
    values_by_replica = F.map_from_entries(
        F.collect_list(F.struct("replica", values))
    ).alias("held")
    exploded = (
        df.groupBy(*keys)
        .agg(values_by_replica)
        .withColumn("replica", F.explode(F.lit(replicas)))
    )
    return exploded.withColumn("own", F.col("held")[F.col("replica")]).select(
        *keys, "replica", "own.*"
    )


def _compare_roots(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    n_matching = F.count("digest").over(Window.partitionBy("archive", "digest"))
    return _fill_missing_replicas(forest.levels[-1], ["archive"], replicas).select(
        "archive",
        "replica",
        F.lower(F.hex("digest")).alias("root_sha256"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        (n_matching == len(replicas)).alias("roots_agree"),
    )


def _classify_faults(
    mismatched_records: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    records = mismatched_records.select(
        "archive", "offset", "replica", "length", "digest", "uri"
    )
    validated = map_batches(
        records,
        _validate_records,
        f"{records.drop('uri').schema.toDDL()}, sound boolean",
    )

    offset_window = Window.partitionBy("archive", "offset")
    is_valid = F.col("sound")
    votes = F.count_if(is_valid).over(Window.partitionBy("archive", "offset", "digest"))
    replica_votes = _fill_missing_replicas(validated, ["archive", "offset"], replicas)
    replica_votes = replica_votes.withColumn("votes", votes).withColumn(
        "most_votes", F.max("votes").over(offset_window)
    )
    has_most_votes = F.col("votes") == F.col("most_votes")
    is_expected = 2 * F.count("digest").over(offset_window) >= len(replicas)
    fault = (
        F.when(is_valid.isNull(), F.when(is_expected & ~has_most_votes, "missing"))
        .when(~is_valid, "corrupt")
        .when(~is_expected, "unexpected")
        .when(~has_most_votes, "altered")
        .when(
            F.count_if(has_most_votes).over(offset_window) > F.col("votes"), "disputed"
        )
    )
    faults = replica_votes.select(
        "archive", "replica", "offset", "length", fault.alias("fault")
    )
    return faults.filter("fault IS NOT NULL")


def _validate_records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    is_valid = []
    for uri, records in groupby(batch.to_pylist(), key=lambda record: record["uri"]):
        with open_archive(uri) as file:
            is_valid += [
                _is_valid_record(file.read_at(record["length"], record["offset"]))
                for record in records
            ]
    yield batch.drop_columns("uri").append_column(
        "sound", pa.array(is_valid, pa.bool_())
    )


def _is_valid_record(raw_record: bytes) -> bool:
    try:
        parse_record(raw_record)
    except ValueError:
        return False
    return True
