"""Skew-aware joins against lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfcast.scaling.scratch import materialize, materialize_with_metrics
from shelfcast.session import (
    MAX_BROADCAST_BYTES,
    get_shuffle_partitions,
    get_size_limit,
)

_WORD_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with one row per key onto ``rows``.

    The lookup is broadcast if its estimated size is within ``spark.shelfcast.maxBroadcastBytes``.
    Otherwise a shuffle join is used, with hot keys salted. Hot keys are detected from
    ``key_counts`` (the join keys and a ``count``), required for streaming and optional for batch.
    """
    materialized, metrics = materialize_with_metrics(
        lookup, n_bytes=F.sum(_estimate_row_bytes(lookup))
    )
    if (metrics["n_bytes"] or 0) <= get_size_limit(
        rows.sparkSession, MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(materialized), list(keys), "left")
    return shuffle_join_lookup(rows, materialized, keys, key_counts)


def shuffle_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_lookup``, but always shuffle. Use for lookups that grow with the input."""
    if key_counts is None:
        key_counts = rows.groupBy(*keys).count()
    return _salted_join(rows, lookup, keys, _find_skewed_keys(key_counts, keys))


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` using ``join_lookup``. ``keys`` must be distinct."""
    joined = join_lookup(rows, keys.withColumn("_matches", F.lit(True)), keys.columns)
    return joined.filter("_matches").drop("_matches")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    fixed_bytes = F.lit(2 * _WORD_BYTES * len(rows.columns)).cast("long")
    return sum(
        (
            _estimate_variable_bytes(F.col(field.name), field.dataType)
            for field in rows.schema
        ),
        fixed_bytes,
    )


def _estimate_variable_bytes(value: Column, kind: DataType) -> Column:
    """Recursively estimate a value's size in bytes, excluding its fixed-width slot."""
    size = zero = F.lit(0).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, StructType):
        for field in kind:
            size += _WORD_BYTES + _estimate_variable_bytes(
                value[field.name], field.dataType
            )
    elif isinstance(kind, MapType):
        size = _estimate_variable_bytes(F.map_keys(value), ArrayType(kind.keyType))
        size += _estimate_variable_bytes(F.map_values(value), ArrayType(kind.valueType))
    elif isinstance(kind, ArrayType):
        size = F.array_size(value).cast("long") * _WORD_BYTES
        if isinstance(kind.elementType, _VARIABLE_WIDTH):
            size = F.aggregate(
                value,
                size,
                lambda acc, x: acc + _estimate_variable_bytes(x, kind.elementType),
            )
    return F.coalesce(size, zero)


def _find_skewed_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than an average partition, and their salt counts.

    There are always fewer such keys than shuffle partitions.
    """
    counts, metrics = materialize_with_metrics(key_counts, n_rows=F.sum("count"))
    rows_per_partition = (metrics["n_rows"] or 1) / get_shuffle_partitions(
        counts.sparkSession
    )
    salt_counts = counts.select(
        *keys, F.ceil(F.col("count") / rows_per_partition).alias("_n_salts")
    )
    return materialize(salt_counts.filter(F.col("_n_salts") > 1))


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), list(keys), "left")
        return joined.withColumn("_salt", salt).drop("_n_salts")

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_rows = add_salt(rows, F.spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")
