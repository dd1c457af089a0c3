"""Helpers for reading input tables from a data directory and writing named output tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import join_path
from shelfcast.session import enable_concurrent_writers


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"Required columns are missing from {source_name}: {', '.join(missing_cols)}"
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a Parquet file or directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of settings or results that needs no Python workers."""
    rows_json = F.lit(json.dumps(rows, default=str))
    parsed = F.from_json(rows_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return it read back from storage.

    Nothing else in ``output_dir`` is modified.
    """
    return _overwrite_parquet(df, join_path(output_dir, name), partition_by, "static")


def overwrite_partitions(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions of table ``name`` present in ``df``; return the full table."""
    return _overwrite_parquet(df, join_path(output_dir, name), partition_by, "dynamic")


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write the CSV table ``name`` with a header, overwriting any existing data."""
    df.write.mode("overwrite").csv(join_path(output_dir, name), header=True, escape='"')


def _overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    if partition_by:
        enable_concurrent_writers(df.sparkSession)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
