"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, and downstream steps read it instead of recomputing from
the raw input.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.files import join_path, resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage so it can be reused."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A DataFrame written as Parquet to its own scratch directory and read back as ``rows``."""

    def __init__(self, df: DataFrame, prefix: str = "table") -> None:
        self._path = new_scratch_dir(df.sparkSession, prefix)
        df.write.parquet(self._path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's directory. ``rows`` must not be read afterwards."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.rows.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize an input-sized DataFrame as Parquet, which is a third the size of a checkpoint."""
    return ScratchTable(df).rows


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get
