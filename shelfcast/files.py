"""File system utilities that Spark's readers don't provide."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI in the format of Spark's ``_metadata.file_path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        resolve_hadoop_path(spark, fs.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path. Use instead of ``resolve_hadoop_path`` on executors."""
    if uri.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@"))
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
