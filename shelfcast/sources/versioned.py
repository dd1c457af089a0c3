"""Upserts and atomic overwrites on plain Parquet."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.files import join_path, is_write_committed, list_dir
from shelfcast.sources.tables import create_small_dataframe

_VERSION_DIR_PATTERN = re.compile(
    r"(?P<version>\d+)-(?P<kind>changes|snapshot)-[0-9a-f]+"
)

# Reads merge all upserts since the last snapshot. At this limit they are compacted into a new one.
_MAX_PENDING_UPSERTS = 50


class BucketSpec(NamedTuple):
    """Hash bucketing of rows by ``column`` into ``count`` directories."""

    column: str
    count: int

    def number(self) -> Column:
        """Return an expression for a row's bucket ID."""
        return F.pmod(F.xxhash64(self.column), F.lit(self.count))


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later upserts.

    Each write goes to a new directory and becomes visible only once Spark commits it, so an
    interrupted write leaves the table unchanged, and an upsert writes only the changed rows.
    Nothing is deleted: directories older than the last snapshot are left to a retention policy.

    Without ``keys``, the table is append-only and reads are a plain union. With ``buckets``,
    readers can prune the buckets they do not need; see ``within``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    buckets: BucketSpec | None = None
    open_buckets: Collection[int] | None = None

    def within(self, bucket_ids: Collection[int]) -> VersionedTable:
        """Return a view restricted to the given buckets. Use it only for reads."""
        return replace(self, open_buckets=bucket_ids)

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` if there are no commits."""
        return next((commit.version for commit in self._newest_first()), None)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. ``version`` defaults to the next version number."""
        self._write(df, "snapshot", version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent if the table has keys."""
        self._write(df, "changes", version)
        if self.keys and len(self._visible(None)[1]) >= _MAX_PENDING_UPSERTS:
            self.replace(self.read(), self.version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        snapshots, upserts = self._visible(version)
        if not (upserts and self.keys):
            return self._scan(snapshots + upserts).drop("_version")
        if not snapshots:
            return self._latest(upserts)
        snapshot_df = self._scan(snapshots).drop("_version")
        unchanged_df = snapshot_df.join(
            self._scan(upserts), list(self.keys), "left_anti"
        )
        return self._latest(upserts).unionByName(unchanged_df)

    def upserted_after(self, version: int) -> DataFrame:
        """Return the latest state of the rows upserted after ``version``."""
        newer_commits = takewhile(
            lambda commit: commit.version > version, self._newest_first()
        )
        return self._latest(
            [commit for commit in newer_commits if not commit.is_snapshot]
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        if version is None:
            latest_version = self.version
            version = 0 if latest_version is None else latest_version + 1
        fields = StructType.fromDDL(self.schema)
        columns = [F.col(field.name).cast(field.dataType) for field in fields]
        version_dir = join_path(self.path, f"{version:012d}-{kind}-{uuid.uuid4().hex}")
        df = df.select(*columns, F.lit(version).cast("long").alias("_version"))
        if self.buckets:
            df = df.withColumn("bucket", self.buckets.number()).hint(
                "rebalance", "bucket"
            )
        df.write.parquet(version_dir, partitionBy="bucket" if self.buckets else None)

    def _newest_first(self) -> Iterator[_Commit]:
        for name in reversed(list_dir(self.spark, self.path)):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            version_dir = join_path(self.path, name)
            if match and is_write_committed(self.spark, version_dir):
                yield _Commit(
                    int(match["version"]), match["kind"] == "snapshot", version_dir
                )

    def _visible(self, version: int | None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and its subsequent upserts as of ``version``."""
        upserts = []
        for commit in self._newest_first():
            if version is not None and commit.version > version:
                continue
            if commit.is_snapshot:
                return [commit], upserts
            upserts.append(commit)
        return [], upserts

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = [commit.path for commit in commits]
        if self.open_buckets is not None:
            bucket_dirs = {f"bucket={bucket_id}" for bucket_id in self.open_buckets}
            listings = ((path, list_dir(self.spark, path)) for path in paths)
            paths = [
                join_path(path, name)
                for path, names in listings
                for name in bucket_dirs & set(names)
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _latest(self, upserts: Sequence[_Commit]) -> DataFrame:
        df = self._scan(upserts)
        if self.keys and len(upserts) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            df = df.withColumn("_age", row_number).filter(F.col("_age") == 1)
        return df.drop("_version", "_age")


def get_or_create_settings(
    spark: SparkSession, path: str, proposed: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings stored at ``path``. The first call stores ``proposed`` permanently."""
    table = VersionedTable(spark, path, "settings map<string, string>")
    if table.version is not None:
        return table.read().first().settings
    table.replace(
        create_small_dataframe(spark, [{"settings": dict(proposed)}], table.schema)
    )
    return dict(proposed)
