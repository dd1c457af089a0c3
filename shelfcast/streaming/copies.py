"""Stream deduplication.

A row may arrive over a year late and its duplicate later still, so there is no watermark and late
data is never dropped. The deduplication state therefore grows without bound and should be kept in
the RocksDB state store that ``get_session`` configures.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key."""
    return deduplicate_within_batches(df, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Unlike a batch job, a stream does no map-side deduplication before the shuffle, so a repeatedly
    resent row would otherwise become a hot key and overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(keys).append_column("_row", np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
