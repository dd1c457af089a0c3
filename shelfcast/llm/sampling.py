"""Deterministic, size-bounded sampling of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_N_HASH_BUCKETS = 1 << 52


def bounded_sample(
    df: DataFrame, limit: int, seed: int = 0, n_rows: int | None = None
) -> DataFrame:
    """Sample up to ``limit`` distinct rows, ordered by a seeded hash of their values.

    A plain top-k would collect ``limit`` rows from every task, so a hash prefilter first reduces
    the input to about ``2 * limit`` rows in total. This requires the row count; pass ``n_rows`` if
    it is cheaper to obtain than calling ``count()``.
    """
    fraction = min(1, 2 * limit / max(df.count() if n_rows is None else n_rows, 1))
    bucket = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(_N_HASH_BUCKETS))
    return (
        df.filter(bucket < int(fraction * _N_HASH_BUCKETS))
        .distinct()
        .orderBy(bucket)
        .limit(limit)
    )
