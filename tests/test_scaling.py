"""Tests that quantiles, ranks and lookup joins are exact under both plans and handle key skew."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.scaling.joins import shuffle_join_lookup, join_lookup
from shelfcast.scaling.quantiles import (
    aggregate_with_median,
    compute_exact_quantiles,
    with_quantiles,
)
from shelfcast.scaling.ranking import top_n_per_group, with_rank
from shelfcast.session import MAX_BROADCAST_BYTES
from tests.building import (
    make_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)

QUANTILES = {"lowest": 0.0, "third": 0.33, "median": 0.5, "cap": 0.99, "highest": 1.0}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_weighted_quantiles_match_numpy_on_repeated_values(spark, either_plan):
    rng = random.Random(1)
    rows = [("hot", rng.uniform(-5, 5), rng.randint(1, 4)) for _ in range(2000)]
    rows += [("ties", float(rng.randrange(3)), 1) for _ in range(100)]
    rows += [("single", 7.0, 1), ("single", None, 9), ("only nulls", None, 1)]
    df = make_df(spark, rows, "key string, value double, times int")

    quantiles_df = compute_exact_quantiles(
        df, ["key"], F.col("value"), QUANTILES, F.col("times")
    )

    quantiles_by_key = {
        key: quantiles for key, *quantiles in collect_sorted_tuples(quantiles_df)
    }
    assert set(quantiles_by_key) == {"hot", "ties", "single"}
    for key, quantiles in quantiles_by_key.items():
        repeated_values = [
            v
            for k, v, weight in rows
            if k == key and v is not None
            for _ in range(weight)
        ]
        assert quantiles == pytest.approx(
            np.quantile(repeated_values, list(QUANTILES.values()))
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_quantiles_adds_quantile_and_preserves_all_rows(spark, either_plan, keys):
    df = make_df(
        spark, [("A", v) for v in (1.0, 2.0, 3.0, 100.0, None)], "key string, v double"
    )
    result_df = with_quantiles(df, keys, F.col("v"), {"cap": 0.99})
    assert [cap for (cap,) in collect_sorted_tuples(result_df, "cap")] == pytest.approx(
        [97.09] * 5
    )


def test_median_of_empty_input_is_null(spark, either_plan):
    empty_df = make_df(spark, [], "v double")
    totals = aggregate_with_median(
        empty_df, [], [F.count("*").alias("n")], F.col("v"), "median"
    )
    assert collect_sorted_tuples(totals) == [(0, None)]


def test_ranks_all_rows_and_distributes_skewed_group_with_ties(spark):
    rows = [("hot", f"{i:05}", float(i % 3 > 0)) for i in range(6000)]
    rows += [(f"small {i % 5}", str(i), float(i)) for i in range(40)]
    scores = make_df(spark, rows, "run string, sku string, score double")
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(scores, ["run"], [F.desc("score"), F.col("sku")], "rank")
        assert largest_partition_fraction(ranked_df) < 0.6

    rank_by_run, expected = Counter(), []
    for run, sku, _ in sorted(rows, key=lambda row: (-row[2], row[1])):
        rank_by_run[run] += 1
        expected.append((run, sku, rank_by_run[run]))
    assert collect_sorted_tuples(ranked_df, "run", "sku", "rank") == sorted(expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("run", F.col("id") % 2)
    top_df = top_n_per_group(df, ["run"], [F.desc("id")], 2, "rank")
    assert collect_sorted_tuples(top_df, "run", "rank", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    df = make_df(spark, [("A",)], "key string")
    with session_settings(spark, {MAX_BROADCAST_BYTES: "1000"}):
        small_join, large_join = (
            join_lookup(
                df,
                make_df(spark, [("A", "x" * size)], "key string, note string"),
                ["key"],
            )
            for size in (10, 2000)
        )
    assert "SortMergeJoin" not in get_physical_plan(small_join)
    assert "SortMergeJoin" in get_physical_plan(large_join)


@pytest.mark.parametrize(
    "note", ["binary({})", "array({})", "struct({})", "map(1, array(struct({})))"]
)
def test_binary_and_nested_values_count_towards_broadcast_limit(spark, note):
    df = spark.range(3)
    with session_settings(spark, {MAX_BROADCAST_BYTES: "1000"}):
        small_join, large_join = (
            join_lookup(
                df, df.selectExpr("id", f"{note.format(value_expr)} AS note"), ["id"]
            )
            for value_expr in ("nullif('x', 'x')", "repeat('x', 400)")
        )
    assert "SortMergeJoin" not in get_physical_plan(small_join)
    assert "SortMergeJoin" in get_physical_plan(large_join)


def test_shuffle_join_does_not_broadcast_small_lookup(spark):
    joined_df = shuffle_join_lookup(
        spark.range(3), spark.range(2).withColumn("found", F.lit(1)), ["id"]
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [(0, 1), (1, 1), (2, None)]


def test_large_lookup_join_distributes_identical_hot_key_rows(spark, beyond_limits):
    join_key = F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(5000, numPartitions=16).select(join_key.alias("key"))
    lookup_df = make_df(
        spark, [("hot", 1), ("10", 2), ("unused", 3)], "key string, found int"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert largest_partition_fraction(joined_df) < 0.5
    assert collect_sorted_tuples(joined_df.groupBy("found").count()) == [
        (None, 499),
        (1, 4500),
        (2, 1),
    ]
