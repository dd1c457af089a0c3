"""Tests that per-task memory usage stays bounded as tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast import session
from shelfcast.operators.accuracy import clean_forecasts
from shelfcast.session import compute_task_count
from shelfcast.sources.tables import write_table
from tests.building import (
    FORECAST_SCHEMA,
    day,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def fresh(spark):
    """Return a new SparkSession whose configuration is isolated from other tests."""
    return spark.newSession()


def find_write_plan(spark, output_dir) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    return next(
        plan for plan in plans if "InsertIntoHadoop" in plan and str(output_dir) in plan
    )


@pytest.mark.parametrize("n_rows", [10**7, 10**8, 10**10])
def test_task_count_limits_rows_per_task_to_one_million(spark, n_rows):
    assert n_rows / compute_task_count(spark, n_rows) <= 10**6


def test_low_cardinality_partitioned_write_skips_sort(fresh, tmp_path):
    df = fresh.range(30, numPartitions=2).withColumn("split", F.col("id") % 3)
    stored_df = write_table(df, str(tmp_path), "sets", ["split"])
    assert ") Sort" not in find_write_plan(fresh, tmp_path / "sets")
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(df)


def test_forecast_deduplication_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "_MAX_TASK_ROWS", 20)
    rows = [
        ("run", sku, day(offset), 1.0, 2.0, 3.0, None)
        for sku in ("A", None)
        for offset in range(25)
    ]
    deduplicated_df = clean_forecasts(make_df(spark, rows * 2, FORECAST_SCHEMA))
    assert (
        "Aggregate" not in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    )
    assert deduplicated_df.rdd.getNumPartitions() == 5
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        make_df(spark, rows, FORECAST_SCHEMA)
    )
