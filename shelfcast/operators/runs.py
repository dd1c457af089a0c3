"""Build run records from forecasts, upsert them, and compare runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.branching import first_match
from shelfcast.functions.numeric import settled
from shelfcast.operators.accuracy import (
    BASELINE,
    MODEL,
    MODEL_NONZERO,
    abs_error,
    zero_rate_aggs,
)
from shelfcast.operators.splits import Holdout

# Maps each logged error metric name to its (label, column) in ``forecast_metrics``.
_ERROR_METRICS = {
    "mae": (MODEL, "mae"),
    "rmse": (MODEL, "rmse"),
    "wape": (MODEL, "wape"),
    "median_ae": (MODEL, "med_ae"),
    "mae_improvement_pct": (MODEL, "mae_improvement_pct"),
    "baseline_mae": (BASELINE, "mae"),
    "mae_nonzero": (MODEL_NONZERO, "mae"),
    "wape_nonzero": (MODEL_NONZERO, "wape"),
}
_OTHER_METRICS = (
    "pred_zero_rate",
    "actual_zero_rate",
    "sku_wape_median",
    "sku_wape_mean",
)


def _to_key_value_array(values: Mapping[str, Column]) -> Column:
    pairs = [
        F.struct(F.lit(name).alias("name"), values[name].alias("value"))
        for name in values
    ]
    return F.array(*pairs)


def build_run_results(
    forecasts: DataFrame,
    errors: DataFrame,
    sku_summary: DataFrame,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Return the ``params`` and rounded ``metrics`` derivable from each run's test forecasts.

    ``errors`` and ``sku_summary`` are their ``forecast_metrics`` and ``summarize_sku_wape`` output.
    """
    error_aggs = [
        F.max(F.when(F.col("label") == label, F.col(column))).alias(name)
        for name, (label, column) in _ERROR_METRICS.items()
    ]
    test_cutoff = F.date_sub(F.min("sale_date"), 1)
    params = {
        "n_skus": F.count_distinct("sku"),
        "test_cutoff": test_cutoff,
        "val_cutoff": F.date_sub(test_cutoff, holdout.val_days),
    }
    run_summary = forecasts.groupBy("run_id").agg(
        _to_key_value_array(
            {name: value.cast("string") for name, value in params.items()}
        ).alias("params"),
        *zero_rate_aggs(),
    )
    metrics = {
        name: F.round(name, 2 if name.endswith("_pct") else 4)
        for name in (*_ERROR_METRICS, *_OTHER_METRICS)
    }
    return (
        errors.groupBy("run_id")
        .agg(*error_aggs)
        .join(run_summary.hint("merge"), "run_id")
        .join(sku_summary.hint("merge"), "run_id")
        .select("run_id", "params", _to_key_value_array(metrics).alias("metrics"))
    )


def upsert_run_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``existing`` and return only the records of the runs in ``updates``.

    Parameters and metrics replace all existing entries of the same name, artifacts are appended,
    and everything else is kept. ``updates`` may omit any column except ``run_id``. For new runs,
    ``started_at`` defaults to the current time.
    """
    new = updates.to(existing.schema).alias("new")
    old = existing.alias("old")

    def array_or_empty(column: str) -> Column:
        return F.coalesce(column, F.array())

    def merge_entries(column: str) -> Column:
        new_entries = F.col(f"new.{column}")

        def is_retained(entry: Column) -> Column:
            return ~F.array_contains(new_entries["name"], entry["name"]).eqNullSafe(
                True
            )

        merged = F.concat(
            F.filter(array_or_empty(f"old.{column}"), is_retained), new_entries
        )
        return F.coalesce(merged, f"old.{column}").alias(column)

    old_artifacts = array_or_empty("old.artifacts")
    artifacts = F.concat(old_artifacts, F.array_except("new.artifacts", old_artifacts))
    return new.join(old, "run_id", "left").select(
        "run_id",
        F.coalesce("old.run_name", "new.run_name").alias("run_name"),
        F.coalesce("old.started_at", "new.started_at", F.localtimestamp()).alias(
            "started_at"
        ),
        merge_entries("params"),
        merge_entries("metrics"),
        F.coalesce(artifacts, "old.artifacts").alias("artifacts"),
    )


def explode_run_metrics(records: DataFrame) -> DataFrame:
    """Return one row per run and metric name, keeping the last entry for duplicate names."""
    return (
        records.select("run_id", F.posexplode("metrics").alias("position", "entry"))
        .filter(F.col("entry.name").isNotNull())
        .groupBy("run_id", F.col("entry.name").alias("metric"))
        .agg(F.max_by("entry.value", "position").alias("metric_value"))
    )


def get_latest_run_ids(
    forecasts: DataFrame, records: DataFrame, count: int
) -> list[str]:
    """Return the IDs of the latest ``count`` tracked runs that have forecasts, oldest first."""
    with_forecasts = records.join(
        forecasts.select("run_id").distinct(), "run_id", "left_semi"
    )
    sorted_runs = with_forecasts.orderBy(F.desc("started_at"), F.desc("run_id")).select(
        "run_id"
    )
    return [row.run_id for row in reversed(sorted_runs.take(count))]


def compare_runs(
    forecasts: DataFrame, old_run_id: str | None, new_run_id: str | None
) -> DataFrame:
    """Compare two runs' MAE per SKU over the days that both runs forecast."""
    run_id = F.col("run_id")
    old_mae = settled(F.col("old_mae"))
    new_mae = settled(F.col("new_mae"))
    shared_days = (
        forecasts.filter(run_id.isin(old_run_id, new_run_id))
        .groupBy("sku", "sale_date")
        .agg(
            F.max(F.when(run_id == old_run_id, abs_error())).alias("old_error"),
            F.max(F.when(run_id == new_run_id, abs_error())).alias("new_error"),
        )
        .dropna(subset=["old_error", "new_error"])
    )
    sku_errors = shared_days.groupBy("sku").agg(
        F.lit(old_run_id).cast("string").alias("old_run_id"),
        F.lit(new_run_id).cast("string").alias("new_run_id"),
        F.count("*").alias("n_days"),
        F.avg("old_error").alias("old_mae"),
        F.avg("new_error").alias("new_mae"),
    )
    winner = first_match(
        [(new_mae < old_mae, "new"), (old_mae < new_mae, "old")], "tie"
    )
    return sku_errors.withColumn("winner", winner)


def compare_latest_runs(forecasts: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the latest run with the previous one; return no rows with fewer than two runs."""
    run_ids = get_latest_run_ids(forecasts, records, 2)
    old_run_id, new_run_id = run_ids if len(run_ids) == 2 else (None, None)
    return compare_runs(forecasts, old_run_id, new_run_id)
