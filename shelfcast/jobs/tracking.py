"""Run tracking: a table of each run's parameters, metrics and artifact paths."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.files import join_path
from shelfcast.operators.accuracy import (
    forecast_metrics,
    aggregate_sku_totals,
    summarize_sku_wape,
)
from shelfcast.operators.runs import upsert_run_records, build_run_results
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, run_name string, started_at timestamp_ntz, "
    "params array<struct<name: string, value: string>>, "
    "metrics array<struct<name: string, value: double>>, artifacts array<string>"
)


def new_run_id() -> str:
    """Generate a random 32-character hexadecimal run ID."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class RunUpdate:
    """An update to a run record. Omit ``run_id`` to create a new run."""

    run_name: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    artifacts: Sequence[str] = ()
    run_id: str = field(default_factory=new_run_id)

    def as_record(self) -> dict[str, object]:
        """Convert the update to a dict compatible with ``RUN_SCHEMA``."""
        return {
            "run_id": self.run_id,
            "run_name": self.run_name,
            "params": [
                {"name": name, "value": str(value)}
                for name, value in self.params.items()
            ],
            "metrics": [
                {"name": name, "value": value} for name, value in self.metrics.items()
            ],
            "artifacts": list(self.artifacts),
        }


class RunLog:
    """Run records stored under an output directory, keyed by ``run_id``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = VersionedTable(
            spark, join_path(output_dir, "runs"), RUN_SCHEMA, ["run_id"]
        )

    def read(self) -> DataFrame:
        """Return all run records."""
        return self._table.read()

    def params_and_metrics(
        self, run_id: str
    ) -> tuple[dict[str, str], dict[str, float | None]]:
        """Return a run's parameters and metrics, keeping the last value for duplicate names."""
        records = self.read()
        record = records.filter(records.run_id == run_id).first()
        if record is None:
            raise KeyError(f"No run {run_id} is recorded")
        return dict(record.params or ()), dict(record.metrics or ())

    def start_from(self, records: DataFrame) -> None:
        """Seed the log with existing records, unless it has already been initialized."""
        if self._table.version is None:
            self._table.replace(records)

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which has one row per run and may contain a subset of the columns."""
        self._table.upsert(upsert_run_records(self.read(), updates))

    def note(self, *updates: RunUpdate) -> None:
        """Upsert ``RunUpdate`` objects. Each must have a distinct ``run_id``."""
        self.merge(
            create_small_dataframe(
                self._table.spark,
                [update.as_record() for update in updates],
                RUN_SCHEMA,
            )
        )


def record_results(forecasts: DataFrame, run_log: RunLog) -> None:
    """Evaluate every run in stored ``forecasts`` and merge the results into its record."""
    evaluation = run_concurrently(
        forecasts.sparkSession,
        {
            "errors": partial(forecast_metrics, forecasts),
            "sku_summary": partial(summarize_sku_wape, aggregate_sku_totals(forecasts)),
        },
    )
    run_log.merge(build_run_results(forecasts, **evaluation))


def format_metrics(metrics: Mapping[str, object]) -> str:
    """Format metrics as comma-separated ``name=value`` pairs for logging."""
    return ", ".join(f"{name}={value}" for name, value in metrics.items())


@contextmanager
def tolerating_tracking_failure() -> Iterator[None]:
    """Log and suppress tracking errors so the run can still produce its forecasts."""
    try:
        yield
    except Exception:
        log.warning("The run could not be recorded", exc_info=True)
