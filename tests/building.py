"""Helpers for building test inputs and inspecting results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.models.settings import STANDARD_SETTINGS
from shelfcast.operators.sales import SalesHistory
from shelfcast.options import RunOptions

LINE_SCHEMA = (
    "invoice_no string, sku string, description string, quantity double, invoice_date string, "
    "unit_price double, customer_id string, country string"
)
FEED_SCHEMA = f"line_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}"
FORECAST_SCHEMA = (
    "run_id string, sku string, sale_date date, sales double, predicted double, baseline double, "
    "unit_price double"
)
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# For tests of the training pipeline that do not depend on model accuracy.
TINY_TREE_SETTINGS = {
    name: replace(config, max_rounds=2, max_depth=2)
    for name, config in STANDARD_SETTINGS.items()
}
TINY_RUN_OPTIONS = RunOptions(settings=TINY_TREE_SETTINGS)


def day(offset: int) -> date:
    """Return the date ``offset`` days after day 0, which is Monday, 6 January 2020."""
    return date(2020, 1, 6) + timedelta(days=offset)


def make_invoice_line(**overrides) -> tuple:
    """Build a raw invoice line from valid defaults with ``overrides`` applied."""
    defaults = {
        "invoice_no": "1001",
        "sku": "A",
        "description": "MUG",
        "quantity": 1.0,
        "invoice_date": "2020-01-06",
        "unit_price": 2.0,
        "customer_id": "007",
        "country": "Averland",
    }
    return tuple((defaults | overrides).values())


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_sales_history(
    spark: SparkSession,
    sales: Mapping[str, Sequence[float]],
    prices: Mapping[str, Sequence[float]] | None = None,
    min_sale_days: int = 1,
) -> SalesHistory:
    """Build a history from each SKU's daily sales, starting at day 0. Prices default to 2."""
    rows = [
        (sku, day(offset), float(units), float(prices[sku][offset]) if prices else 2.0)
        for sku, series in sales.items()
        for offset, units in enumerate(series)
        if units
    ]
    daily_df = make_df(
        spark, rows, "sku string, sale_date date, sales double, unit_price double"
    )
    return SalesHistory.from_daily(daily_df, min_sale_days)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_sku_series(df: DataFrame, sku: str, column: str) -> list:
    """Collect the values of ``column`` for one SKU in date order."""
    return [
        value
        for _, value in collect_sorted_tuples(
            df.filter(df.sku == sku), "sale_date", column
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame just before it is written or checkpointed."""
    plans = []
    write = ClassicDataFrame.write.fget
    checkpoint = ClassicDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "write", property(lambda df: write(record_plan(df)))
        )
        patch.setattr(
            ClassicDataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        yield plans


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
