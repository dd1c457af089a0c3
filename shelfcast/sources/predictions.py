"""CSV export of forecasts for planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelfcast.files import join_path
from shelfcast.session import enable_concurrent_writers

PREDICTIONS_TABLE = "predictions"
RUN_PREDICTIONS_TABLE = "predictions_by_run"

_FILE_SCHEMA = (
    "StockCode string, date date, sales double, predicted double, abs_error double"
)

# Use standard CSV quoting so that any SKU round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so limit the size of each file.
_ROWS_PER_FILE = 1_000_000


def write_predictions(forecasts_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the predictions with one run's forecasts and return them read back from storage."""
    path = join_path(output_dir, PREDICTIONS_TABLE)
    _build_csv_writer(forecasts_df).csv(path)
    return _read_predictions(forecasts_df.sparkSession, path)


def export_runs(forecasts_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite only the ``run_id`` partitions in ``forecasts_df``, then read back all runs."""
    path = join_path(output_dir, RUN_PREDICTIONS_TABLE)
    enable_concurrent_writers(forecasts_df.sparkSession)
    _build_csv_writer(forecasts_df, "run_id").option(
        "partitionOverwriteMode", "dynamic"
    ).csv(path)
    return _read_predictions(forecasts_df.sparkSession, path, "run_id")


def _build_csv_writer(forecasts_df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    output_df = forecasts_df.select(
        F.col("sku").alias("StockCode"),
        F.col("sale_date").alias("date"),
        "sales",
        "predicted",
        F.abs(F.col("sales") - F.col("predicted")).alias("abs_error"),
        *partition_cols,
    )
    writer = output_df.write.mode("overwrite").partitionBy(*partition_cols)
    return writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)


def _read_predictions(
    spark: SparkSession, path: str, *partition_cols: str
) -> DataFrame:
    schema = ", ".join([_FILE_SCHEMA, *[f"{name} string" for name in partition_cols]])
    raw_df = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
    renamed_df = raw_df.withColumnsRenamed({"StockCode": "sku", "date": "sale_date"})
    # Keys are never null, so restore the empty strings that the CSV reader parses as null.
    filled_df = renamed_df.fillna("", ["sku", *partition_cols])
    return filled_df.select(
        *partition_cols, "sku", "sale_date", "sales", "predicted", "abs_error"
    )
