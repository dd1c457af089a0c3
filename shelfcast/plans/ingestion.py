"""Queries that ingest, clean and audit invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.ingest import Load, ingest_exports, store_clean_lines
from shelfcast.operators import cleaning
from shelfcast.operators.dates import audit_date_formats
from shelfcast.operators.loads import audit_exports, find_duplicate_files
from shelfcast.plans.inputs import read_sales
from shelfcast.scaling.scratch import new_scratch_dir
from shelfcast.sources.exports import to_typed_records, parse_payloads
from shelfcast.sources.tables import read_invoice_lines, read_table, write_table


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(read_table(spark, data_dir, "invoice_files"))


def _load_exports(spark: SparkSession, data_dir: str) -> Load:
    return ingest_exports(
        _read_export_lines(spark, data_dir), new_scratch_dir(spark, "load")
    )


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CSV export lines into typed records, resolving columns by header name."""
    return to_typed_records(_read_export_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's header status and its malformed, dropped and clean line counts."""
    return audit_exports(_read_export_lines(spark, data_dir))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the clean lines with their source file and line number."""
    return _load_exports(spark, data_dir).lines.drop("sale_date")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return quarantined lines with raw text and rejection reason."""
    return _load_exports(spark, data_dir).quarantine


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV exports that duplicate an earlier file under a new name and are double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "invoice_files"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales lines, with trimmed strings and parsed timestamps."""
    clean_df = store_clean_lines(
        read_invoice_lines(spark, data_dir), new_scratch_dir(spark, "clean")
    )
    return clean_df.select(*cleaning.CLEAN_COLUMNS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw invoice lines that are not valid sales, with their rejection reason."""
    rejected_df = cleaning.get_rejected_lines(read_invoice_lines(spark, data_dir))
    return write_table(rejected_df, new_scratch_dir(spark, "rejected"), "quarantine")


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines removed by cleaning, and the remaining days, SKUs and countries."""
    return cleaning.profile_load(
        cleaning.with_rejection_reason(read_invoice_lines(spark, data_dir))
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoice date formats and count the dates with ambiguous day/month order."""
    return audit_date_formats(read_invoice_lines(spark, data_dir))


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean lines and estimate distinct SKUs, invoices and countries, monthly and overall."""
    return cleaning.estimate_monthly_profile(read_sales(spark, data_dir))
