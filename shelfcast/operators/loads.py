"""Line-level and file-level auditing of CSV export loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.branching import first_match
from shelfcast.operators.cleaning import (
    CLEAN_COLUMNS,
    with_rejection_reason,
    strip_text,
)
from shelfcast.scaling.joins import join_lookup
from shelfcast.scaling.scratch import materialize
from shelfcast.sources.exports import ENCODING

CLEAN, QUARANTINE = "clean", "quarantine"


def label_export_lines(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Return the exports' data lines with a rejection ``reason``, which is null for clean lines.

    ``bad_header`` and ``malformed`` take precedence over the reasons assigned during cleaning.
    """
    parse_errors = [
        (F.col("status") != "ok", "bad_header"),
        (~F.col("is_record"), "malformed"),
    ]
    labelled = with_rejection_reason(lines.filter(F.col("line_no") > 1), day_first)
    return labelled.withColumn(
        "reason", first_match(parse_errors, otherwise=F.col("reason"))
    )


def with_outcome(labelled: DataFrame) -> DataFrame:
    """Prepare labelled lines for a single table partitioned by ``outcome``.

    One write then commits the clean and quarantined lines together. Only quarantined lines
    keep their raw text.
    """
    is_clean = F.col("reason").isNull()
    return strip_text(labelled).select(
        "file_name",
        "line_no",
        *CLEAN_COLUMNS,
        "sale_date",
        "reason",
        F.when(~is_clean, F.col("text")).alias("text"),
        F.when(is_clean, CLEAN).otherwise(QUARANTINE).alias("outcome"),
    )


def loaded_lines(outcomes: DataFrame) -> DataFrame:
    """Return a load's clean lines with their source file name and line number."""
    clean = outcomes.filter(F.col("outcome") == CLEAN)
    return clean.select("file_name", "line_no", *CLEAN_COLUMNS, "sale_date")


def get_quarantined_lines(outcomes: DataFrame) -> DataFrame:
    """Return a load's quarantined lines with their raw text and rejection reason."""
    quarantined = outcomes.filter(F.col("outcome") == QUARANTINE)
    return quarantined.select("file_name", "line_no", "reason", "text")


def audit_exports(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Report each file's status, line counts by outcome, and the date range of its clean lines."""
    is_data = F.col("line_no") > 1
    is_record = F.col("is_record")
    is_clean = F.col("reason").isNull()
    clean_sale_date = F.when(is_clean, F.col("sale_date"))
    return (
        with_rejection_reason(lines, day_first)
        .groupBy("file_name", "status")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~is_record).alias("malformed_lines"),
            F.count_if(is_record & ~is_clean).alias("dropped_lines"),
            F.count_if(is_clean).alias("clean_lines"),
            F.min(clean_sale_date).alias("first_date"),
            F.max(clean_sale_date).alias("last_date"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find exports with data lines that are byte-identical to an earlier ``first_file_name``.

    A load double-counts their sales. Only digests are shuffled, and each duplicate is joined only
    to the earliest file with the same digest.
    """
    has_data_line = F.decode("payload", ENCODING).rlike(r"\n[^\r\n]")
    digests = materialize(
        files.filter(has_data_line).select(
            "file_name", "arrived_at", F.sha2("payload", 256).alias("digest")
        )
    )
    earliest = F.min(F.struct("arrived_at", "file_name"))
    originals = (
        digests.groupBy("digest")
        .agg(
            earliest["file_name"].alias("first_file_name"),
            earliest["arrived_at"].alias("first_arrived_at"),
            F.count("*").alias("times_sent"),
        )
        .filter(F.col("times_sent") > 1)
    )
    joined = join_lookup(digests, originals, ["digest"])
    return joined.filter(F.col("file_name") != F.col("first_file_name")).drop("digest")
