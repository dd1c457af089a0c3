"""Validate, clean and profile raw invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.branching import all_of, first_match
from shelfcast.functions.numeric import is_positive
from shelfcast.functions.text import strip
from shelfcast.operators.dates import with_invoice_time
from shelfcast.sources.tables import require_columns

REQUIRED_COLUMNS = ("invoice_no", "sku", "quantity", "invoice_date", "unit_price")
CLEAN_COLUMNS = (
    "invoice_no",
    "sku",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

_STRIPPED_COLUMNS = ("invoice_no", "sku", "description", "country")
_CANCELLATION_PREFIX = "C"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _validation_rules() -> dict[str, Column]:
    """Return the predicates a sale must satisfy, keyed by rejection reason in priority order."""
    invoice_no = strip(F.col("invoice_no").cast("string"))
    return {
        "missing_sku": strip(F.col("sku").cast("string")) != "",
        "bad_date": F.col("sale_date").isNotNull(),
        "cancellation": ~invoice_no.startswith(_CANCELLATION_PREFIX).eqNullSafe(True),
        "bad_quantity": is_positive(F.col("quantity")),
        "bad_price": is_positive(F.col("unit_price")),
    }


def _parse_dates(raw_df: DataFrame, day_first: bool) -> DataFrame:
    require_columns(raw_df, REQUIRED_COLUMNS, "the invoice lines")
    return with_invoice_time(raw_df, day_first)


def strip_text(lines: DataFrame) -> DataFrame:
    """Trim the invoice number, SKU, description and country columns, where present."""
    text_cols = [name for name in lines.columns if name in _STRIPPED_COLUMNS]
    return lines.withColumns(
        {name: strip(F.col(name).cast("string")) for name in text_cols}
    )


def with_rejection_reason(raw_df: DataFrame, day_first: bool = True) -> DataFrame:
    """Add ``sale_date``, ``invoice_ts`` and the rejection ``reason`` (null for valid lines)."""
    failures = [
        (~rule.eqNullSafe(True), reason) for reason, rule in _validation_rules().items()
    ]
    return _parse_dates(raw_df, day_first).withColumn("reason", first_match(failures))


def clean_lines(raw_df: DataFrame, day_first: bool = True) -> DataFrame:
    """Return valid sales with trimmed text and parsed ``sale_date`` and ``invoice_ts``.

    A valid sale has a SKU, a parseable date and a finite, positive quantity and price, and is not
    a cancellation. Identical lines are separate sales and are not deduplicated. Other columns pass
    through, and streaming DataFrames are supported.
    """
    valid_df = _parse_dates(raw_df, day_first).filter(
        all_of(_validation_rules().values())
    )
    return strip_text(valid_df).drop("invoice_date")


def get_rejected_lines(raw_df: DataFrame, day_first: bool = True) -> DataFrame:
    """Return rejected lines with their original values and the first matching ``reason``."""
    labelled_df = with_rejection_reason(raw_df, day_first)
    return labelled_df.filter(F.col("reason").isNotNull()).select(
        *raw_df.columns, "reason"
    )


def load_count_aggs() -> list[Column]:
    """Return aggregates for raw, clean and removed row counts and the clean date range.

    Apply them to the output of ``with_rejection_reason``.
    """
    is_clean = F.col("reason").isNull()
    clean_date = F.when(is_clean, F.col("sale_date"))
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count("reason").alias("removed_rows"),
        F.min(clean_date).alias("first_date"),
        F.max(clean_date).alias("last_date"),
    ]


def profile_load(labelled_df: DataFrame) -> DataFrame:
    """Summarize labelled lines in one row. ``cancellation_rate`` covers all rejection reasons."""
    is_clean = F.col("reason").isNull()
    totals = strip_text(labelled_df).agg(
        *load_count_aggs(),
        F.count_distinct(F.when(is_clean, F.col("sku"))).alias("n_skus"),
        F.count_distinct(F.when(is_clean, F.col("country"))).alias("n_countries"),
    )
    return totals.select(
        "raw_rows",
        "clean_rows",
        "removed_rows",
        F.round(F.try_divide("removed_rows", "raw_rows"), 4).alias("cancellation_rate"),
        "first_date",
        "last_date",
        "n_skus",
        "n_countries",
    )


def estimate_monthly_profile(lines: DataFrame) -> DataFrame:
    """Count clean lines and estimate distinct SKUs, invoices and countries, by month and overall.

    Only fixed-size sketches are shuffled, and the overall row merges the monthly sketches.
    """
    distinct_cols = {
        "n_skus": "sku",
        "n_invoices": "invoice_no",
        "n_countries": "country",
    }

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch would skip empty strings, which count as a value here.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _SKETCH_BITS)

    return (
        lines.groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("clean_rows"),
            *[
                build_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ],
        )
        .withColumn(
            "period", F.substring(F.col("month").cast("string"), 1, len("yyyy-MM"))
        )
        .rollup("period")
        .agg(
            F.sum("clean_rows").alias("clean_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ],
        )
        .fillna({"period": "all"})
    )
