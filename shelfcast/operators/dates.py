"""Parse the mixed date formats in ``invoice_date``.

The formats are ``d/M/yyyy``, ``d/M/yy``, ``d-M-yyyy``, ``M/d/yyyy``, ``M/d/yy`` and
``yyyy-MM-dd``, each with an optional time. A single regex validates the string and the three date
parts are then reordered, which is several times cheaper than trying six formats on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.branching import evaluate_once, first_match
from shelfcast.functions.text import strip

_MINUTES_PATTERN = r":[0-5]\d(?::[0-5]\d)?"
_YEAR_LAST_PATTERN = rf"\d\d?(?:/\d\d?/\d\d(?:\d\d)?|-\d\d?-\d{{4}})(?: (?:[01]?\d|2[0-3]){_MINUTES_PATTERN})?"
_YEAR_FIRST_PATTERN = rf"\d{{4}}-\d\d-\d\d(?: (?:[01]\d|2[0-3]){_MINUTES_PATTERN})?"
_DATETIME_PATTERN = rf"\A(?:{_YEAR_LAST_PATTERN}|{_YEAR_FIRST_PATTERN})\z"

_MONTHS_PER_YEAR = 12
_CENTURY = 2000
_DATE_PART_COLUMNS = (
    "_text",
    "_date",
    "_first",
    "_second",
    "_third",
    "_month_first",
    "_year",
)


def with_invoice_time(lines: DataFrame, day_first: bool = True) -> DataFrame:
    """Add ``sale_date`` and ``invoice_ts``; both are null if the date or time is invalid.

    ``day_first`` resolves ambiguous slash-separated dates such as ``3/2/2021``.
    Timestamps have no time zone.
    """
    return _with_date_parts(lines, day_first).drop(*_DATE_PART_COLUMNS)


def audit_date_formats(lines: DataFrame) -> DataFrame:
    """Count total lines and lines with an ambiguous day/month order, per date format."""
    first = F.col("_first").try_cast("int")
    second = F.col("_second")
    is_parsed = F.col("sale_date").isNotNull()
    slash_format = F.concat(
        F.when(F.col("_month_first"), "M/d/").otherwise("d/M/"),
        F.when(_has_digits("_third", 2), "yy").otherwise("yyyy"),
    )
    date_format = first_match(
        [
            (F.coalesce("_text", F.lit("")) == "", "missing"),
            (~is_parsed, "unreadable"),
            (_has_digits("_first", 4), "yyyy-MM-dd"),
            (F.col("_text").contains("-"), "d-M-yyyy"),
        ],
        otherwise=slash_format,
    )
    is_ambiguous = (
        is_parsed
        & ~_has_digits("_first", 4)
        & (F.greatest(first, second) <= _MONTHS_PER_YEAR)
    )
    return (
        _with_date_parts(lines, day_first=True)
        .groupBy(date_format.alias("layout"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_ambiguous & (first != second)).alias("ambiguous_lines"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )


def _has_digits(col_name: str, n_digits: int) -> Column:
    return F.octet_length(col_name) == n_digits


def _with_date_parts(lines: DataFrame, day_first: bool) -> DataFrame:
    text, date = F.col("_text"), F.col("_date")
    normalized_date = F.replace(F.substring_index(text, " ", 1), F.lit("-"), F.lit("/"))
    parts = {
        "_first": F.substring_index(date, "/", 1),
        "_second": F.substring_index(F.substring_index(date, "/", 2), "/", -1).try_cast(
            "int"
        ),
        "_third": F.substring_index(date, "/", -1),
    }
    time_of_day = F.substr(text, F.octet_length(date) + 1)
    timestamp = F.concat(F.col("sale_date").cast("string"), time_of_day).try_cast(
        "timestamp_ntz"
    )
    return (
        lines.withColumn("_text", strip(F.col("invoice_date").cast("string")))
        .withColumn("_date", F.when(text.rlike(_DATETIME_PATTERN), normalized_date))
        .withColumns(parts)
        .transform(_with_sale_date, day_first)
        .withColumn("invoice_ts", timestamp)
    )


def _with_sale_date(parts: DataFrame, day_first: bool) -> DataFrame:
    first = F.col("_first").try_cast("int")
    third = F.col("_third").try_cast("int")
    second = F.col("_second")
    month_first = F.col("_month_first")
    year_first = _has_digits("_first", 4)

    prefer_month_first = (
        second > _MONTHS_PER_YEAR if day_first else first <= _MONTHS_PER_YEAR
    )
    year = first_match(
        [(year_first, first), (_has_digits("_third", 2), third + _CENTURY)], third
    )
    month = F.when(month_first, first).otherwise(second)
    day = first_match([(year_first, third), (month_first, second)], otherwise=first)
    midnight = F.try_make_timestamp_ntz(
        F.col("_year"), month, day, F.lit(0), F.lit(0), F.lit(0)
    )
    sale_date = F.when(F.col("_year") > 0, midnight.cast("date"))

    resolved_df = parts.withColumns(
        {
            "_month_first": F.col("_text").contains("/") & prefer_month_first,
            "_year": year,
        }
    )
    return resolved_df.withColumn("sale_date", evaluate_once(sale_date))
