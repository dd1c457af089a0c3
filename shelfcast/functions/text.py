"""Expressions for text cleaning and CSV line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " "           " "    　"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces.

    Most values start and end with visible ASCII, so a fast path skips the slower trim for them.
    """
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def _starts_with_visible_ascii(text: Column) -> Column:
    return (text >= "!") & (text < "\x7f")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` is unsuitable here: it binds columns by position, while every export has its own
    header, and it silently repairs malformed quoting.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), quoted_fields
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. Return null if it is empty."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_decimal(text: Column) -> Column:
    """Parse plain decimals like ``-2`` or ``1.50``. A cast would also accept ``NaN`` and ``6d``."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
