"""Tests for cleaning rules and date parsing. The invalid values are synthetic."""

from __future__ import annotations

import logging
import math
import re
import sys
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.text import strip
from shelfcast.operators.cleaning import clean_lines, with_rejection_reason
from shelfcast.operators.dates import with_invoice_time
from shelfcast.sources.tables import read_table
from tests.building import (
    LINE_SCHEMA,
    make_df,
    make_invoice_line,
    get_physical_plan,
    collect_sorted_tuples,
)

_TIME_PATTERN = r"(?: (?P<H>\d\d?):(?P<m>\d\d)(?::(?P<s>\d\d))?)?"
_TIMESTAMP_PATTERNS = [
    r"(?P<d>\d\d?)/(?P<M>\d\d?)/(?P<y>\d{4}|\d\d)" + _TIME_PATTERN,
    r"(?P<d>\d\d?)-(?P<M>\d\d?)-(?P<y>\d{4})" + _TIME_PATTERN,
    r"(?P<M>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4}|\d\d)" + _TIME_PATTERN,
    r"(?P<y>\d{4})-(?P<M>\d\d)-(?P<d>\d\d)" + _TIME_PATTERN.replace(r"\d\d?", r"\d\d"),
]


def reference_parse_timestamp(text: str) -> datetime | None:
    for match in filter(
        None, (re.fullmatch(pattern, text) for pattern in _TIMESTAMP_PATTERNS)
    ):
        year = int(match["y"]) + (2000 if len(match["y"]) == 2 else 0)
        try:
            return datetime(year, *[int(match[part] or 0) for part in "MdHms"])
        except ValueError:
            continue
    return None


def test_date_parsing_matches_reference_parser(spark):
    date_parts = "0 1 02 4 12 13 29 31 32 99 002 2020 2100 0000".split()
    times = [
        "",
        " 9:05",
        " 09:05:07",
        " 23:59:59",
        " 24:00",
        " 9:5",
        " 9:05:60",
        "T09:05",
    ]
    texts = [
        f"{a}{first_sep}{b}{second_sep}{c}{time}"
        for a, b, c in product(date_parts, repeat=3)
        for first_sep, second_sep in ["//", "--", "/-"]
        for time in times
    ]
    parsed_df = with_invoice_time(
        make_df(spark, [(text,) for text in texts], "invoice_date string")
    )
    assert dict(collect_sorted_tuples(parsed_df, "invoice_date", "invoice_ts")) == {
        text: reference_parse_timestamp(text) for text in texts
    }


def test_month_first_only_affects_ambiguous_dates(spark):
    rows = [("3/2/2021",), ("13/2/2021",), ("2/13/21",), ("3-2-2021",), ("2021-02-03",)]
    parsed_df = with_invoice_time(
        make_df(spark, rows, "invoice_date string"), day_first=False
    )
    assert {
        text: str(day)
        for text, day in collect_sorted_tuples(parsed_df, "invoice_date", "sale_date")
    } == {
        "3/2/2021": "2021-03-02",
        "13/2/2021": "2021-02-13",
        "2/13/21": "2021-02-13",
        "3-2-2021": "2021-02-03",
        "2021-02-03": "2021-02-03",
    }


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    pad_chars = [*whitespace, *separators, "\x00", "\x7f", "​", "﻿", "é", "!", "~"]
    texts = [
        text
        for pad in pad_chars
        for text in (f"{pad}a b", f"a b{pad}", pad * 2, f"a{pad}b")
    ]
    stripped_df = make_df(spark, [(text,) for text in texts], "text string").select(
        "text", strip(F.col("text")).alias("bare")
    )
    assert dict(collect_sorted_tuples(stripped_df)) == {
        text: text.strip("".join(whitespace)) for text in texts
    }


def test_assigns_first_matching_rejection_reason(spark):
    lines = [
        make_invoice_line(customer_id="missing_sku", sku="\t", invoice_date=None),
        make_invoice_line(
            customer_id="bad_date", invoice_date="30/2/2020", invoice_no="C1"
        ),
        make_invoice_line(
            customer_id="cancellation", invoice_no="\xa0C1", quantity=-1.0
        ),
        make_invoice_line(
            customer_id="bad_quantity", quantity=math.nan, unit_price=0.0
        ),
        make_invoice_line(customer_id="bad_price", unit_price=math.inf),
        make_invoice_line(customer_id=None, invoice_no="c1"),
        make_invoice_line(customer_id=None, invoice_no=None),
    ]
    results = collect_sorted_tuples(
        with_rejection_reason(make_df(spark, lines, LINE_SCHEMA)),
        "customer_id",
        "reason",
    )
    assert [expected for expected, _ in results] == [reason for _, reason in results]


def test_reports_missing_required_columns_and_allows_missing_optional_columns(spark):
    lines = make_df(spark, [make_invoice_line(sku=" A ")], LINE_SCHEMA)
    with pytest.raises(ValueError, match="sku, unit_price"):
        clean_lines(lines.drop("sku", "unit_price"))
    assert collect_sorted_tuples(
        clean_lines(lines.drop("description", "country")), "sku"
    ) == [("A",)]


def test_cleaning_prunes_columns_pushes_down_filters_and_parses_once(spark, shop_dir):
    lines = clean_lines(read_table(spark, shop_dir, "invoice_lines"))
    plan = get_physical_plan(lines.select("sku", "sale_date"))
    assert "description" not in plan
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert plan.count("RLIKE") == 1
