"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import pii
from shelfcast.llm.bilstm_crf import WINDOW_CORE
from shelfcast.llm.bootstrap import fill_template
from shelfcast.llm.spans import summarize_spans
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"@.-+ _(a1é",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


def passes_luhn_check(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn_check(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.bootstrap_tagger(
        make_docs_from_texts(spark, [None, *map(prose, range(300))])
    )


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert [span[:3] for span in pii.find_rule_spans(text)] == reference_pii_matches(
        text
    )


def test_tagger_detects_held_out_values_not_covered_by_regexes(tagger):
    rng = random.Random(9)
    templates = ["({d3}) {d3}-{d4}", "{l6} [at] {l6} [dot] org"]
    cases = [
        (prose(900 + n, 12) + " ", fill_template(templates[n % 2], rng))
        for n in range(200)
    ]
    detections = tagger.find(
        pa.array([f"{prefix}{value} {prose(1, 9)}" for prefix, value in cases])
    )
    exact_matches = [
        [span[1:4] for span in spans] == [(len(prefix), len(prefix + value), False)]
        for spans, (prefix, value) in zip(detections, cases)
    ]
    assert sum(exact_matches) >= 0.9 * len(cases)


def test_value_crossing_window_boundary_yields_single_span(tagger):
    starts = range(WINDOW_CORE - 16, WINDOW_CORE + 2)
    texts = [
        f"{prose(1, 200)[-start:][1:]} (212) 555-0142 {prose(2)}" for start in starts
    ]
    detections = [
        [span[:3] for span in spans] for spans in tagger.find(pa.array(texts))
    ]
    assert detections == [[("phone", start, start + 14)] for start in starts]


def test_non_pii_numbers_and_prose_are_not_flagged(tagger):
    numbers = [
        "2021-03-04",
        "4111111111111112",
        "999.300.12.4",
        "v2.0",
        "$1,200.50",
        "12:30",
    ]
    texts = [f"{prose(n)} {number} {prose(n + 1)}" for n, number in enumerate(numbers)]
    assert not any(tagger.find(pa.array([*texts, prose(7, 50_000)])))


def test_find_pii_handles_null_empty_unicode_and_long_texts(spark, tagger):
    texts = [
        None,
        "",
        "🙂 10.0.0.1 a@example.org",
        "a" * 200_000 + " @ " + "7" * 9_000 + " b@c.de",
    ]
    result_df = make_docs_from_texts(spark, texts).withColumn(
        "found", pii.find_pii("text", tagger)
    )
    expected_spans = ["", "", "email:11:24,ip:2:10", "email:209004:209010"]
    assert collect_column_values(
        result_df, F.struct(*summarize_spans(F.col("found"), pii.PII_KINDS))
    ) == [
        (
            spans.count("email"),
            spans.count("ip"),
            0,
            0,
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for spans in expected_spans
    ]


def test_redaction_preserves_rows_and_columns_and_merges_overlaps(spark, tagger):
    rows = [
        (1, "to a@example.org now"),
        (1, "to a@example.org now"),
        (2, None),
        (None, "x@10.0.0.1"),
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    redacted_df = pii.redact_pii(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (None, "[EMAIL]"),
        *[(1, "to [EMAIL] now")] * 2,
        (2, None),
    ]


def test_tagger_learns_new_format_from_labelled_spans(spark):
    rng = random.Random(3)
    rows = [(None, None), ("plain", [])]
    for seed in range(400):
        prefix = prose(seed, 30) + " "
        value = fill_template("{d2} {d2} {d2} {d2} {d2}", rng)
        span = {"kind": "phone", "start": len(prefix), "end": len(prefix + value)}
        rows.append((f"{prefix}{value} {prose(seed + 1, 20)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    trained_tagger = pii.train_tagger(make_df(spark, rows, schema))
    (spans,) = trained_tagger.find(pa.array(["kalo mitan 01 99 00 12 34 sure po"]))
    assert [span[:4] for span in spans] == [("phone", 11, 25, False)]


def test_regex_rules_apply_without_training_data(spark):
    empty_df = make_docs_from_texts(spark, [])
    untrained_tagger = pii.bootstrap_tagger(empty_df)
    assert [
        len(spans) for spans in untrained_tagger.find(pa.array(["a@example.org", "b"]))
    ] == [1, 0]
    assert pii.redact_pii(empty_df, untrained_tagger).count() == 0
