"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import secret_scan
from shelfcast.llm.bootstrap import fill_template
from tests.building import make_df
from tests.llm.corpora import (
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scanner(spark):
    return secret_scan.bootstrap_scanner(
        make_docs_from_texts(spark, [None, *map(prose, range(300))])
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é API_Key' := 'abcdef", []),
        ("é API_Key' : 'abcdef'", [("assign", 2, 20)]),
        ("secret=abcde secret=abcdef", [("assign", 13, 26)]),
        ("token=token: abcdefgh", []),
        ("toKen=abcdefgh", []),
        ("AKIA" + "X" * 15 + " AKIA" + "X" * 16, [("access", 20, 40)]),
        ("a" * 23 + " passwd=" + "0f" * 12, [("assign", 24, 55), ("hex", 31, 55)]),
    ],
)
def test_regex_rules_return_expected_spans(text, expected):
    assert [span[:3] for span in secret_scan.find_rule_spans(text)] == expected


def test_scanner_meets_recall_target_and_is_calibrated_on_held_out_candidates(scanner):
    rng, examples = random.Random(9), []
    for i in range(1_500):
        kind = rng.choice(list(secret_scan.SHAPES))
        text = f"{prose(900 + i, 8)} {fill_template(rng.choice(secret_scan.SHAPES[kind]), rng)}"
        spans = secret_scan.find_candidate_spans(text)
        if len(spans) == 1 and not spans[0].by_rule:
            context = secret_scan._extract_context(text + " kalo mi", spans[0])
            examples.append((text + " kalo mi", context, kind == "secret"))
    texts, contexts, is_secret = zip(*examples)
    is_secret = np.array(is_secret)
    is_flagged = np.array([bool(spans) for spans in scanner.find(pa.array(texts))])
    assert is_flagged[is_secret].mean() >= 0.95
    assert is_flagged[~is_secret].mean() <= 0.05
    assert np.mean((scanner.probabilities(contexts) - is_secret) ** 2) < 0.03


def test_threshold_meets_recall_target_at_stated_confidence():
    samples = np.random.default_rng(0).random((2_000, 300))
    miss_rates = np.array(
        [secret_scan.recall_threshold(probabilities, 0.95) for probabilities in samples]
    )
    assert 0.9 <= np.mean(miss_rates <= 0.05) < 0.97
    assert secret_scan.recall_threshold(np.array([0.7, 0.2]), 1.0) == 0.2
    assert secret_scan.recall_threshold(np.empty(0), 0.95) == np.inf


def test_rule_matches_are_reported_regardless_of_probability_in_edge_case_texts(
    spark, scanner
):
    long_text = prose(1, 80_000) + " " + "ab" * 100_000
    rows = [
        (0, None),
        (1, ""),
        (2, "password=REDACTED"),
        (2, "password=REDACTED"),
        (3, long_text),
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    detections = collect_column_values(docs, secret_scan.find_secrets("text", scanner))
    assert [[span[:4] for span in spans] for spans in detections] == [
        [],
        [],
        *[[("assign", 0, 17, True)]] * 2,
        [("hex", len(long_text) - 200_000, len(long_text), True)],
    ]
    assert detections[2][0].probability < 0.5


def test_scanner_learns_from_context_in_labelled_findings(spark):
    rng = random.Random(3)
    rows = [(None, "value", 0, 4, True), ("x", None, None, None, None)]
    for i in range(600):
        name = "pin" if i % 2 else "row"
        rows.append(
            (
                f"ka {name}={fill_template('{d8}', rng)} lo",
                "value",
                7,
                15,
                name == "pin",
            )
        )
    findings = make_df(
        spark, rows, "text string, kind string, start int, end int, is_secret boolean"
    )
    trained_scanner = secret_scan.train_scanner(findings, min_recall=1.0)
    texts = [
        f"ka {name}={fill_template('{d8}', rng)} lo"
        for name in ["pin"] * 50 + ["row"] * 50
    ]
    is_flagged = [bool(spans) for spans in trained_scanner.find(pa.array(texts))]
    assert sum(is_flagged[:50]) >= 45 and not any(is_flagged[50:])


def test_only_regex_rules_apply_without_training_data(spark):
    empty_df = make_docs_from_texts(spark, [])
    untrained_scanner = secret_scan.bootstrap_scanner(empty_df)
    assert [
        len(s)
        for s in untrained_scanner.find(pa.array(["token=abcdef", "pwd=aB3dE5fG"]))
    ] == [1, 0]
    assert (
        collect_column_values(
            empty_df, secret_scan.find_secrets("text", untrained_scanner)
        )
        == []
    )


def test_flags_keys_without_digits_but_not_long_words(scanner):
    # The keys are synthetic, generated from random letters.
    rng = random.Random(4)
    keys = [
        prefix + "".join(rng.choices(string.ascii_letters, k=24))
        for prefix in ("ghp_", "sk_live_", "Bearer ") * 50
    ]
    words = [prose(seed, 12).replace(" ", "")[:20] for seed in range(150)]
    detections = scanner.find(
        pa.array([f"kalo mi {value} tan su" for value in keys + words])
    )
    is_flagged = np.array([bool(spans) for spans in detections])
    assert is_flagged[:150].mean() >= 0.95
    assert is_flagged[150:].mean() <= 0.05


def test_secrets_without_candidate_spans_count_as_false_negatives(spark, monkeypatch):
    templates = {"secret": ("pwd={a12}", "{a8}"), "harmless": ("row={d8}",)}
    monkeypatch.setattr(secret_scan, "SHAPES", templates)
    trained_scanner = secret_scan.bootstrap_scanner(
        make_docs_from_texts(spark, [prose(1)]), max_examples=400
    )
    assert trained_scanner.thresholds == {"value": 0, "opaque": 0}
