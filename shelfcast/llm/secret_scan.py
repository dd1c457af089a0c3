"""Secret scanning for credentials in text.

Regex rules detect well-known formats, and their matches are always reported. Every other assigned
value or long token is a candidate. A character-level CNN scores each match and candidate in
context. A candidate is reported if its calibrated probability reaches the threshold for its kind,
which is tuned to meet a minimum recall.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import map_texts, whole_text
from shelfcast.llm.bootstrap import generate_synthetic_examples
from shelfcast.llm.char_cnn import CharCnn, ValueWithContext
from shelfcast.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.spans import SPANS_TYPE, Span, drop_overlapping, spans_to_arrow

RULE_KINDS = ("assign", "access", "hex")
CANDIDATE_KINDS = ("value", "opaque")
# Kind assigned to a known secret that overlaps no rule match or candidate.
MISSED = "missed"

_RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_MIN_ASSIGNED_LENGTH = 6
_ASSIGNED_VALUE = re.compile(r"""[:=] *["']?([!#-&(-+\--:<-~]{6,})""")
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Any text with a rule match or candidate matches this pattern, so other texts can be skipped.
_PREFILTER_PATTERN = f"[:=]|{_LONG_TOKEN.pattern}"

_CONTEXT_BEFORE, _CONTEXT_AFTER = 24, 8
_MAX_TRAINING_LENGTH = 512
_TRAINING_STEPS = 400

# Templates for synthetic training data: secrets, plus similar-looking negatives.
_SECRET_NAME = "{pwd|pass|db_pass|passphrase|password|auth|credential|private_key|access_key|token}"
_ASSIGN = """{=|: | = |="|: '| = "}"""
_PLACEHOLDER = "{<your-key-here>|********|xxxxxxxx|REDACTED|$SECRET_NAME|os.environ}"
SHAPES = {
    "secret": (
        _SECRET_NAME + _ASSIGN + "{p8-24}",
        _SECRET_NAME + _ASSIGN + "{a12-40}",
        _SECRET_NAME + _ASSIGN + "{x16-40}",
        "{Bearer |Authorization: Basic |}{b28-48}",
        "{ghp_|sk_live_|sk-|xoxb-|AIza|glpat-}{a20-40}",
        "{AKIA|ASIA}{X16}",
    ),
    "harmless": (
        _SECRET_NAME + _ASSIGN + _PLACEHOLDER,
        "{l3-9}" + _ASSIGN + "{u0-1}{l6-12}{.||}",
        "{l3-9}" + _ASSIGN + "{l3-8}{_|-|/|.}{l3-8}{d0-2}",
        "{id|size|date|version|order}" + _ASSIGN + "{d4}{-|.|}{d2}{-|.|}{d2-8}",
        "{id=|uuid: |request |}{x8}-{x4}-{x4}-{x4}-{x12}",
        "{commit |sha1=|md5: |checksum: |build }{x16-40}",
        "{http|https}://{l3-9}.{com|org}/{l3-9}/{d1-6}",
        "/{l3-6}/{l3-8}/{l3-8}{d1-2}/{l3-8}",
        "{l3-8}{_|-}{l3-8}{_|-}{l3-8}{_|-|}{d1-4}",
        "{d16-20}",
        "{u0-1}{l8-14}{|||-|_|/}{l8-14}",
        "{u0-1}{l3-8}{u1}{l5-9}{u1}{l6-9}",
        "{u16-24}",
    ),
}


class LabelledFinding(NamedTuple):
    """A rule match or candidate with its ground-truth label."""

    kind: str
    context: ValueWithContext
    is_secret: bool


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regex rules, a calibrated CNN and per-kind probability thresholds."""

    network: CharCnn
    calibration: LinearModel
    thresholds: Mapping[str, float]

    def probabilities(self, values: Sequence[ValueWithContext]) -> np.ndarray:
        """Return the calibrated probability that each value is a secret."""
        return self.calibration.probabilities(_as_matrix(self.network.logits(values)))

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans for each text, sorted by start offset and then kind."""
        spans_by_row, contexts = [[] for _ in texts], []
        may_match = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(may_match):
            text = texts[row].as_py()
            spans_by_row[row] = find_candidate_spans(text)
            contexts += [_extract_context(text, span) for span in spans_by_row[row]]
        probs = iter(self.probabilities(contexts).tolist())
        return [
            [
                span._replace(probability=prob)
                for span, prob in zip(spans, islice(probs, len(spans)))
                if span.by_rule or prob >= self.thresholds[span.kind]
            ]
            for spans in spans_by_row
        ]


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, excluding short assigned values."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _RULES.items()
        for match in pattern.finditer(text)
        if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return rule matches plus non-overlapping candidates, sorted by start offset and then kind."""
    spans = find_rule_spans(text)
    values = [
        Span("value", *match.span(1), False) for match in _ASSIGNED_VALUE.finditer(text)
    ]
    spans += drop_overlapping(values, spans)
    tokens = [
        Span("opaque", *match.span(), False) for match in _LONG_TOKEN.finditer(text)
    ]
    spans += drop_overlapping(tokens, spans)
    return sorted(spans, key=lambda span: span.start)


def train_scanner(
    findings_df: DataFrame,
    min_recall: float = 0.97,
    max_examples: int = 6_000,
    seed: int = 0,
) -> SecretScanner:
    """Train on labelled findings with ``text``, ``kind``, ``start``, ``end`` and ``is_secret``.

    Up to ``max_examples`` distinct findings are sampled by hash and collected to the driver with
    their context. Values are truncated to 512 characters. Rows with nulls or an empty span are
    dropped.
    """
    start = F.col("start")
    end = F.col("end")
    text = whole_text("text")
    context_start = F.greatest(start - _CONTEXT_BEFORE, F.lit(0))
    excerpts_df = findings_df.select(
        "kind",
        F.substr(text, context_start + 1, start - context_start),
        F.substr(text, start + 1, F.least(end - start, F.lit(_MAX_TRAINING_LENGTH))),
        F.substr(text, end + 1, F.lit(_CONTEXT_AFTER)),
        F.col("is_secret").cast("boolean"),
    ).toDF("kind", *ValueWithContext._fields, "is_secret")
    sample = bounded_sample(
        excerpts_df.dropna().filter("value != ''"), max_examples, seed
    ).collect()
    return fit_scanner(
        [
            LabelledFinding(kind, ValueWithContext(*parts), is_secret)
            for kind, *parts, is_secret in sample
        ],
        min_recall,
        seed,
    )


def bootstrap_scanner(
    docs_df: DataFrame,
    min_recall: float = 0.97,
    max_examples: int = 6_000,
    seed: int = 0,
) -> SecretScanner:
    """Train on ``max_examples`` synthetic ``SHAPES`` values inserted into document excerpts.

    Half of the values are secrets, so probabilities are calibrated for that class balance. A secret
    that produces neither a rule match nor a candidate counts as a false negative.
    """
    findings = []
    for kind, before, value, after in generate_synthetic_examples(
        docs_df, SHAPES, max_examples, seed
    ):
        before = before[-_CONTEXT_BEFORE:]
        after = after[:_CONTEXT_AFTER]
        text, last_char_idx = before + value + after, len(before) + len(value) - 1
        spans = find_candidate_spans(text)
        findings += [
            LabelledFinding(span.kind, _extract_context(text, span), kind == "secret")
            for span in spans
            if span.start <= last_char_idx < span.end
        ]
        if kind == "secret" and drop_overlapping(
            [Span(MISSED, len(before), last_char_idx + 1)], spans
        ):
            findings.append(
                LabelledFinding(MISSED, ValueWithContext(before, value, after), True)
            )
    return fit_scanner(findings, min_recall, seed)


def fit_scanner(
    findings: Sequence[LabelledFinding], min_recall: float, seed: int = 0
) -> SecretScanner:
    """Train on 60% of the values, calibrate on 20%, and tune thresholds on the held-out 20%.

    A kind with no held-out secrets falls back to the threshold pooled over all kinds. If there are
    no held-out secrets at all, only rule matches are reported. Held-out ``MISSED`` secrets count as
    false negatives for every kind; if they alone make ``min_recall`` unreachable, all candidates
    are reported.
    """
    contexts = [finding.context for finding in findings]
    labels = np.array([finding.is_secret for finding in findings], float)
    folds = np.array([zlib.crc32(context.value.encode()) % 5 for context in contexts])

    network = CharCnn.untrained(seed=seed)
    train_idx = np.flatnonzero(folds < 3)
    if len(train_idx):
        network.fit(
            [contexts[row] for row in train_idx],
            labels[train_idx],
            _TRAINING_STEPS,
            seed=seed,
        )
    logits = _as_matrix(network.logits(contexts))
    calibration = fit_logistic(
        logits, _smooth_labels(np.where(folds == 3, labels, np.nan))
    )

    probs = calibration.probabilities(logits)
    is_held_out_secret = (folds == 4) & (labels == 1)
    is_missed = np.array([finding.kind == MISSED for finding in findings], bool)
    probs = np.where(is_missed, 0.0, probs)
    thresholds = {}
    for kind in CANDIDATE_KINDS:
        kind_mask = is_held_out_secret & np.array(
            [finding.kind == kind for finding in findings], bool
        )
        eval_mask = (
            kind_mask | (is_held_out_secret & is_missed)
            if kind_mask.any()
            else is_held_out_secret
        )
        thresholds[kind] = recall_threshold(probs[eval_mask], min_recall)
    return SecretScanner(network, calibration, thresholds)


def recall_threshold(
    probs: np.ndarray, min_recall: float, confidence: float = 0.9
) -> float:
    """Return the highest threshold that achieves ``min_recall`` on unseen secrets.

    ``probs`` holds the probabilities of held-out secrets. A threshold at the ``k``-th smallest
    misses the recall target only if fewer than ``k`` of them fall below the ``1 - min_recall``
    quantile, which is a binomial event. If there are too few secrets to reach ``confidence``, the
    lowest probability is returned. If there are none, the threshold is infinite.
    """
    n, k = len(probs), np.arange(1, len(probs))
    if not n:
        return np.inf
    with np.errstate(divide="ignore"):
        log_pmf_ratios = np.log((n - k + 1) / k * (1 - min_recall) / min_recall)
    binomial_cdf = np.cumsum(
        np.exp(np.cumsum([n * np.log(min_recall), *log_pmf_ratios]))
    )
    rank = max(np.count_nonzero(binomial_cdf <= 1 - confidence), 1)
    return float(np.sort(probs)[rank - 1])


def find_secrets(text: Column | str, scanner: SecretScanner) -> Column:
    """Return the secret spans in the full text, with their probabilities.

    Null or empty text yields an empty array. Spans are sorted by start offset and then in
    ``RULE_KINDS`` order. Matches from different rules may overlap, but model detections
    (``CANDIDATE_KINDS``) never overlap another span.
    """
    return map_texts(
        text, lambda texts: spans_to_arrow(scanner.find(texts)), SPANS_TYPE
    )


def _extract_context(text: str, span: Span) -> ValueWithContext:
    before = text[max(span.start - _CONTEXT_BEFORE, 0) : span.start]
    return ValueWithContext(
        before, text[span.start : span.end], text[span.end : span.end + _CONTEXT_AFTER]
    )


def _as_matrix(logits: np.ndarray) -> SparseMatrix:
    return SparseMatrix.empty(len(logits)).with_column(logits)


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing to avoid overconfidence on perfectly separable data."""
    low = 1 / (np.sum(labels == 0) + 2)
    high = 1 - 1 / (np.sum(labels == 1) + 2)
    return low + labels * (high - low)
