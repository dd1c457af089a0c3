"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regex rules detect the standard formats, and the model never overrides their matches. A
character-level BiLSTM-CRF also scans the full text to catch what the rules miss, such as national
phone formats and obfuscated addresses. The model cannot verify a Luhn checksum, so its predictions
must pass validation for their PII kind.
"""

from __future__ import annotations

import ipaddress
import random
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bilstm_crf import PADDING, BiLstmCrf
from shelfcast.llm.blocks import to_code_points, map_texts, find_true_runs, whole_text
from shelfcast.llm.bootstrap import generate_synthetic_examples
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.spans import (
    SPANS_TYPE,
    Span,
    drop_overlapping,
    redact,
    spans_to_arrow,
)

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds only affect performance: they avoid retrying at every position of a long run.
_EMAIL_AT_RUN_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_OBFUSCATED_SEPARATOR = re.compile(r" ?[\[(](at|dot|\.)[\])] ?", re.IGNORECASE)
_GROUPED_CARD = re.compile(r"[0-9]+(?:[ .-][0-9]+)*")
_GROUPED_PHONE = re.compile(r"[+(]?[0-9]+(?:[ ().-]{1,2}[0-9]+){2,}")

# Templates for synthetic training data: each PII kind, plus similar-looking negatives.
SHAPES = {
    "email": (
        "{l2-9}{.|_|-|}{l2-8}@{l3-8}.{com|org|net|de|co.uk}",
        "{l2-10}{.|}{d1-4}@{l3-6}{d0-1}.{l4-8}.{com|org|fr|es}",
        "{l3-9}{ [at] |[at]|(at)| (at) }{l3-8}{ [dot] |[dot]|(dot)|.}{com|org|net}",
    ),
    "ip": (
        "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
        "{d1-3}[.]{d1-3}[.]{d1-3}[.]{d1-3}",
        "{x4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x1-4}:{x2-4}",
    ),
    "card": (
        "{d15-16}",
        "{d4} {d4} {d4} {d4}",
        "{d4}-{d4}-{d4}-{d4}",
        "{d4}.{d4}.{d4}.{d4}",
        "{d4} {d6} {d5}",
    ),
    "phone": (
        "{+1 |}({d3}) {d3}-{d4}",
        "{+1-|}{d3}-{d3}-{d4}",
        "{d3}.{d3}.{d4}",
        "+{d2} {d2-3} {d3-4} {d4}",
        "0{d2-3} {d3-4} {d4}",
    ),
    "number": (
        "{19|20}{d2}",
        "{19|20}{d2}-{d2}-{d2}",
        "{d1-2}/{d1-2}/{d4}",
        "{d1-2}:{d2}",
        "{$|}{d1-3},{d3}.{d2}",
        "{v|}{d1}.{d1-2}",
        "{d1-5}{%|}",
    ),
    "other": (
        "{l2-9}",
        "@{l4-9}",
        "www.{l4-9}.com",
        "{l3-8}={x12-32}",
        '"{x24-32}"',
        "{X16-20}",
    ),
}

_TRAINING_WINDOW = 64
_TRAINING_STEPS = 350


@dataclass(frozen=True)
class PiiTagger:
    """Detects PII with regex rules and a model, or rules alone if the training data had no PII."""

    network: BiLstmCrf | None

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text, sorted by kind and then start offset."""
        spans_by_row = [[] for _ in texts]
        predictions = self._tagged(texts)
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
            zero_copy_only=False
        )
        for row in predictions.keys() | set(np.flatnonzero(may_match).tolist()):
            text = texts[row].as_py()
            rule_spans = find_rule_spans(text)
            model_spans = [
                span
                for span in drop_overlapping(predictions.get(row, ()), rule_spans)
                if _is_valid_span(span, text)
            ]
            spans_by_row[row] = sorted(
                rule_spans + model_spans,
                key=lambda span: (PII_KINDS.index(span.kind), span.start),
            )
        return spans_by_row

    def _tagged(self, texts: pa.Array) -> dict[int, list[Span]]:
        spans_by_row = {}
        if self.network is not None:
            code_points, offsets = to_code_points(texts)
            tags = self.network.tag(_encode_symbols(code_points), offsets)
            for tag, kind in enumerate(PII_KINDS, 1):
                starts, ends = find_true_runs(tags == tag, offsets)
                rows = np.searchsorted(offsets, starts, "right") - 1
                bounds = np.column_stack([starts, ends]) - offsets[rows, None]
                for row, (start, end) in zip(rows.tolist(), bounds.tolist()):
                    spans_by_row.setdefault(row, []).append(
                        Span(kind, start, end, by_rule=False)
                    )
        return spans_by_row


def find_rule_spans(text: str) -> list[Span]:
    """Return each regex rule's leftmost non-overlapping matches that pass its validator."""
    rules: dict[str, tuple[Iterable[re.Match], Callable[[str], bool]]] = {
        "email": (_find_emails(text), bool),
        "ip": (_IP.finditer(text), _has_valid_octets),
        "card": (_CARD.finditer(text), _is_card_number),
        "phone": (_PHONE.finditer(text), _is_phone_length),
    }
    return [
        Span(kind, *match.span())
        for kind, (matches, is_valid) in rules.items()
        for match in matches
        if is_valid(match[0])
    ]


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 6_000, seed: int = 0
) -> PiiTagger:
    """Train a tagger on ``text`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Up to ``max_examples`` spans are sampled by hash and collected to the driver with their context.
    Spans whose kind is not in ``PII_KINDS`` are negative examples, as is the start of any text
    without spans.
    """
    exploded_df = labelled_df.select(
        whole_text("text").alias("text"),
        "spans",
        F.explode_outer("spans.start").alias("anchor"),
    )
    start = F.greatest(F.col("anchor") - _TRAINING_WINDOW, F.lit(0))
    end = start + 3 * _TRAINING_WINDOW
    excerpts_df = exploded_df.select(
        F.substr("text", start + 1, end - start).alias("excerpt"),
        F.filter("spans", lambda span: (span.end > start) & (span.start < end)).alias(
            "near"
        ),
        start.alias("first"),
        F.coalesce("anchor", F.lit(0)).alias("anchor"),
    )
    sample_df = bounded_sample(excerpts_df, max_examples, seed)
    examples = [
        (
            text,
            [Span(s.kind, s.start - start, s.end - start) for s in spans or ()],
            anchor - start,
        )
        for text, spans, start, anchor in sample_df.collect()
    ]
    return _fit(examples, seed)


def bootstrap_tagger(
    docs_df: DataFrame, max_examples: int = 6_000, seed: int = 0
) -> PiiTagger:
    """Train on ``max_examples`` synthetic ``SHAPES`` values inserted into document excerpts."""
    examples = []
    for kind, before, value, after in generate_synthetic_examples(
        docs_df, SHAPES, max_examples, seed
    ):
        text = before + value + after
        span = Span(kind, len(before), len(before) + len(value))
        examples.append(
            (text, [span, *drop_overlapping(find_rule_spans(text), [span])], span.start)
        )
    return _fit(examples, seed)


def find_pii(text: Column | str, tagger: PiiTagger) -> Column:
    """Return the PII spans in the full text, sorted by kind and then start offset.

    Null or empty text yields an empty array. Matches from different rules may overlap, but model
    predictions never overlap a rule match.
    """
    return map_texts(text, lambda texts: spans_to_arrow(tagger.find(texts)), SPANS_TYPE)


def redact_pii(docs_df: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    All rows and other columns are preserved, and null text stays null.
    """

    def redact_block(texts: pa.Array) -> pa.Array:
        return pa.array(map(redact, texts.to_pylist(), tagger.find(texts)), pa.string())

    redacted = map_texts("text", redact_block, "string")
    return docs_df.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while text.find("@", position) >= 0:
        match = _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
            text, position
        )
        if not match:
            return
        yield match
        position = match.end()


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _has_valid_octets(value: str) -> bool:
    return all(map(_OCTET.fullmatch, value.split(".")))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone_length(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


def _is_valid_span(span: Span, text: str) -> bool:
    """Check that a predicted span is a complete, well-formed value of its PII kind."""
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    value = text[span.start : span.end]
    if span.kind == "card":
        return _is_card_number(value) and bool(_GROUPED_CARD.fullmatch(value))
    if span.kind == "phone":
        is_grouped = _is_phone_length(value) and _GROUPED_PHONE.fullmatch(value)
        return bool(is_grouped) and not _IP.fullmatch(value)
    normalized = _OBFUSCATED_SEPARATOR.sub(
        lambda match: "@" if match[1].lower() == "at" else ".", value
    )
    return (
        bool(_EMAIL.fullmatch(normalized))
        if span.kind == "email"
        else _is_ip_address(normalized)
    )


def _build_symbol_table() -> np.ndarray:
    """Build a code point lookup table that collapses A-Z, 1-9 and non-ASCII to one symbol each."""
    table = np.arange(129, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1], table[ord("1") : ord("9") + 1] = ord("A"), ord("1")
    return table


_SYMBOLS = _build_symbol_table()


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOLS.take(code_points, mode="clip")


def _fit(examples: Sequence[tuple[str, Sequence[Span], int]], seed: int) -> PiiTagger:
    """Train on one window per ``(text, spans, anchor)``, starting shortly before the anchor."""
    if not any(span.kind in PII_KINDS for _, spans, _ in examples for span in spans):
        return PiiTagger(None)
    rng = random.Random(seed)
    code_points = np.full((_TRAINING_WINDOW, len(examples)), PADDING, np.uint32)
    tags = np.zeros(code_points.shape, np.uint8)
    for i, (text, spans, anchor) in enumerate(examples):
        window_start = anchor - rng.randrange(3, _TRAINING_WINDOW // 2)
        window = (chr(PADDING) * -window_start + text[max(window_start, 0) :])[
            :_TRAINING_WINDOW
        ]
        code_points[: len(window), i] = np.frombuffer(
            window.encode("utf-32-le"), np.uint32
        )
        for span in spans:
            if span.kind in PII_KINDS:
                span_slice = slice(
                    max(span.start - window_start, 0), max(span.end - window_start, 0)
                )
                tags[span_slice, i] = PII_KINDS.index(span.kind) + 1
    network = BiLstmCrf.untrained(len(_SYMBOLS), len(PII_KINDS) + 1, seed=seed)
    network.fit(_encode_symbols(code_points), tags, _TRAINING_STEPS, seed=seed)
    return PiiTagger(network)
