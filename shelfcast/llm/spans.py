"""Text span utilities. Offsets are in code points, and the end offset is exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    """A labelled range of text.

    ``by_rule`` distinguishes rule matches from model predictions. Not all models set
    ``probability``.
    """

    kind: str
    start: int
    end: int
    by_rule: bool = True
    probability: float | None = None


SPANS_TYPE = (
    "array<struct<kind:string,start:long,end:long,by_rule:boolean,probability:double>>"
)

_ARROW_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64())


def spans_to_arrow(spans: Iterable[Sequence[Span]]) -> pa.Array:
    """Convert per-text span lists to an Arrow array matching the ``SPANS_TYPE`` schema."""
    return pa.array(spans, pa.list_(pa.struct(zip(Span._fields, _ARROW_TYPES))))


def drop_overlapping(
    spans: Sequence[Span], existing_spans: Sequence[Span]
) -> list[Span]:
    """Return the spans that do not overlap any of ``existing_spans``."""
    is_covered = np.zeros(max((span.end for span in spans), default=0), bool)
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    return [span for span in spans if not is_covered[span.start : span.end].any()]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def summarize_spans(spans: Column, rule_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: per-rule match counts, a digest of the rule matches, and all spans."""

    def serialize_spans(col: Column) -> Column:
        formatted = F.transform(
            col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    rule_spans = F.filter(spans, lambda span: span.by_rule)
    return [
        *(count_matches(kind).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
