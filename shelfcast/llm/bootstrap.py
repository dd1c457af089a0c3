"""Synthetic labelled examples for an unannotated corpus.

Real credentials and personal data are rare and should not appear in a training set. Instead,
values in known formats and harmless look-alikes are generated from templates and inserted into
short corpus excerpts for context. Synthetic data is never mixed into the documents being scanned.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.blocks import whole_text
from shelfcast.llm.sampling import bounded_sample

_EXCERPT_LENGTH = 200

# In a template, {a|b} picks one choice; {d2} and {d2-4} draw 2 or 2-4 characters from alphabet d.
_TEMPLATE_FIELD = re.compile(r"\{(?:([a-zA-Z])(\d+)(?:-(\d+))?|([^{}]*\|[^{}]*))\}")
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "X": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "p": string.digits * 2 + string.ascii_letters + "!#$%&*@^",
}


class SyntheticExample(NamedTuple):
    """A synthetic ``value`` of a given ``kind``, with real text as its left and right context."""

    kind: str
    before: str
    value: str
    after: str


def generate_synthetic_examples(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    n_examples: int,
    seed: int = 0,
) -> Iterator[SyntheticExample]:
    """Yield values for the kinds in ``templates``, each inserted between words of an excerpt.

    Collects one 200-character excerpt from each of at most ``n_examples`` rows, reusing excerpts
    if the corpus is small. Yields nothing if the corpus has no text.
    """
    excerpts = _sample_excerpts(docs_df, n_examples, seed)
    rng = random.Random(seed)
    for i in range(n_examples if excerpts else 0):
        excerpt, kind = excerpts[i % len(excerpts)], rng.choice(list(templates))
        insertion_spans = [match.span() for match in re.finditer(r"^|\s+|$", excerpt)]
        start, end = rng.choice(insertion_spans)
        before = excerpt[:start] + rng.choice("     \n") if start else ""
        after = rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n"]) + excerpt[end:]
        yield SyntheticExample(
            kind,
            before,
            fill_template(rng.choice(templates[kind]), rng),
            after.rstrip(),
        )


def fill_template(template: str, rng: random.Random) -> str:
    """Generate a random value from a template."""

    def fill_field(match: re.Match) -> str:
        alphabet, min_length, max_length, choices = match.groups()
        if choices:
            return rng.choice(choices.split("|"))
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    return _TEMPLATE_FIELD.sub(fill_field, template)


def _sample_excerpts(docs_df: DataFrame, limit: int, seed: int) -> list[str]:
    text = F.col("text")
    texts_df = docs_df.select(whole_text(text).alias("text")).filter(text != "")
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_LENGTH, F.lit(1)))
        + 1
    )
    excerpts_df = texts_df.select(
        F.substr(text, start, F.lit(_EXCERPT_LENGTH)).alias("excerpt")
    )
    return [
        excerpt
        for (excerpt,) in bounded_sample(
            excerpts_df, limit, seed, docs_df.count()
        ).collect()
    ]
