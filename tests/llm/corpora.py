"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tan", "su", "re", "po", "nik"),
    "bb": ("öch", "wü", "zer", "gä", "schi", "be", "tz", "ung"),
    "cc": ("жа", "ми", "до", "ру", "ше", "ко", "вя", "ны"),
}

# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "chances",
    "kept",
    "node",
    "size",
    "id",
    "label",
    "key",
    "rank",
    "a.b",
)


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the word at each of ``positions`` with a generated placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def make_docs_from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_docs_from_rows(spark, list(enumerate(texts)))


def make_docs_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_column_values(docs: DataFrame, column) -> list:
    """Collect the values of a column expression, ordered by ``doc_id``."""
    rows = docs.select("doc_id", column.alias("value")).collect()
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by naively merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
