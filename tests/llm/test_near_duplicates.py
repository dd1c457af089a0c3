"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from shelfcast.llm.sketching import EMPTY_BIN, fast_sketches
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    reference_connected_components,
    prose,
    replace_words,
    make_docs_from_rows,
    make_docs_from_texts,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def make_edge_case_corpus() -> list[str | None]:
    rng = random.Random(0)
    shared_prefix = prose(1, 70)
    base_text = prose(2, 150)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "Few Words",
        "few\twords ",
        "few words\xa0",
        "É a",
        "é a",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        "la " * 9,
        "la " * 500,
    ]
    texts += [
        replace_words(prose(3, 100), range(5, 5 + 10 * step, 10))
        for step in range(0, 10, 2)
    ]
    texts += [
        f"{shared_prefix} {prose(10 + n, rng.randint(5, 60))}" for n in range(120)
    ]
    texts += [
        replace_words(base_text, rng.sample(range(150), rng.randint(2, 4)), n)
        for n in range(150)
    ]
    texts += [prose(4)] * 100 + [
        prose(5, 40_000),
        replace_words(prose(5, 40_000), range(0, 40_000, 50)),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert collect_sorted_tuples(
        near_duplicate_groups(make_docs_from_texts(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_groups_match_brute_force_with_small_tiles_and_shuffle_joins(
    spark, beyond_limits
):
    texts = make_edge_case_corpus()
    groups_df = near_duplicate_groups(
        make_docs_from_texts(spark, texts), block_weight=10_000
    )
    assert collect_sorted_tuples(groups_df) == brute_force_near_duplicates(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (7, text),
        (3, replace_words(text, [9])),
        (3, replace_words(text, [9])),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_docs_from_rows(spark, [*rows, (None, text), (None, text)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (n, "kept") for n in (None, None, 3, 8, 9)
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_from_texts(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        fast_sketches(elements[:, :n].ravel(), np.arange(201) * n, 128)
        for n in (size, size * 3 // 4)
    )
    similarities = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != EMPTY_BIN).all()
    assert similarities.mean() == pytest.approx(0.75, abs=0.01)
    assert similarities.std() <= 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_singleton_set_fills_all_bins_and_empty_set_fills_none():
    sketches = fast_sketches(np.array([7], np.uint64), np.array([0, 1, 1]), 128)
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 128]


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(40)] + [(500, n) for n in range(100, 160)]
    edges += [(-3, 900), (900, -3), (901, 902)]
    components_df = connected_components(
        make_df(spark, edges, "a long, b long"), max_task_links=15
    )
    assert dict(collect_sorted_tuples(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
