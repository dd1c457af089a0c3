"""Test edit fingerprints against a sequential random walk, and grouping against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints
from shelfcast.llm.blocks import lengths_to_offsets
from shelfcast.llm.fingerprints import (
    EditEmbedding,
    fingerprint,
    fingerprint_similarity,
    is_within_edit_distance,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    reference_connected_components,
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(n_edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "Q", "Q" + text[i]]) + text[i + 1 :]
    return text


def test_vectorized_random_walks_match_sequential_reference():
    rng = np.random.default_rng(0)
    lengths = [*rng.integers(0, 60, 40), 3_000]
    classes = rng.integers(256, size=sum(lengths), dtype=np.uint8)
    offsets = lengths_to_offsets(lengths)
    table = fingerprints._build_dwell_table(2, seed=0)
    for advance_mask, dwell_times in zip(
        table == 1, fingerprints._run_random_walks(classes, offsets, table)
    ):
        for start, end in zip(offsets, offsets[1:]):
            emitted, pointer = [], start
            while pointer < end:
                emitted.append(classes[pointer])
                pointer += advance_mask[
                    (len(emitted) - 1) % len(advance_mask), classes[pointer]
                ]
            assert emitted == classes[start:end].repeat(dwell_times[start:end]).tolist()


def test_hamming_distance_grows_with_edit_distance():
    texts = [prose(seed, 400) for seed in range(60)]
    embeddings = EditEmbedding().embed(pa.array(texts))

    def mean_similarity(other_texts: list[str]) -> float:
        return (EditEmbedding().embed(pa.array(other_texts)) == embeddings).mean()

    one_edit, ten_edits = (
        mean_similarity(
            [apply_random_edits(t, n, seed) for seed, t in enumerate(texts)]
        )
        for n in (1, 10)
    )
    assert one_edit > 0.9 > ten_edits > 0.5 > 0.2 > mean_similarity(texts[::-1])
    assert (
        0.7
        < mean_similarity(
            [text[: len(text) * 3 // 4].ljust(len(text)) for text in texts]
        )
        < 0.85
    )


def test_fingerprints_cover_full_text_and_depend_only_on_text(spark):
    long_text = prose(1, 60_000)
    texts = [None, "", "жа", long_text, long_text[:-30_000] + "x" * 30_000, "жа"]
    docs = with_conflicting_columns(make_docs_from_texts(spark, texts))
    embeddings = collect_column_values(docs, fingerprint("text"))
    assert embeddings == [
        EditEmbedding().embed(pa.array([text or ""])).tobytes() for text in texts
    ]

    fingerprinted_df = docs.withColumn("own", fingerprint("text"))
    similarities = collect_column_values(
        fingerprinted_df, fingerprint_similarity(F.col("own"), F.lit(embeddings[3]))
    )
    comparisons = collect_column_values(
        docs, fingerprints.compare_texts("text", F.lit(long_text))
    )
    assert [[entry[:2] for entry in row] for row in comparisons] == [
        [(embedding, 1), (embeddings[3], similarity)]
        for embedding, similarity in zip(embeddings, similarities)
    ]
    assert [other.is_verified for _, other in comparisons] == [
        text == long_text for text in texts
    ]
    assert (
        max(similarities[:3]) < 0.05
        and similarities[3] == 1
        and 0.8 < similarities[4] < 1
    )
    assert (
        collect_column_values(make_docs_from_texts(spark, []), fingerprint("text"))
        == []
    )


def test_banding_finds_candidates_and_only_close_pairs_pass_verification(spark):
    texts = [prose(seed, 900) for seed in range(20)]
    rows = [
        (text, apply_random_edits(text, 2, seed), text + "x" * 9, texts[seed - 1])
        for seed, text in enumerate(texts)
    ]
    docs = make_df(
        spark, rows, "text string, close string, too_far string, unrelated string"
    )
    for (comparisons,) in docs.select(
        fingerprints.compare_texts(*docs.columns)
    ).collect():
        assert [entry.is_candidate for entry in comparisons] == [
            True,
            True,
            True,
            False,
        ]
        assert [entry.is_verified for entry in comparisons] == [
            True,
            True,
            False,
            False,
        ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(0, 6))
def test_verification_matches_full_levenshtein_distance(left, right, max_edits):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert is_within_edit_distance(left, right, max_edits) == (row[-1] <= max_edits)


def test_groups_match_brute_force(spark):
    originals = [prose(seed, 900) for seed in range(8)]
    texts = [
        apply_random_edits(text, n, n + seed)
        for seed, text in enumerate(originals)
        for n in (12, 0, 2, 3)
    ]
    texts += [originals[0] + "tail" * n for n in (5, 3, 1)] + ["", None, originals[1]]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_edit_distance(texts[a] or "", texts[b] or "", 8)
    ]
    docs = make_docs_from_rows(spark, [*enumerate(texts), (None, originals[0])])
    actual = dict(
        collect_sorted_tuples(
            fingerprints.edit_distance_groups(docs), "doc_id", "component_id"
        )
    )
    assert actual == {None: None} | reference_connected_components(
        range(len(texts)), edges
    )


def test_short_text_groups_match_brute_force(spark):
    # Both the texts and their edits are synthetic.
    originals = [prose(size, 200)[:size] for size in range(9, 400, 6)]
    texts = originals + [
        apply_random_edits(text, 8, seed) for seed, text in enumerate(originals)
    ]
    texts += ["", "ж", "ж" * 9, "ж" * 17, "ж" * 26]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_edit_distance(texts[a], texts[b], 8)
    ]
    groups_df = fingerprints.edit_distance_groups(make_docs_from_texts(spark, texts))
    actual = dict(collect_sorted_tuples(groups_df, "doc_id", "component_id"))
    assert actual == reference_connected_components(range(len(texts)), edges)


def test_texts_within_edit_distance_always_share_a_segment_key():
    for seed in range(4_000):
        similarity = fingerprints.EditSimilarity(max_edits=seed % 11)
        # Use distinct characters to rule out accidental key matches.
        text = "".join(
            chr(0x4E00 + i) for i in range(similarity.max_edits + seed % 331)
        )
        edited_text = apply_random_edits(text, similarity.max_edits, seed)
        assert np.isin(
            similarity.segment_keys(text), similarity.segment_keys(edited_text)
        ).any()
