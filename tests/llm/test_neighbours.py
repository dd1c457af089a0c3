"""Tests for nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.neighbours import BitQuantizer, build_index, search
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_recall_and_scores_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 48)) * rng.uniform(0.5, 2, (1_500, 1)) + 3
    vectors[500:1_000] = vectors[500]
    df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    results = search(
        build_index(df), df.filter("vec_id % 2 = 0"), block_rows=400
    ).toPandas()

    n_correct = 0
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        nearest = np.argsort(distances, kind="stable")[:10]
        assert rows["rank"].tolist() == list(range(1, 11))
        assert rows.score.tolist() == pytest.approx(distances[rows.vec_id], rel=1e-12)
        assert (
            query_id not in range(500, 1_000)
            or rows.vec_id.tolist() == nearest.tolist()
        )
        n_correct += len(set(nearest) & set(rows.vec_id))
    assert n_correct >= 0.99 * 750 * 10


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(1).normal(size=(2_000, 64))
    quantizer = BitQuantizer.around(vectors.mean(axis=0))
    codes, radii, alignments = quantizer.encode(vectors[1:])
    ((squared_distances, errors),) = quantizer.estimate(
        vectors[:1], codes, radii, alignments
    )
    deviations = (
        squared_distances - np.square(vectors[1:] - vectors[0]).sum(axis=1)
    ) / errors
    assert codes.shape == (1_999, 32)
    assert abs(deviations.mean()) < 0.1 and np.mean(np.abs(deviations) < 3) > 0.99


def test_search_skips_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [1.0, -2.0]), (2, [1.0, -2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA).coalesce(1))
    assert collect_sorted_tuples(search(build_index(df), df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, 4.0),
        (2, 1, 0, 2.0),
        (2, 2, 1, 4.0),
    ]


@pytest.mark.parametrize("n_copies", [0, 1, 2])
def test_search_handles_empty_input_and_all_vectors_at_centroid(spark, n_copies):
    df = make_df(spark, [(vec_id, [3.0, 4.0]) for vec_id in range(n_copies)], SCHEMA)
    results = search(build_index(df), df)
    assert collect_sorted_tuples(results, "score") == [(0.0,)] * n_copies * (
        n_copies - 1
    )
