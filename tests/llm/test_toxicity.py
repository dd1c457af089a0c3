"""Tests for the toxicity classifier chain on held-out texts. The toxic examples are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm import toxicity
from shelfcast.llm.logistic import SparseMatrix, fit_logistic
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)

SCHEMA = "text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def example(number: int) -> tuple:
    is_insult = number % 7 == 0
    is_threat = number % 11 == 0
    toxic_suffix = (
        f" {('Blorp', 'snarf')[number % 2]}," * is_insult + " zwack!" * is_threat
    )
    return (
        prose(number, 30) + toxic_suffix,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_case_rows = [
        (None, 0, 0, 0),
        ("", None, None, None),
        *[example(7)] * 50,
        (prose(1), 0, None, 0),
    ]
    labelled_df = make_df(
        spark, [*map(example, range(500)), *edge_case_rows], SCHEMA
    ).coalesce(2)
    return toxicity.train_chain(with_conflicting_columns(labelled_df), CATEGORIES)


def test_predicts_all_categories_correctly_on_held_out_texts(spark, chain):
    held_out = [example(number) for number in range(1_000, 1_300)]
    docs = make_docs_from_texts(spark, [text for text, *_ in held_out])
    probabilities = np.array(
        collect_column_values(docs, toxicity.toxicity("text", chain))
    )
    np.testing.assert_array_equal(
        probabilities >= chain.thresholds, [labels for _, *labels in held_out]
    )


def test_downstream_models_train_on_out_of_fold_probabilities(monkeypatch):
    rng = np.random.default_rng(0)
    signal = (rng.random(400) < 0.3).astype(float)
    matrix = SparseMatrix.empty(400).with_column(signal)
    matrix = matrix.only(matrix.value > 0)
    folds = np.arange(400) % 4
    recorded_inputs = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, n_features, targets):
        recorded_inputs.append(features.value[features.column == 1])
        return original_fit_link(features, n_features, targets)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    toxicity.fit_chain_models(matrix, np.column_stack([signal, signal]), folds)
    baseline = recorded_inputs[-1]
    toxicity.fit_chain_models(
        matrix, np.column_stack([np.where(folds == 0, 0, signal), signal]), folds
    )

    np.testing.assert_array_equal(recorded_inputs[-1][folds == 0], baseline[folds == 0])
    assert not np.allclose(recorded_inputs[-1][folds == 1], baseline[folds == 1])


def test_sparsely_labelled_category_uses_upstream_predictions():
    word_ids = np.arange(600) % 30
    is_toxic = (word_ids < 10).astype(float)
    matrix = SparseMatrix((600, 30), np.arange(600), word_ids, np.ones(600))
    sparse_labels = np.where(np.arange(600) < 30, is_toxic, np.nan)
    (first_model, second_model), _ = toxicity.fit_chain_models(
        matrix, np.column_stack([is_toxic, sparse_labels]), np.arange(600) % 7
    )
    assert second_model.weights[-1] > 0 and not second_model.weights[:-1].any()
    probabilities = second_model.probabilities(
        matrix.with_column(first_model.probabilities(matrix))
    )
    np.testing.assert_array_equal(probabilities > 0.5, is_toxic)


def test_drop_toxic_scans_full_text_and_retains_edge_case_rows(spark, chain):
    long_text = prose(5, 100_000)
    rows = [
        (1, long_text + " blorp"),
        (2, long_text),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "ka"),
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
        (4,),
    ]
    assert toxicity.drop_toxic(make_docs_from_texts(spark, []), chain).count() == 0


def test_flags_nothing_without_training_data(spark):
    chain = toxicity.train_chain(make_df(spark, [], SCHEMA), CATEGORIES)
    assert (
        toxicity.drop_toxic(make_docs_from_texts(spark, ["blorp", None]), chain).count()
        == 2
    )


def test_sample_size_is_capped_and_seed_words_only_categorize_toxic_texts(spark):
    docs = make_docs_from_texts(
        spark, ["you IDIOT", "the trash is out", "idiots", None]
    )
    labels = make_df(
        spark,
        [(0, 1), (1, 0), (2, 1), (3, 1), (9, 1), (None, 1)],
        "doc_id long, toxic int",
    )
    seeded_df = toxicity.with_seeded_categories(toxicity.labelled_sample(docs, labels))
    assert collect_sorted_tuples(seeded_df, "doc_id", "insult", "contempt") == [
        (0, 1, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert toxicity.labelled_sample(docs, labels, max_examples=2).count() == 2


def test_logistic_regression_recovers_observed_rates():
    binary_feature = np.repeat([0.0, 1.0], 100)
    matrix = SparseMatrix.empty(200).with_column(binary_feature)
    targets = np.concatenate([np.arange(100) < 20, np.arange(100) < 70]).astype(float)
    probabilities = fit_logistic(matrix, targets).probabilities(matrix)
    assert probabilities[[0, -1]] == pytest.approx([0.2, 0.7], abs=0.01)


def test_best_threshold_separates_classes_without_splitting_ties():
    probabilities = np.array([0.9, 0.4, 0.4, 0.1, 0.1, 0.3])
    targets = np.array([1, 1, 0, 0, 0, np.nan])
    assert toxicity.best_threshold(probabilities, targets) == pytest.approx(0.2)
    assert toxicity.best_threshold(probabilities, np.zeros(6)) == 0.5
