"""Test language identification against a reference n-gram backoff model and on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import (
    identify_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    SYLLABLES,
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
TRAINING = [
    (prose(n, 40 - 5 * k, lang), lang)
    for k, lang in enumerate(SYLLABLES)
    for n in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "aa"),
        ("unlabelled words", None),
        ("", "bb"),
        ("123", "digits only"),
    ]
    return train_language_model(
        make_df(spark, TRAINING + edge_case_rows, SCHEMA).coalesce(2)
    )


def plain_scores(text: str) -> dict[str, float]:
    def extract_features(word: str, size: int) -> list[str]:
        ngrams = [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
        return [ngram for ngram in ngrams if ngram != " "] if size else [word]

    counts = {(lang, size): Counter() for lang in SYLLABLES for size in range(6)}
    for sample, lang in TRAINING:
        for size in range(6):
            counts[lang, size].update(
                f for word in sample.split() for f in extract_features(word, size)
            )

    def log_frequency(word: str, lang: str) -> float:
        for size in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, size)
                if any(f in counts[k, size] for k in SYLLABLES)
            ]
            if known_features:
                lang_counts = counts[lang, size]
                return np.mean(
                    [
                        (
                            math.log10(lang_counts[f] / lang_counts.total())
                            if lang_counts[f]
                            else -7
                        )
                        for f in known_features
                    ]
                )
        return -7

    likelihoods = {
        k: 10 ** np.mean([log_frequency(w, k) for w in text.lower().split()])
        for k in SYLLABLES
    }
    return {
        lang: value / sum(likelihoods.values()) for lang, value in likelihoods.items()
    }


def test_scores_match_reference_backoff(spark, model):
    texts = [
        "ka",
        "KA Wü",
        "kalomitansure öchwüzergäschi",
        "qqkq xyz",
        "e",
        "жа ka lo be zzz",
    ]
    for text, prediction in zip(
        texts,
        collect_column_values(
            make_docs_from_texts(spark, texts), identify_language("text", model)
        ),
    ):
        scores = plain_scores(text)
        assert prediction == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )


def test_classifies_held_out_documents_using_full_text(spark, model):
    held_out = [
        (prose(100 + n, 6, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    held_out.append((prose(1, 20_000, "aa") + " " + prose(2, 60_000, "cc"), "cc"))
    predictions = collect_column_values(
        make_docs_from_texts(spark, [t for t, _ in held_out]),
        identify_language("text", model),
    )
    assert [prediction.lang for prediction in predictions] == [
        lang for _, lang in held_out
    ]


def test_texts_without_letters_are_undetermined_and_ties_use_most_common_language(
    spark, model
):
    docs = make_docs_from_texts(spark, [None, "", "12 ... 3", "́ ½", "日本語"])
    assert collect_column_values(docs, identify_language("text", model)) == [
        *[("und", 0.0)] * 4,
        ("aa", pytest.approx(1 / 3)),
    ]
    invalid_utf8 = F.unhex(F.lit("6B61FF")).cast("string")
    assert (
        collect_column_values(docs, identify_language(invalid_utf8, model))[0].lang
        == "aa"
    )


def test_filter_keeps_high_confidence_rows_and_preserves_columns(spark, model):
    rows = [
        (1, "ka lo"),
        (1, "ka lo"),
        (None, "wü zer"),
        (2, None),
        (3, "42"),
        (4, "日本語"),
    ]
    docs = with_conflicting_columns(make_docs_from_rows(spark, rows))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "row") == [
        (None, "row"),
        (1, "row"),
        (1, "row"),
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs, model, languages=["bb"]), "text"
    ) == [("wü zer",)]


def test_model_respects_max_features_and_handles_empty_input(spark):
    small_model = train_language_model(
        make_df(spark, TRAINING, SCHEMA).coalesce(1), 1, max_features=5
    )
    assert 0 < len(small_model.log_gain) <= 5 * 2 * len(SYLLABLES)
    empty_model = train_language_model(make_df(spark, [], SCHEMA))
    assert collect_column_values(
        make_docs_from_texts(spark, ["ka"]), identify_language("text", empty_model)
    ) == [("und", 0.0)]
    assert filter_by_language(make_docs_from_texts(spark, []), empty_model).count() == 0


@pytest.mark.parametrize("max_features", [0, 20])
def test_long_tail_words_are_scored_exactly(spark, max_features):
    large_model = train_language_model(
        make_df(spark, TRAINING, SCHEMA).coalesce(2), 5, max_features
    )
    texts = [text for text, _ in TRAINING] + [prose(99, 30, lang) for lang in SYLLABLES]
    texts += ["KA Wü", "kalomitansure öchwüzergäschi", "qqkq qqkq xyz", "e", "日本語"]
    rows = [*enumerate(texts), (0, texts[0]), (-1, None), (-2, "12"), (None, "")]
    expected = {key: ("und", 0.0) for key, _ in rows}
    for key, scores in enumerate(map(plain_scores, texts)):
        expected[key] = max(scores, key=scores.get), pytest.approx(
            max(scores.values()), abs=1e-9
        )
    predictions = identify_languages(
        make_docs_from_rows(spark, rows), large_model, "doc_id"
    ).collect()
    assert Counter(row.key for row in predictions) == Counter(key for key, _ in rows)
    assert [row[1:] for row in predictions] == [
        expected[row.key] for row in predictions
    ]
    with pytest.raises(ValueError, match="identify_languages"):
        identify_language("text", large_model)


def test_long_tail_word_is_not_attributed_to_another_language(spark):
    training_rows = [("ka " * 5 + "lo " * 4, "aa"), ("lo lo be tz ung zer wü", "bb")]
    large_model = train_language_model(
        make_df(spark, training_rows, SCHEMA).coalesce(1), max_features=1
    )
    docs = with_conflicting_columns(
        make_docs_from_rows(spark, [(1, "lo"), (1, "be"), (2, None), (3, "")])
    )
    filtered_df = filter_by_language(docs, large_model, languages=["aa"])
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [(1, "lo")]
