"""End-to-end pipeline tests. The corpus, including its toxic text and addresses, is synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.sources.tables import table_path
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    prose,
    replace_words,
    with_conflicting_columns,
)

CLEAN_TEXTS = {n: prose(n, 150, "aa" if n % 4 else "bb") for n in range(120)}
TOXIC_TEXTS = {n: f"{prose(n)} blorp" for n in range(200, 230)}
EDGE_CASE_TEXTS = {
    300: None,
    301: "12345",
    302: CLEAN_TEXTS[1],
    303: replace_words(CLEAN_TEXTS[2], [40]),
    304: f"{prose(304)} kalo@example.org {prose(305)}",
    305: prose(306, 5_000),
}


def write_corpus(spark, data_dir: str, texts: dict[int, str | None]) -> str:
    rows = [
        (
            doc_id,
            text,
            "bb" if doc_id in CLEAN_TEXTS and doc_id % 4 == 0 else "aa",
            None,
            None,
        )
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(make_df(spark, rows + rows[:1], DOCUMENT_SCHEMA))
    docs.coalesce(1).write.parquet(table_path(data_dir, "documents"))
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in texts if doc_id < 220]
    make_df(spark, labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        table_path(data_dir, "labels")
    )
    return data_dir


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        str(tmp_path_factory.mktemp("corpus")),
        CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS,
    )


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, corpus, library_tokenizer
):
    expected_texts = CLEAN_TEXTS | {
        304: EDGE_CASE_TEXTS[304].replace("kalo@example.org", "[EMAIL]"),
        305: EDGE_CASE_TEXTS[305],
    }
    expected = []
    for doc_id, text in expected_texts.items():
        ids = np.array([*library_tokenizer.encode(text).ids, 2], "<u4")
        chunks = np.split(ids, range((len(ids) - 1) % 1_024 + 1, len(ids), 1_024))
        expected += [(doc_id, i, zlib.crc32(chunk)) for i, chunk in enumerate(chunks)]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, corpus), "doc_id", "piece", "ids_crc32"
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), {})).count() == 0
    )


def test_predicts_languages_for_training_and_held_out_splits(spark, corpus):
    for row in (
        queries.predicted_languages(spark, corpus).filter("doc_id < 120").collect()
    ):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.lang_pred == ("aa" if row.doc_id % 4 else "bb")


def test_unlabelled_toxic_documents_are_flagged(spark, corpus):
    flagged_df = queries.toxicity_scores(spark, corpus).filter("toxic")
    assert collect_sorted_tuples(flagged_df, "doc_id") == [
        (doc_id,) for doc_id in TOXIC_TEXTS
    ]
