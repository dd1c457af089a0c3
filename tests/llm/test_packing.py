"""Tests that sequence packing preserves all tokens and is as efficient as best-fit decreasing."""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pandas as pd
import pytest

from shelfcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.building import make_df
from tests.llm.corpora import (
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_packing(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize(
    "lengths",
    [
        (
            np.random.default_rng(0).lognormal(6.3, 1, 3_000).astype(int) % 1_024 + 1
        ).tolist(),
        [1] * 5_000 + [600] * 3 + [512] * 7,
    ],
    ids=["mixed", "ties"],
)
def test_packing_is_valid_and_as_efficient_as_best_fit_decreasing(spark, lengths):
    chunks_df = with_conflicting_columns(
        make_df(spark, list(enumerate(lengths)), "offset int, length long")
    )
    packed = pack_chunks(chunks_df).toPandas()
    assert list(packed.columns) == [*chunks_df.columns[1:], "sequence_id", "offset"]
    assert sorted(packed.length) == sorted(lengths)
    assert_contiguous_packing(packed, 1_024)
    assert packed.sequence_id.nunique() <= 1.002 * best_fit_decreasing(lengths, 1_024)


def test_sequences_preserve_document_token_ids_in_order(
    spark, codec, library_tokenizer
):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "x<|endoftext|>",
        prose(1, 3_000),
    ]
    rows = [*enumerate(texts), (None, "b"), (None, "b")]
    chunks_df = chunk_documents(
        make_docs_from_rows(spark, rows), codec, end_id=2, capacity=16, with_ids=True
    )
    checkpointed_df = pack_chunks(chunks_df, capacity=16).checkpoint()
    packed = checkpointed_df.toPandas().sort_values(["doc_id", "piece"])
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(checkpointed_df).collect()
    }
    assert_contiguous_packing(packed, 16)
    assert packed.doc_id.isna().sum() == 2

    for doc_id, text in enumerate(texts):
        expected = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        doc_chunks = packed[packed.doc_id == doc_id]
        reconstructed_ids = []
        assert doc_chunks.piece.tolist() == list(range(-(-len(expected) // 16)))
        assert (doc_chunks.length[1:] == 16).all()
        for chunk in doc_chunks.itertuples():
            ids = sequences[chunk.sequence_id][
                chunk.offset : chunk.offset + chunk.length
            ]
            assert (chunk.start, chunk.ids_crc32) == (
                len(reconstructed_ids),
                zlib.crc32(np.array(ids, "<u4")),
            )
            reconstructed_ids += ids
        assert reconstructed_ids == expected


def test_packing_empty_input_returns_no_rows(spark, codec):
    assert (
        pack_chunks(
            chunk_documents(make_docs_from_texts(spark, []), codec, end_id=2)
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 1_025])
def test_packing_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 1024"):
        pack_chunks(make_df(spark, [(length,)], "length long"))
