"""Test that the backtracking BPE encoder matches the tokenizers library and round-trips text."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import backtracking, bpe
from shelfcast.llm.blocks import buffers
from tests.building import make_df
from tests.llm.corpora import (
    prose,
    make_docs_from_rows,
    make_docs_from_texts,
    collect_column_values,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  a test's\n\n end \n",
    "a <|endoftext|>'s<|endoftext|><|endoftext| b",
    "nbsp\xa0 next  　 é é\x85 x",
    "日本語 🙂🙂 \x00\x1c 12345678901234567890",
    "a" * 50_001,
    "ab" * 20_000 + " " * 20_000 + "=" * 9_999,
    prose(1, 30_000, "bb"),
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    ".",
    "!",
    "the",
    "a",
    "é",
    "\xa0",
    "1",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_library_and_round_trips(codec, library_tokenizer, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids, offsets) == texts


@pytest.mark.parametrize("fewest_in_step", [1, 100, 10_000])
@pytest.mark.parametrize("pair_slots", [7, 100_003])
def test_backtracking_matches_rank_based_merging_on_all_short_words(
    monkeypatch, fewest_in_step, pair_slots
):
    monkeypatch.setattr(backtracking, "_FEWEST_IN_STEP", fewest_in_step)
    monkeypatch.setattr(backtracking, "_PAIR_SLOTS", pair_slots)
    merges = [
        ("a", "a"),
        ("a", "b"),
        ("b", "a"),
        ("aa", "b"),
        ("ab", "ab"),
        ("a", "ba"),
        ("aa", "a"),
    ]
    tokens = [*map(chr, range(256)), *map("".join, merges)]
    encoder = backtracking.BacktrackingEncoder(
        {token: n for n, token in enumerate(tokens)}, merges
    )

    def merge_by_rank(parts: list[str]) -> list[str]:
        while candidates := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    words = [
        "".join(chars)
        for length in range(1, 11)
        for chars in product("ab", repeat=length)
    ]
    ids, offsets = encoder.encode(*buffers(pa.array(words)))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [tokens[n] for n in ids[start:end]] == merge_by_rank(list(word))


def test_encoding_matches_library_across_full_vocabulary(codec, library_tokenizer):
    shuffled_ids = np.random.default_rng(0).permutation(50_257)
    texts = codec.decode(shuffled_ids, np.r_[0:50_257:50, 50_257])
    texts += [
        text.replace(" ", separator) for separator in ("", "\n") for text in texts
    ]
    ids, offsets = codec.encode(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert ids[start:end].tolist() == library_tokenizer.encode(text).ids


def test_library_does_not_split_single_word_pattern_matches(library_tokenizer):
    characters = pa.array(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = characters.filter(
        pc.match_substring_regex(characters, bpe._SINGLE_WORD_PATTERN)
    )
    assert (
        len(
            library_tokenizer.pre_tokenizer.pre_tokenize_str(
                "".join(letters.to_pylist())
            )
        )
        == 1
    )


def test_edge_case_and_long_texts_round_trip_in_spark(spark, codec, library_tokenizer):
    docs = with_conflicting_columns(make_docs_from_texts(spark, EDGE_CASE_TEXTS))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]

    assert collect_column_values(docs, bpe.encode("text", codec)) == expected
    assert collect_column_values(docs, bpe.round_trip("text", codec)) == [
        (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(expected, texts)
    ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, codec, library_tokenizer
):
    partial_char_ids = library_tokenizer.encode("🙂").ids[:1]
    id_lists = [None, [], [64, None, -5, 99_999, 50_256], partial_char_ids]
    df = make_df(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert collect_column_values(df, bpe.decode("ids", codec)) == [
        "",
        "",
        "a<|endoftext|>",
        "�",
    ]


def test_handles_duplicate_rows_and_empty_input(spark, codec):
    encoded_df = make_docs_from_rows(spark, [(None, "a"), (None, "a")]).select(
        bpe.encode("text", codec)
    )
    assert [ids for (ids,) in encoded_df.collect()] == [[64], [64]]
    assert (
        collect_column_values(
            make_docs_from_texts(spark, []), bpe.round_trip("text", codec)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
