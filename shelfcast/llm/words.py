"""Tokenize batches of text in any Unicode script into lowercase, dictionary-encoded words."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.blocks import (
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    find_true_runs,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, stored as UTF-32 bytes.

    The words of text ``i`` are ``distinct[index[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words: runs of letters and combining marks with at least one letter."""
    code_points, text_offsets = to_code_points(texts)
    lowercase_table, is_mark = _build_character_tables(code_points)
    lowercased = lowercase_table.take(code_points)
    in_word = lowercased != 0
    starts, ends = find_true_runs(in_word, text_offsets)
    word_offsets = lengths_to_offsets(ends - starts)
    words = to_binary_array(lowercased[in_word], word_offsets)
    if is_mark.any():
        has_letter = ~np.logical_and.reduceat(
            is_mark[code_points[in_word]], word_offsets[:-1]
        )
        words = words.filter(has_letter)
        starts = starts[has_letter]
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and combining-mark lookup tables, indexed by code point.

    Non-word characters map to 0 in the lowercase table.
    """
    is_present = np.zeros(code_points.max(initial=127) + 1, bool)
    is_present[:128] = True
    is_present[code_points[code_points > 127]] = True
    lowercase_table = np.zeros(len(is_present), np.uint32)
    is_mark = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_table[code_point], is_mark[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "M",
            )
    return lowercase_table, is_mark
