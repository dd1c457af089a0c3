"""Byte-level BPE for whole texts, producing the same ids as the ``tokenizers`` library.

Each block of texts is split into chunks, mostly words, which are deduplicated and passed to the
backtracking encoder. Decoding gathers the token bytes through an offset table.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.backtracking import NO_TOKEN, BacktrackingEncoder
from shelfcast.llm.blocks import (
    to_binary_array,
    buffers,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
)
from shelfcast.session import add_library_to_worker_path

ENCODE_BLOCK_BYTES = 4 << 20

_DECODE_BATCH_SIZE = 256
_SINGLE_WORD_PATTERN = r"^ ?\pL+$"

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_PUNCTUATION = b"!#$%&*,.:;?"


def _build_unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up back to bytes. Visible bytes need no mapping."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}


_UNICODE_TO_BYTES = _build_unicode_to_bytes()


class BpeCodec:
    """Encodes and decodes blocks of texts. Lookup tables are built lazily in each process."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        special_tokens: Mapping[str, int],
    ) -> None:
        self._vocabulary = vocabulary
        self._merges = merges
        self._special_tokens = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    def __reduce__(self) -> tuple:
        return BpeCodec, (self._vocabulary, self._merges, self._special_tokens)

    @classmethod
    def from_file(cls, path: str) -> BpeCodec:
        """Read a ``tokenizers`` JSON file. Its truncation and padding settings are not applied."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _require_plain_byte_level(spec)
        model = spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token.translate(_UNICODE_TO_BYTES): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (left.translate(_UNICODE_TO_BYTES), right.translate(_UNICODE_TO_BYTES))
                for left, right in merges
            ],
            {added["content"]: added["id"] for added in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of 32-bit ids and each text's offsets into it."""
        content, offsets = buffers(texts)
        split_points = self._safe_cuts(content, offsets)
        chunks = to_binary_array(content, split_points).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.large_string()))
        ids, chunk_offsets = buffers(encoded.take(chunks.indices), np.uint32)
        return ids, chunk_offsets[np.searchsorted(split_points, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode ids into texts. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        table = self._offset_table
        unk_id = len(table) - 1
        content, bounds = buffers(
            table.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        return [
            str(content[a:b], "utf-8", "replace") for a, b in pairwise(bounds[offsets])
        ]

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._vocabulary, self._merges)

    @cached_property
    def _offset_table(self) -> pa.Array:
        """Token bytes in one buffer, indexed by id, with a trailing empty entry for unknown ids."""
        by_id = {
            token_id: token.encode("latin-1")
            for token, token_id in self._vocabulary.items()
        }
        by_id |= {
            token_id: token.encode() for token, token_id in self._special_tokens.items()
        }
        tokens = [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)]
        content = np.frombuffer(b"".join(tokens), np.uint8)
        return to_binary_array(
            content, lengths_to_offsets([len(token) for token in tokens])
        )

    def _safe_cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split points that no piece or special token spans, so chunks can be deduplicated.

        Splits fall before a space that follows non-whitespace, before punctuation that follows a
        lowercase letter, and after a newline between two visible ASCII characters.
        """
        reserved = "".join(self._special_tokens).encode()
        padded = np.concatenate([np.zeros(2, np.uint8), content, np.zeros(1, np.uint8)])
        before_previous = padded[:-2]
        previous = padded[1:-1]
        current = padded[2:]
        after_visible = (previous > ord(" ")) & ~_is_in(
            before_previous, _MULTIBYTE_SPACE_BYTES
        )
        after_letter = (previous >= ord("a")) & (previous <= ord("z"))
        is_split = after_visible & _is_in(current, b" ".translate(None, reserved))
        is_split |= after_letter & _is_in(
            current, _PUNCTUATION.translate(None, reserved)
        )
        line_starts = np.flatnonzero(_is_in(previous, b"\n".translate(None, reserved)))
        neighbours = np.stack([before_previous[line_starts], current[line_starts]])
        is_split[line_starts] = (
            (neighbours > ord(" ")) & (neighbours <= ord("~"))
        ).all(axis=0)
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as a binary value. Single-word chunks skip pre-tokenization."""
        is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN)
        for token in self._special_tokens:
            is_word = pc.and_not(is_word, pc.match_substring(chunks, token))
        word_ids = to_binary_array(
            *self._encoder.encode(*buffers(chunks.filter(is_word)))
        )
        other_ids = self._split_and_encode(
            chunks.filter(pc.invert(is_word)).to_pylist()
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        indices = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(indices)

    def _split_and_encode(self, chunks: Sequence[str]) -> pa.Array:
        pieces, bounds, special_ids = [], [0], {}
        for chunk in chunks:
            for part in self._special.split(chunk):
                if part in self._special_tokens:
                    # A single byte encodes to one id, used as a placeholder for the special token.
                    special_ids[len(pieces)] = self._special_tokens[part]
                    pieces.append(b"?")
                    continue
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    pieces.append(piece.translate(_UNICODE_TO_BYTES).encode("latin-1"))
            bounds.append(len(pieces))
        ids, offsets = self._encoder.encode(
            *buffers(pa.array(pieces, pa.large_binary()))
        )
        ids[offsets[list(special_ids)]] = list(special_ids.values())
        return to_binary_array(ids, offsets[bounds])


def encode(text: Column | str, codec: BpeCodec) -> Column:
    """Encode the whole text as an array of token ids, which is empty for null or empty text.

    No special tokens are added, but any that appear literally in the text get their own ids.
    """
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)

    def encode_block(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_codec.value.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    return map_texts(text, encode_block, "array<int>", ENCODE_BLOCK_BYTES)


def decode(ids: Column | str, codec: BpeCodec) -> Column:
    """Decode an array of ids, skipping null and unknown ids. A null array is treated as empty."""
    spark = SparkSession.active()
    add_library_to_worker_path(spark)
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
            block = id_lists.slice(start, _DECODE_BATCH_SIZE)
            offsets = lengths_to_offsets(
                pc.list_value_length(block).fill_null(0).to_numpy()
            )
            texts += broadcast_codec.value.decode(
                block.flatten().fill_null(NO_TOKEN).to_numpy(), offsets
            )
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, codec: BpeCodec) -> Column:
    """Encode and decode the whole text in one pass, to audit a tokenizer without storing the ids.

    Returns a struct of ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded_sha256`` (of the decoded text in UTF-8). Null text is treated as empty.
    """
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)

    def audit_block(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_codec.value.encode(texts)
        decoded = broadcast_codec.value.decode(ids, offsets)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            ids_sha256=[
                hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets)
            ],
            decoded_sha256=[
                hashlib.sha256(text.encode()).hexdigest() for text in decoded
            ],
        )

    return_type = "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>"
    return map_texts(text, audit_block, return_type, ENCODE_BLOCK_BYTES)


def _is_in(content: np.ndarray, values: bytes) -> np.ndarray:
    mask = np.zeros(len(content), bool)
    for value in values:
        mask |= content == value
    return mask


def _require_plain_byte_level(spec: Mapping[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            added[option] for added in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalizing or affixes"
        )
