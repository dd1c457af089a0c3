"""Fixtures for the BPE codec and the reference tokenizer it must match."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.bpe import BpeCodec
from shelfcast.llm.queries import load_codec


@pytest.fixture(scope="session")
def codec() -> BpeCodec:
    return load_codec()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
