"""Shared tokenizer fixtures."""

import base64
from pathlib import Path

import pytest
import tiktoken

from spokewise.llm.bpe import WORD_PATTERN, Codec
from spokewise.llm.inputs import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def codec() -> Codec:
    return Codec.from_rank_file(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
