"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import random
import string

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.bpe import (
    Codec,
    with_decoded_bytes,
    with_token_ids,
    with_verified_token_ids,
    compile_word_pattern,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)
from tests.tables import create_df

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "'",
    "s",
    "ll",
    "a",
    "é",
    "7",
    "!",
    "😀",
    "\u0301",
]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=30,
    )
)
def test_whitespace_and_apostrophe_splitting_matches_tiktoken(
    codec, library_encoding, texts
):
    assert codec.encode(
        pa.array(texts)
    ).to_pylist() == library_encoding.encode_ordinary_batch(texts)


@pytest.mark.parametrize(
    ("first", "kind"), [("a", r"\p{L}"), ("7", r"\p{N}"), ("!", r"[^\s\p{L}\p{N}]")]
)
def test_character_classes_match_tiktoken_for_every_code_point(first, kind):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "expected", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    is_word = compile_word_pattern().fullmatch
    continuation_chars = {
        character for character in characters if is_word(first + character)
    }
    assert not continuation_chars ^ set(
        reference.decode(reference.encode_ordinary(characters))
    )


def test_encoding_of_newly_assigned_code_points_matches_tiktoken(
    codec, library_encoding
):
    texts = ["\U000323b0's", "it\u088f'll", "7\U00011de0'd"]
    assert codec.encode(
        pa.array(texts)
    ).to_pylist() == library_encoding.encode_ordinary_batch(texts)


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "ACGT", "-", "=-", " ", "\n", "0", string.ascii_lowercase, "語日本"],
)
def test_encoding_of_very_long_words_matches_tiktoken(
    codec, library_encoding, alphabet
):
    word = "".join(random.Random(1).choices(alphabet, k=5_000))
    texts = [word, " " + word[:1_001], word[:256], word[:257]]
    assert codec.encode(
        pa.array(texts)
    ).to_pylist() == library_encoding.encode_ordinary_batch(texts)


def test_leftmost_lowest_rank_pair_merges_first():
    codec = Codec(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"aa": 257, b"ab": 258}
    )
    assert codec.encode(pa.array(["aaa", "abc", "aab"])).to_pylist() == [
        [257, 97],
        [97, 256],
        [257, 98],
    ]


def test_document_round_trip_is_lossless(spark, codec, library_encoding):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> isn't special", generate_text(1, 150_000)]
    result = with_decoded_bytes(
        with_token_ids(make_documents(spark, texts), codec), codec
    )
    expected = [
        (library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert collect_by_doc_id(result, "token_ids", "decoded") == expected


def test_unknown_ids_decode_to_null(spark, codec):
    token_ids = [None, [], [15496, 995], [15496, 50256], [-1], [None]]
    result = with_decoded_bytes(
        create_df(spark, "doc_id long, token_ids array<int>", enumerate(token_ids)),
        codec,
    )
    assert collect_by_doc_id(result, "decoded") == [
        b"",
        b"",
        b"Hello world",
        None,
        None,
        None,
    ]


def test_verified_ids_decode_to_original_text(spark, codec, library_encoding):
    actual = collect_by_doc_id(
        with_verified_token_ids(make_documents(spark, EDGE_CASE_TEXTS), codec),
        "token_ids",
        "round_trips",
    )
    assert actual == [
        (library_encoding.encode_ordinary(text or ""), True) for text in EDGE_CASE_TEXTS
    ]
