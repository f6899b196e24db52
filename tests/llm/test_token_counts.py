"""Test the longest-match automaton against brute-force prefix matching and a WordPiece library."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from spokewise.llm.inputs import PIECE_BPE_FILE, resolve_tokenizer_path
from spokewise.llm.token_counts import WORD_PATTERN, PieceAutomaton, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)

VOCABULARIES = st.sets(st.text("ab", min_size=1, max_size=5), max_size=12)


def greedy_token_count(
    word: str, start_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    if not word:
        return 0
    piece = max(filter(word.startswith, start_pieces), key=len, default=None)
    suffix_count = piece and greedy_token_count(
        word[len(piece) :], continuation_pieces, continuation_pieces
    )
    return None if suffix_count is None else 1 + suffix_count


@settings(max_examples=300, deadline=None, database=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_token_counts_match_greedy_reference(start_pieces, continuation_pieces, words):
    automaton = PieceAutomaton(start_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, start_pieces, continuation_pieces) for word in words
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_standalone_word_start_marker_is_matched_as_regular_piece(
    start_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton({"", *start_pieces}, continuation_pieces)
    prefixed_pieces = {f"▁{piece}" for piece in ("", *start_pieces)}
    assert list(map(automaton.count, words)) == [
        greedy_token_count(f"▁{word}", prefixed_pieces, continuation_pieces)
        for word in words
    ]


def test_words_without_start_piece_begin_with_standalone_marker():
    automaton = PieceAutomaton.from_file(resolve_tokenizer_path(PIECE_BPE_FILE))
    # Expected pieces: marker + ten digits; marker + 7; marker + ñ; marker + ñ + u; no matching piece.
    assert [automaton.count(word) for word in ("1234567890", "7", "ñ", "ñu", "𐍈")] == [
        11,
        2,
        2,
        3,
        None,
    ]


def test_loads_wordpiece_vocabulary_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n##a\n")
    automaton = PieceAutomaton.from_file(tmp_path / "vocab.txt")
    assert [automaton.count(word) for word in ("unaffable", "un", "able", "unaf")] == [
        3,
        1,
        None,
        None,
    ]


def test_document_token_counts_match_wordpiece_library(spark):
    path = resolve_tokenizer_path(PIECE_BPE_FILE)
    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(len(model)))
    vocabulary = {
        piece if piece[0] == "▁" else f"##{piece}": token_id
        for token_id, piece in enumerate(pieces)
    }
    reference_tokenizer = WordPiece(
        vocabulary, unk_token="##<unk>", max_input_chars_per_word=10_000
    )

    def compute_expected_counts(text: str | None) -> tuple[int, int, int]:
        words = regex.findall(WORD_PATTERN, text or "")
        token_ids = [
            token.id
            for word in words
            for token in reference_tokenizer.tokenize(f"▁{word}")
        ]
        return len(words), len(token_ids), token_ids.count(0)

    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 300,
        "Don't ##split 3.14, 𐍈𐍈 or €5!",
        generate_text(1, 30_000),
    ]
    result_df = with_token_counts(
        make_documents(spark, texts), PieceAutomaton.from_file(path)
    )
    assert collect_by_doc_id(result_df, "n_words", "n_tokens", "n_unknown") == list(
        map(compute_expected_counts, texts)
    )
