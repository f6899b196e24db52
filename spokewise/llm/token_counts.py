"""Count greedy WordPiece tokens in linear time, without building the tokens (LinMaxMatch)."""

from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spokewise.llm.batches import sanitized_text, with_arrow_columns
from spokewise.llm.words import split_words

# Each punctuation mark and symbol counts as a separate word.
WORD_PATTERN = r"[^\s\p{P}\p{S}]+|\S"

# The roots of the two tries, and the sentinel failure link for nodes that cannot emit a piece.
WORD_START, INSIDE_WORD, STUCK = 0, 1, -1


class PieceAutomaton:
    """A trie of word-initial pieces and a trie of continuation pieces, connected by failure links.

    When no edge matches the next character, longest-match tokenization pops pieces off the front of the node's
    string. Each node stores the number of pieces popped (``_popped``) and the node for the remainder (``_failure``).

    An empty initial piece is the standalone word-boundary marker. It counts as a piece and is used when no longer
    initial piece matches.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure, self._popped = [STUCK] * len(self._edges), [0] * len(self._edges)
        if WORD_START in terminal_nodes:
            self._failure[WORD_START], self._popped[WORD_START] = INSIDE_WORD, 1
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                self._failure[node], self._popped[node] = (
                    (INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Load a SentencePiece ``.model``, or a WordPiece vocabulary with ``##``-prefixed continuation pieces."""
        if Path(path).suffix != ".model":
            pieces = list(filter(None, Path(path).read_text("utf-8").split("\n")))
            return cls(
                (p for p in pieces if p[:2] != "##"),
                (p[2:] for p in pieces if p[:2] == "##"),
            )
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = model.is_control, model.is_unknown, model.is_byte
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls(
            (p[1:] for p in pieces if p[0] == "▁"), (p for p in pieces if p[0] != "▁")
        )

    def count(self, word: str) -> int | None:
        """Return the number of longest-match pieces in a non-empty word, or ``None`` if it cannot be tokenized."""
        edges, node, n_pieces = self._edges, WORD_START, 0
        for character in word:
            if character in edges[node]:
                node = edges[node][character]
                continue
            node, n_popped = self._fall_back(node, character)
            if node == STUCK:
                return None
            n_pieces += n_popped
        while node not in (INSIDE_WORD, STUCK):
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return n_pieces if node == INSIDE_WORD else None

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until an edge matches. Return its target node and the number of pieces popped."""
        n_popped = 0
        while True:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
            if node == STUCK:
                return STUCK, 0
            if character in self._edges[node]:
                return self._edges[node][character], n_popped

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node


def with_token_counts(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text``; all are 0 for null or blank text.

    A word that cannot be tokenized counts as one unknown token. Matching is case-sensitive, word length is
    unlimited, and no shuffle is required.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_arrow_columns(
        docs, partial(_count_slice, automaton), schema, sanitized_text()
    )


def _count_slice(automaton: PieceAutomaton, texts: pa.Array) -> list[np.ndarray]:
    """Run the automaton once per distinct whitespace-delimited segment and sum the counts per text."""
    find_words = regex.compile(WORD_PATTERN).findall

    def count_segment(segment: str) -> tuple[int, int, int]:
        piece_counts = list(
            map(
                automaton.count, [segment] if segment.isalnum() else find_words(segment)
            )
        )
        n_unknown = piece_counts.count(None)
        return len(piece_counts), sum(filter(None, piece_counts)) + n_unknown, n_unknown

    segments = split_words(texts, fold_case=False)
    distinct_segments = segments.vocabulary.view(pa.string()).to_pylist()
    segment_counts = np.fromiter(
        map(count_segment, distinct_segments), np.dtype((np.int64, 3))
    )
    return [segments.sum_by_text(column[segments.ids]) for column in segment_counts.T]
