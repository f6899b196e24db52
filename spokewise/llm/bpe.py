"""Byte-level BPE encoding and decoding, implemented in SQL and run by an in-process DuckDB in each task."""

import base64
from bisect import bisect_left
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from spokewise.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    sanitized_text,
    with_arrow_columns,
)
from spokewise.llm.words import split_bytes, text_bytes

# Pre-tokenization pattern for byte-level vocabularies. Each match is a word, and tokens never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and digits added after Unicode 16. Pre-tokenization is pinned to that version to
# match tiktoken, so these are treated as punctuation.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EEE
    11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""

ROWS_PER_QUERY = 1 << 18

# Each row of `state` holds one token of a word and the next token. Each iteration finds the word's leftmost
# lowest-rank pair, drops the left row and replaces the right row with the merged token. A word has converged when
# none of its pairs is in the merge table. Words that are already in the vocabulary skip merging.
MERGE_WORDS_SQL = """
WITH RECURSIVE
whole AS (SELECT word, 0 AS position, id AS token FROM words JOIN vocabulary USING (bytes)),
state (word, position, token, following, is_final) AS (
    SELECT word, position, token, following, false FROM word_bytes ANTI JOIN whole USING (word)
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) | position) AS rank_and_position
            FROM state JOIN merges ON token = head AND following = tail
            WHERE NOT is_final
            GROUP BY word
        ), contraction AS (
            SELECT word, (rank_and_position >> 32)::INT AS merged, (rank_and_position & 4294967295)::INT AS place
            FROM lowest
        )
        SELECT
            word,
            if(position > place, position - 1, position),
            if(position = place + 1, merged, token),
            if(position = place - 1, merged, following),
            place IS NULL
        FROM state LEFT JOIN contraction USING (word)
        WHERE NOT is_final AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM (SELECT word, position, token FROM state WHERE is_final UNION ALL FROM whole)
ORDER BY word, position
"""

JOIN_TOKENS_SQL = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_tokens
FROM sequence_tokens JOIN vocabulary USING (id)
GROUP BY sequence
"""


class Codec:
    """A BPE tokenizer over ranked byte strings, which must include all 256 bytes. A token's rank is its id.

    Only the lookup tables are serialized to tasks. Each task opens its own single-threaded, in-memory database.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {"bytes": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
        )
        self._lengths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
            np.int32
        )
        merges = [
            {
                "head": ranks[token[:split_at]],
                "tail": ranks[token[split_at:]],
                "rank": rank,
            }
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._merges = pa.Table.from_pylist(
            merges, pa.schema(dict.fromkeys(["head", "tail", "rank"], pa.int32()))
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_database"
        }

    @classmethod
    def from_rank_file(cls, path: str) -> "Codec":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Each distinct chunk is split once, and each distinct word is merged once."""
        chunks, text_offsets = _split_chunks(texts)
        matches = map(compile_word_pattern().findall, chunks.dictionary.to_pylist())
        chunk_words = pa.array(matches, pa.list_(pa.binary()))
        words = chunk_words.values.dictionary_encode()
        chunk_tokens = _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            chunk_words.offsets,
        )
        return _concat_lists(chunk_tokens.take(chunks.indices), text_offsets)

    def decode(self, sequences: pa.ListArray) -> list[bytes | None]:
        """Decode each sequence of token ids to bytes, or to ``None`` if any id is null or out of vocabulary."""
        slices = slice_by_size(sequences.value_lengths().to_numpy(), ROWS_PER_QUERY)
        return [
            data for row_slice in slices for data in self._join(sequences[row_slice])
        ]

    def _join(self, sequences: pa.ListArray) -> list[bytes | None]:
        ids = sequences.flatten()
        lengths = sequences.value_lengths().to_numpy()
        sequence_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        token_table = pa.table(
            {
                "sequence": sequence_ids,
                "position": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            }
        )
        decoded = [None if length else b"" for length in lengths]
        for sequence_id, data, n_matched in self._query(
            JOIN_TOKENS_SQL, sequence_tokens=token_table
        ).fetchall():
            decoded[sequence_id] = data if n_matched == lengths[sequence_id] else None
        return decoded

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > 2 * self._lengths.max()
        long_ids = [
            self._encode_long_word(word) for word in words.filter(is_long).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                self._merge(words.filter(~is_long)),
                pa.array(long_ids, pa.list_(pa.int32())),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_long, kind="stable")))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to the words by running the recursive query on size-bounded batches."""
        merged = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), ROWS_PER_QUERY
        ):
            data, offsets = text_bytes(words[row_slice])
            word_ids = np.arange(len(offsets) - 1, dtype=np.int32)
            parent_ids = np.repeat(word_ids, np.diff(offsets))
            positions = (np.arange(len(data)) - offsets[parent_ids]).astype(np.int32)
            ids = self._byte_ids[np.frombuffer(data, np.uint8)]
            next_ids = pa.array(np.roll(ids, -1), mask=np.roll(positions, -1) == 0)
            result = self._query(
                MERGE_WORDS_SQL,
                words=pa.table({"word": word_ids, "bytes": words[row_slice]}),
                word_bytes=pa.table(
                    {
                        "word": parent_ids,
                        "position": positions,
                        "token": ids,
                        "following": next_ids,
                    }
                ),
            ).to_arrow_table()
            word_offsets = sizes_to_offsets(np.bincount(result["word"].to_numpy()))
            merged.append(
                pa.ListArray.from_arrays(word_offsets, result["token"].combine_chunks())
            )
        return pa.concat_arrays(merged)

    def _encode_long_word(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, since one merge iteration per byte would take quadratic time.

        A token sequence is the BPE encoding of its bytes if the same holds for every adjacent pair. Two windows can
        therefore be spliced at any token they share at the same offset. If they share none, the later window is
        extended back to the start of an earlier token and re-encoded.
        """
        stride = int(self._lengths.max())
        spans = [
            (start, start + 2 * stride)
            for start in range(0, len(word) - stride, stride)
        ]
        windows = list({word[start:stop] for start, stop in spans})
        cache = dict(zip(windows, self._merge(pa.array(windows)).to_pylist()))
        encoded: list[tuple[int, int]] = []
        for start, stop in spans:
            while True:
                if (window := word[start:stop]) not in cache:
                    cache[window] = self._merge(pa.array([window]))[0].as_py()
                tokens = list(
                    zip(
                        (
                            start + sizes_to_offsets(self._lengths[cache[window]])
                        ).tolist(),
                        cache[window],
                    )
                )
                overlap_start = bisect_left(encoded, (start,))
                if shared := (
                    set(tokens).intersection(encoded[overlap_start:])
                    if start
                    else tokens
                ):
                    break
                start = encoded[overlap_start - 1][0]
            splice_key = (min(shared)[0],)
            encoded[bisect_left(encoded, splice_key) :] = tokens[
                bisect_left(tokens, splice_key) :
            ]
        return [token for _, token in encoded]

    def _query(self, statement: str, **tables: pa.Table) -> "duckdb.DuckDBPyRelation":
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement)

    @cached_property
    def _database(self) -> "duckdb.DuckDBPyConnection":
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        connection.register("ranks", self._vocabulary)
        connection.register("pairs", self._merges)
        connection.execute(
            "CREATE TABLE vocabulary AS SELECT id, bytes, hex(bytes) AS hex FROM ranks"
        )
        connection.execute("CREATE TABLE merges AS FROM pairs")
        return connection


def with_token_ids(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``. Null or empty text produces an empty array.

    Special tokens are not supported, so their strings are encoded as ordinary text. Does not shuffle.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
        sanitized_text(),
    )


def with_verified_token_ids(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_ids`` as in :func:`with_token_ids`, and ``round_trips``, true if they decode back to the text.

    Encoding and decoding run in a single UDF, so each task needs only one Python worker.
    """

    def encode_and_verify(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [
            ids,
            pc.equal(pa.array(codec.decode(ids), pa.binary()), texts.cast(pa.binary())),
        ]

    return with_arrow_columns(
        docs,
        encode_and_verify,
        "token_ids array<int>, round_trips boolean",
        sanitized_text(),
    )


def with_decoded_bytes(df: DataFrame, codec: Codec) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. A null array is treated as empty; any unknown id yields null."""
    ids = coalesce(col("token_ids").try_cast("array<int>"), array())
    return with_arrow_columns(
        df, lambda sequences: [codec.decode(sequences)], "decoded binary", ids
    )


def compile_word_pattern() -> "regex.Pattern":
    """Compile ``WORD_PATTERN`` with letters and digits limited to Unicode 16. ASCII is checked first as a fast path."""
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CHARACTERS
    )
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    digit = rf"[0-9[\p{{N}}--[{excluded}]]]"
    return regex.compile(
        WORD_PATTERN.replace(r"\p{L}", letter).replace(r"\p{N}", digit), regex.VERSION1
    )


def _split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``WORD_PATTERN`` always starts a word.

    Returns the dictionary-encoded chunks and the offset of each text's first chunk.
    """
    data, text_offsets = text_bytes(texts)
    values = np.frombuffer(data, np.uint8)
    is_space = values == ord(" ")
    is_visible = (values > ord(" ")) & (values < 127)
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[text_offsets] = True
    same_text = ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_space[1:] & is_visible[:-1]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & same_text
    offsets = np.flatnonzero(is_boundary)
    return split_bytes(data, offsets).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
