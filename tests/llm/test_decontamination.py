"""Test the FM-index and the contamination rule against a brute-force scan."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spokewise.llm import decontamination
from spokewise.llm.decontamination import (
    FIRST_WORD,
    Phrases,
    decontaminate,
    with_contamination,
)
from spokewise.llm.fm_index import FMIndex, build_suffix_array
from spokewise.llm.words import split_words
from spokewise.operators import joins
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    capture_return_values,
    make_documents_with_ids,
)
from tests.tables import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text: str | None, benchmark: list[tuple]) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = reference_tokenize(item_text)
        for window in (
            [
                item_words[start : start + 13]
                for start in range(max(1, len(item_words) - 12))
            ]
            if item_words
            else []
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 9),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(base_symbols, repeats, phrase):
    symbols = base_symbols * repeats + [3]
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    _, starts = FMIndex(np.array(symbols)).find(np.array([[*phrase, 0]]))
    assert sorted(starts) == [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"),
    [(1 << 22, 1 << 22), (300, 400)],
    ids=["whole", "in pieces"],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    long_item = generate_text(1, 40)
    short_item = generate_text(2, 13)
    rng = random.Random(0)
    benchmark = [
        (9, long_item),
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (3, "Two-words"),
        (4, "..."),
    ]
    benchmark += [(5, None), (None, "nameless"), (6, "la " * 14)]
    halves = short_item.split()[:6], short_item.split()[6:]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item,
        *map(" ".join, halves),
        "la " * 200,
        "TWO, words! nameless",
        "two " + "la " * 12,
    ]
    for seed in range(100, 130):
        start = rng.randrange(28)
        passage = rng.choice([" ", ",\n", "_"]).join(
            long_item.split()[start : start + rng.randint(11, 20)]
        )
        texts.append(
            f"{generate_text(seed, rng.choice([0, 5, 300]))} {passage} {rng.choice(['', short_item, 'two words'])}"
        )

    result_df = with_contamination(
        make_documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, benchmark),
        shard_bytes=shard_bytes,
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "items", "contaminated"
    ) == [reference_contamination(t, benchmark) for t in texts]


def test_drops_contaminated_documents_and_removes_hits_below_threshold(spark):
    item = generate_text(1, 13)
    at_threshold, below_threshold = (
        f"😀{generate_text(2, 100)} ({item}) {generate_text(3, n)}" for n in (147, 148)
    )
    docs = make_documents(
        spark, [at_threshold, below_threshold, "clean", None]
    ).selectExpr("*", "-1L AS n_chars")
    cleaned_text = below_threshold.replace(item, "")
    result_df = decontaminate(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert sorted(result_df.collect()) == [
        (1, cleaned_text, len(cleaned_text)),
        (2, "clean", -1),
        (3, None, -1),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = with_contamination(
        make_documents(spark, ["some words", None]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False),
        (0, 0, False),
    ]


def test_windows_are_deduplicated_and_searched_in_batches(monkeypatch):
    monkeypatch.setattr(decontamination, "PHRASES_PER_SEARCH", 1)
    phrases = Phrases.of(
        pa.table({"item_id": ["1", "2", "3"], "text": ["a b c", "b c d", "b"]}),
        window=2,
    )
    shard = split_words(pa.array(["c a b c"]))
    windows, starts = phrases.find(FMIndex(shard.ids + FIRST_WORD), shard.vocabulary)
    assert len(phrases.firsts) == 4
    matches = [
        (start, sorted(phrases.items[window].as_py()))
        for window, start in zip(windows, starts)
    ]
    assert sorted(matches) == [(1, ["1"]), (2, ["1", "2"]), (2, ["3"])]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["few hits", "many hits"]
)
def test_multi_block_benchmark_materializes_hits_without_text(
    spark, monkeypatch, broadcast_bytes
):
    items = [(item_id, generate_text(item_id, 15)) for item_id in range(8)]
    doc_rows = [
        (item_id, f"{text} {generate_text(100 + item_id, 700)} {items[item_id - 1][1]}")
        for item_id, text in items
    ]
    docs = make_documents_with_ids(
        spark,
        [
            *doc_rows,
            doc_rows[0],
            (None, items[0][1]),
            (20, None),
            (21, generate_text(21, 50)),
        ],
    )
    docs = docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    expected_flagged_df = with_contamination(docs, benchmark)
    expected_clean_df = decontaminate(docs, benchmark)

    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 400)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    materialized_dfs = capture_return_values(
        monkeypatch, decontamination, "materialize"
    )
    assert_same_rows(with_contamination(docs, benchmark), expected_flagged_df)
    assert_same_rows(decontaminate(docs, benchmark), expected_clean_df)
    assert materialized_dfs and all(
        hits.columns == ["digest", "items", "spans"] and hits.count() <= 9
        for hits in materialized_dfs
    )
