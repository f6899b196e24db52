"""Test passage deduplication against exact all-pairs Jaccard similarity and on injected duplicate passages."""

import random
import time
from pathlib import Path

import pytest

from spokewise.llm import passages
from spokewise.llm.minhash import Banding
from spokewise.llm.passages import remove_repeated_passages
from spokewise.operators import joins
from spokewise.runtime import SHUFFLE_CLEANUP_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    brute_force_components,
    generate_text,
    capture_return_values,
    make_documents_with_ids,
)
from tests.tables import assert_same_rows


def shingles(paragraph: str) -> frozenset:
    words = paragraph.split()
    return frozenset(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def test_banding_is_tuned_to_target_recall():
    banding = Banding.tuned(0.8, 0.99)
    assert banding == Banding(bands=12, rows=5)
    assert (
        banding.collision_chance(0.8) >= 0.99 and banding.collision_chance(0.3) < 0.03
    )
    with pytest.raises(ValueError):
        Banding.tuned(0.01, 0.99)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_paragraph_groups_match_brute_force(
    spark, monkeypatch, many_partitions, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(passages, "TILE_CHARS", 1_000)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(0)
    texts = [generate_text(seed, 80) for seed in range(8)]
    for i in range(90):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(80)] = f"edit{i}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    component_ids = brute_force_components(
        list(map(shingles, texts)), lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    # A paragraph-length window only matches exact duplicates, so near duplicates must be found by LSH banding.
    result_df = remove_repeated_passages(
        make_documents(spark, texts), min_words=80, passage_words=80, recall=0.9999
    )
    assert collect_by_doc_id(result_df, "text") == [
        text if component_ids[doc_id] == doc_id else ""
        for doc_id, text in enumerate(texts)
    ]
    assert 8 < len(set(component_ids)) < len(set(texts))


def test_large_near_duplicate_cluster_is_resolved_without_full_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "TILE_CHARS", 20_000)
    tiled_dfs = capture_return_values(monkeypatch, passages, "with_probe_tiles")
    texts = [f"{generate_text(1, 79)} number{i}" for i in range(1_000)]
    result_df = remove_repeated_passages(
        make_documents(spark, texts), min_words=80, passage_words=80
    )
    assert (
        collect_by_doc_id(result_df, "text") == texts[:1] + [""] * 999 and not tiled_dfs
    )


def test_embedded_passages_are_removed_except_first_occurrence(spark):
    rng = random.Random(0)
    shared_passages = [generate_text(seed, 51) for seed in range(20)]
    contexts = [
        (
            generate_text(100 + n, rng.randint(1, 200)),
            generate_text(200 + n, rng.randint(1, 200)),
        )
        for n in range(60)
    ]
    embedded_passages = [
        shared_passages[n % 20].replace(" ", "\n", n % 3) for n in range(60)
    ]
    texts = [
        f"{before} {passage} {after}"
        for (before, after), passage in zip(contexts, embedded_passages)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(300 + n, 100)} {n}\n{generate_text(0, 30)}"
            for n in range(5)
        ),
        generate_text(400, 50_000),
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents(spark, texts + clean_texts)),
        "text",
        "removed_spans",
    )

    assert actual[:20] + actual[60:] == [
        (text, []) for text in texts[:20] + clean_texts
    ]
    for original, (before, after), (deduplicated, [(start, end)]) in list(
        zip(texts, contexts, actual)
    )[20:]:
        assert (
            deduplicated == original[:start] + original[end:]
            and len(original[start:end].split()) >= 51
        )
        assert deduplicated.startswith(
            before.rpartition(" ")[0]
        ) and deduplicated.endswith(after.partition(" ")[2])


def test_embedded_duplicate_is_fully_removed_when_its_windows_first_occur_elsewhere(
    spark,
):
    passage = [f"wörd{i}" for i in range(90)]
    fragments = [" ".join(passage[start : start + 36]) for start in range(55)]
    contexts = [
        (f"{generate_text(n, 40)} before{n} ", f" after{n} {generate_text(10 + n, 40)}")
        for n in range(3)
    ]
    texts = fragments + [" ".join(passage).join(context) for context in contexts]
    actual = collect_by_doc_id(
        remove_repeated_passages(make_documents(spark, texts)), "text"
    )
    assert actual[-2:] == ["".join(context) for context in contexts[1:]]


def test_removes_near_duplicates_spanning_short_paragraphs(spark):
    first = generate_text(1, 29)
    second = generate_text(2, 30)
    prefix = generate_text(3, 25)
    one_word_lines = generate_text(4, 300).replace(" ", "\n")
    texts = [
        f"{first} one\n{second}",
        f"{first} two\n{second}",
        f"{prefix}\n{first} three\n\n{second}",
        one_word_lines,
    ]
    result_df = remove_repeated_passages(make_documents(spark, texts))
    assert collect_by_doc_id(result_df, "text") == [
        texts[0],
        "",
        f"{prefix}\n",
        one_word_lines,
    ]


def test_handles_null_ids_duplicate_ids_and_repeats_within_document(spark):
    shared_text = generate_text(1, 300)
    repeated_passage = generate_text(2, 40)
    rows = [
        (None, shared_text),
        (7, shared_text),
        (7, shared_text),
        (8, shared_text.replace(" ", "\n", 99)),
        (9, f"{repeated_passage}\nend\n{repeated_passage}"),
    ]
    expected = [
        (None, "", len(shared_text)),
        (7, shared_text, 0),
        (7, shared_text, 0),
        (8, "", len(shared_text)),
    ]
    result_df = remove_repeated_passages(make_documents_with_ids(spark, rows)).drop(
        "removed_spans"
    )
    assert_same_rows(
        result_df, [*expected, (9, f"{repeated_passage}\nend\n", len(repeated_passage))]
    )


def test_common_passage_boundaries_are_resolved_before_shuffle(spark, monkeypatch):
    shuffled_dfs = capture_return_values(monkeypatch, passages, "_with_copies")
    contexts = [
        (
            f"{generate_text(100 + n, 20)} before{n} ",
            f" after{n} {generate_text(500 + n, 20)}",
        )
        for n in range(200)
    ]
    texts = [generate_text(1, 70).join(context) for context in contexts]
    docs = make_documents_with_ids(spark, list(enumerate(texts))[::-1]).coalesce(1)
    assert collect_by_doc_id(remove_repeated_passages(docs), "text") == texts[:1] + [
        "".join(context) for context in contexts[1:]
    ]
    assert shuffled_dfs[-1].count() < len(texts)


def test_shuffle_files_of_completed_steps_are_cleaned_up(spark):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    existing_files = list_shuffle_files()
    result_df = remove_repeated_passages(
        make_documents(spark, [generate_text(1, 100)] * 2)
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - existing_files
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )
    assert collect_by_doc_id(result_df, "text") == [generate_text(1, 100), ""]
