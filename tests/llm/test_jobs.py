"""Test the jobs and the pipeline on the sample corpus and on synthetic cases."""

import hashlib
import html
import re
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokewise.llm import jobs
from spokewise.sources.workspace import Workspace
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    collect_by_doc_id,
    generate_text,
    make_documents_with_ids,
)
from tests.tables import assert_same_rows, create_df


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def test_contamination_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = connection.sql(jobs.CONTAMINATION_SQL).fetchall()
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(jobs.documents_contamination(spark, small_dir), expected)


def test_bpe_round_trip_digests_match_reference_library(
    spark, small_dir, library_encoding
):
    def compute_digests(doc: dict) -> tuple:
        token_ids = library_encoding.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    assert_same_rows(
        jobs.documents_bpe_round_trip(spark, small_dir),
        map(compute_digests, read_rows(small_dir, "documents")),
    )


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    scored_by_id = {
        row.doc_id: row
        for row in jobs.documents_quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labelled_rows = [
        (scored_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(sample_dir, "labels")
    ]
    is_correct = [
        row.predicted == quality for row, quality in labelled_rows if row.held_out
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)

    flipped_labels = [
        (row.doc_id, quality ^ row.held_out) for row, quality in labelled_rows
    ]
    create_df(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir) / "documents.parquet")
    assert_same_rows(
        jobs.documents_quality_scores(spark, tmp_path), scored_by_id.values()
    )


def test_quality_rules_agree_with_labels(spark, sample_dir):
    verdicts_by_id = {
        row.doc_id: row
        for row in jobs.documents_quality_rules(spark, sample_dir).collect()
    }
    labelled_rows = [
        (verdicts_by_id[label["doc_id"]], label["quality"])
        for label in read_rows(sample_dir, "labels")
    ]
    is_correct = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_main_text_matches_article_for_every_sample_page(spark, sample_dir):
    def extract_article(page: dict) -> tuple:
        blocks = re.split(
            r"<[^>]+>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        jobs.pages_main_text(spark, sample_dir),
        map(extract_article, read_rows(sample_dir, "pages")),
    )


def write_corpus(
    spark,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark: list[tuple],
) -> None:
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")) | {
        "lang": lit(None).cast("string")
    }
    make_documents_with_ids(spark, docs).withColumns(extra_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_df(spark, "item_id long, text string", benchmark).write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_removes_expected_documents(spark, tmp_path, library_encoding):
    clean = {n: generate_text(n, 100 + 50 * n) for n in range(30)}
    low_quality = {100 + n: text.replace(" ", "$$ ") for n, text in clean.items()}
    benchmark_item = generate_text(500, 40)
    unique_text = generate_text(501, 100)
    injected = {
        200: None,
        201: clean[1],
        202: f"{clean[2]}x\n{unique_text}",
        203: f"{clean[29]} and more",
        204: f"{generate_text(502, 200)} {benchmark_item}",
    }
    docs = [*(clean | low_quality | injected).items(), (0, clean[0])]
    write_corpus(
        spark,
        tmp_path,
        docs,
        [(n, int(n in clean)) for n in clean | low_quality],
        [(1, benchmark_item)],
    )

    encoded_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    stage_dfs = [
        Workspace(spark, tmp_path / "out").read(f"corpus/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_ids = [
        [0, *clean, 201, 202, 203, 204],
        [0, *clean, 202, 203, 204],
        [*clean, 202, 204],
        [*clean, 202],
    ]
    assert [collect_by_doc_id(df, "doc_id") for df in stage_dfs] == expected_ids
    assert {tuple(df.columns) for df in stage_dfs} == {
        ("doc_id", "text", *COLLIDING_COLUMN_NAMES, "lang")
    }
    assert set(stage_dfs[-1].first()[2:]) == {"mine", None}
    assert list(
        map(library_encoding.decode, collect_by_doc_id(encoded_df, "token_ids"))
    ) == [*clean.values(), unique_text]
    assert collect_by_doc_id(encoded_df, "round_trips") == [True] * (len(clean) + 1)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_rows_and_empty_tables(spark, tmp_path, name, stage):
    write_corpus(
        spark, tmp_path, [(None, None), (None, "some words")], labels=[], benchmark=[]
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert stage(spark, docs, tmp_path).count() == (
        1 if name == "quality_classifier" else 2
    )
    assert stage(spark, docs.limit(0), tmp_path).isEmpty()
