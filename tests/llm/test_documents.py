"""Test that annotations join correctly regardless of the broadcast threshold and only annotated documents are shuffled."""

import pytest
from pyspark.sql.functions import array, spark_partition_id

from spokewise.llm import documents
from spokewise.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    pack_documents,
    join_annotations,
)
from spokewise.operators import joins
from tests.llm.corpus import capture_return_values, make_documents_with_ids
from tests.tables import assert_same_rows


@pytest.fixture(autouse=True)
def notes_are_large(monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "screen_words", [1, 2, 1 << 20], ids=["no screen", "full screen", "sparse screen"]
)
def test_join_annotations_matches_plain_join(spark, monkeypatch, how, screen_words):
    monkeypatch.setattr(documents, "SCREEN_WORDS", screen_words)
    edge_case_rows = [
        (None, None),
        (None, "x"),
        (None, ""),
        (3, "x"),
        (3, "x"),
        (3, None),
    ]
    docs = make_documents_with_ids(
        spark,
        [
            *((doc_id, "x" * (doc_id % 3)) for doc_id in range(-150, 150)),
            *edge_case_rows,
        ],
    )
    annotations = (
        docs.filter("text = 'x' OR text IS NULL")
        .select(*document_key(), array("doc_id").alias("note"))
        .distinct()
    )
    assert_same_rows(
        join_annotations(docs, annotations, how),
        pack_documents(docs, *document_key()).join(annotations, DOCUMENT_KEY, how),
    )


def test_unannotated_documents_are_prefiltered_by_id(spark, monkeypatch):
    prefilter_results, salted_joins = (
        capture_return_values(monkeypatch, documents, name)
        for name in ("_screened", "lookup")
    )
    docs = spark.range(5_000).selectExpr("id AS doc_id", "hex(id) AS text")
    assert (
        join_annotations(
            docs, docs.filter("doc_id < 100").select(*document_key())
        ).count()
        == 5_000
    )
    candidates_df, _ = prefilter_results[0]
    assert 100 <= candidates_df.count() < 105 and not salted_joins


def test_skewed_document_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "20")
    docs = spark.range(30_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    annotated_df = join_annotations(
        docs, docs.select(*document_key()).distinct(), "inner"
    )
    partition_sizes = [
        size for _, size in annotated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000
