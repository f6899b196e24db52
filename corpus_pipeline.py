"""Convert raw documents to token ids: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
All stages but the last preserve the input columns, whatever their names, and modify only ``text`` and ``n_chars``.
Texts are never truncated, null text is treated as empty, null ids sort last, and empty input gives empty output.
Duplicate rows are treated identically until the near-duplicate stage keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from spokewise.llm.bpe import Codec, with_verified_token_ids
from spokewise.llm.decontamination import decontaminate
from spokewise.llm.inputs import (
    BYTE_BPE_FILE,
    read_corpus,
    resolve_tokenizer_path,
    read_training_labels,
)
from spokewise.llm.lines import deduplicate_lines
from spokewise.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_model,
)
from spokewise.llm.simhash import drop_near_duplicates
from spokewise.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop rejected documents. Without labels, drop only those with no words."""
    return drop_low_quality_documents(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty as a result."""
    return deduplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with only minor overlap."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the ``round_trips`` decoding check."""
    encoded = with_verified_token_ids(
        docs, Codec.from_rank_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trips",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``corpus/<stage>`` and reading it back."""
    workspace = Workspace(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
