"""Jobs that run each operator on its full input table with production parameters."""

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lower, lpad, sha2, size

from spokewise.llm.batches import sanitized_text, with_arrow_columns
from spokewise.llm.bpe import Codec
from spokewise.llm.chat import format_conversations
from spokewise.llm.decontamination import with_contamination
from spokewise.llm.html_text import fit_token_weights, with_main_text
from spokewise.llm.inputs import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    is_held_out,
    read_corpus,
    resolve_tokenizer_path,
    read_training_labels,
)
from spokewise.llm.lines import MAX_EDITS, remove_repeated_lines
from spokewise.llm.passages import remove_repeated_passages
from spokewise.llm.quality_classifier import fit_quality_model, with_quality
from spokewise.llm.quality_rules import with_rule_verdicts
from spokewise.llm.reply_trees import build_reply_chains
from spokewise.llm.simhash import MAX_DISTANCE, near_duplicate_groups
from spokewise.llm.token_counts import PieceAutomaton, with_token_counts

__all__ = [
    "conversations_formatted",
    "documents_bpe_round_trip",
    "documents_contamination",
    "documents_near_duplicates",
    "documents_quality_rules",
    "documents_quality_scores",
    "documents_token_counts",
    "documents_without_repeated_lines",
    "documents_without_repeated_passages",
    "pages_main_text",
]

# Plain DuckDB SQL equivalent of documents_contamination.
CONTAMINATION_SQL = (
    files("spokewise.llm") / "sql" / "documents_contamination.sql"
).read_text("utf-8")


def conversations_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask that selects the assistant's text."""
    return format_conversations(
        build_reply_chains(read_corpus(spark, data_dir, "conversations"))
    )


def documents_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = BYTE_BPE_FILE
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded bytes."""
    codec = Codec.from_rank_file(resolve_tokenizer_path(ranks))

    def compute_digests(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        id_digests = [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ]
        return [
            ids.value_lengths(),
            id_digests,
            [hashlib.sha256(data).hexdigest() for data in codec.decode(ids)],
        ]

    # Encode and decode in one Python step so each task needs one worker and token IDs never pass through the JVM.
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_arrow_columns(
        _read_texts(spark, data_dir), compute_digests, schema, sanitized_text()
    ).drop("text")


def documents_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 13-grams and the matching benchmark items for each document."""
    overlap_df = with_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def documents_near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ID among its near duplicates."""
    groups_df = near_duplicate_groups(
        _read_texts(spark, data_dir), max_distance=max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it passes the heuristic rules."""
    return with_rule_verdicts(_read_texts(spark, data_dir)).drop("text", "rejected_by")


def documents_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout split."""
    docs = _read_texts(spark, data_dir)
    scored_df = with_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def documents_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = PIECE_BPE_FILE
) -> DataFrame:
    """Count each document's words, greedily matched word pieces and out-of-vocabulary words."""
    automaton = PieceAutomaton.from_file(resolve_tokenizer_path(vocabulary))
    return with_token_counts(_read_texts(spark, data_dir), automaton).drop("text")


def documents_without_repeated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return every document with exact and near duplicates of earlier corpus lines removed."""
    return remove_repeated_lines(read_corpus(spark, data_dir, "documents"), max_edits)


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return every document with duplicates of earlier long paragraphs and passages removed."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents"))


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on pages with a main content element."""
    pages = read_corpus(spark, data_dir, "pages")
    return with_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
