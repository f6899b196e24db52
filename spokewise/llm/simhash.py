"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct
from xxhash import xxh64_intdigest

from spokewise.llm.batches import sanitized_text, with_arrow_columns
from spokewise.llm.documents import DOCUMENT_KEY, document_key, join_annotations
from spokewise.llm.pigeonhole import find_hamming_edges
from spokewise.operators.components import connected_components
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the bigint ``fingerprint`` of each ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has a fingerprint of zero.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        sanitized_text(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    A group is a connected component whose edges link fingerprints at most ``max_distance`` bits apart. Rows with
    null or duplicate ids are included, and a group with only null ids has a null ``component_id``.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    group_stats = grouped.groupBy("component").agg(
        F.min("doc_id").alias("lowest_id"), count("*").alias("n_rows")
    )
    labelled = lookup(
        grouped, materialize(group_stats.filter("n_rows > 1")), ["component"]
    )
    return labelled.select(
        "doc_id", "fingerprint", coalesce("lowest_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by a hash of the text and then by the other columns, compared as strings.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    key_counts = materialize(
        grouped.groupBy("component", struct(*DOCUMENT_KEY).alias("key")).count()
    )
    group_stats = key_counts.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("count").alias("n_rows")
    )
    candidates = lookup(
        key_counts,
        materialize(group_stats.filter("n_rows > 1")),
        ["component"],
        "inner",
    )
    is_first = col("key") == col("first")
    is_repeated = col("count") > 1

    # A tie-breaking shuffle is only needed when a group's first document key occurs in multiple rows.
    excluded_keys = candidates.filter(~is_first | is_repeated).select(
        "key.*", lit(True).alias("is_set_aside")
    )
    unique_docs = join_annotations(docs, excluded_keys).filter(
        col("is_set_aside").isNull()
    )
    tied_docs = join_annotations(
        docs, candidates.filter(is_first & is_repeated).select("key.*"), "inner"
    )
    deduped_docs = tied_docs.groupBy(*DOCUMENT_KEY).agg(
        min_by("doc", col("doc").cast("string")).alias("doc")
    )
    return unique_docs.select("doc").union(deduped_docs.select("doc")).select("doc.*")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``component``. Fingerprints are deduplicated before the search."""
    keyed = docs.select("doc_id", *document_key(), "text")
    fingerprints = materialize(with_fingerprints(keyed, shingle_words).drop("text"))
    edges = find_hamming_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bits[row] = 2 * bit_counts > len(hashes)
    return [np.packbits(bits, bitorder="little").view("<i8")]
