"""Join annotations back to their source documents while preserving any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokewise.operators.joins import HOT_SHARE, fits_broadcast, lookup
from spokewise.runtime import materialize

DOCUMENT_KEY = ["doc_order", "text_hash"]

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
SCREEN_WORDS = 1 << 20
HOT_ID_ROWS = 1_000


def document_key() -> list[Column]:
    """Return the key columns that identify and order documents: ``doc_id`` (nulls last), then a hash of the text.

    Rows with the same id and text are treated as one document and receive the same annotations.
    """
    doc_order = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [doc_order.alias("doc_order"), xxhash64("text").alias("text_hash")]


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``columns``, avoiding name collisions with intermediate columns."""
    return docs.select(struct("*").alias("doc"), *columns)


def join_annotations(docs: DataFrame, notes: DataFrame, how: str = "left") -> DataFrame:
    """Pack the documents and left- or inner-join ``notes``, which must have at most one row per document key.

    A small annotation table is broadcast. Otherwise, only documents that pass a Bloom filter of the annotated ids are
    shuffled. If there are enough annotations to saturate the filter, all documents are shuffled.
    """
    packed_df, notes = pack_documents(docs, *document_key()), materialize(notes)

    def join(df: DataFrame) -> DataFrame:
        # lookup() would rescan all texts to detect hot keys, which can only exist if there is a hot id.
        if _has_hot_id(packed_df):
            return lookup(df, notes, DOCUMENT_KEY, how)
        return df.join(notes.hint("merge"), DOCUMENT_KEY, how)

    if fits_broadcast(notes):
        return lookup(packed_df, notes, DOCUMENT_KEY, how)
    if notes.count() > 64 * SCREEN_WORDS:
        return join(packed_df)
    candidates, unmatched = _screened(packed_df, notes)
    return (
        join(candidates)
        if how == "inner"
        else join(candidates).unionByName(unmatched, allowMissingColumns=True)
    )


def unpack_documents(
    packed_df: DataFrame, text: Column, **extra_cols: Column
) -> DataFrame:
    """Unpack documents, replacing ``text`` and adding ``extra_cols``. Update any ``n_chars`` where the text changed."""
    doc = col("doc").withField("text", col("new_text"))
    doc_schema = packed_df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        n_chars = length("new_text").cast(doc_schema["n_chars"].dataType)
        text_changed = col("new_text") != col("doc.text")
        doc = doc.withField(
            "n_chars", when(text_changed, n_chars).otherwise(col("doc.n_chars"))
        )
    for name, column in extra_cols.items():
        doc = doc.withField(name, column)
    return (
        packed_df.withColumn("new_text", text).select(doc.alias("doc")).select("doc.*")
    )


def _screened(packed_df: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches, using a single-hash Bloom filter on the id."""
    word_index = pmod(shiftright(xxhash64("doc_order"), 6), lit(SCREEN_WORDS)).alias(
        "word"
    )
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_order) & 63))")
    bloom_filter = notes.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed_df = packed_df.select("*", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    may_match = col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.filter(may_match).select(packed_df.columns), probed_df.filter(
        ~may_match
    ).select(packed_df.columns)


def _has_hot_id(packed_df: DataFrame) -> bool:
    """Return whether any of the most frequent ids has more than ``HOT_ID_ROWS`` rows. Reads only the id column."""
    ids = packed_df.select("doc_order")
    (frequent_ids,) = ids.freqItems(ids.columns, HOT_SHARE).first()
    counts = (
        ids.filter(col("doc_order").isin(frequent_ids)).groupBy("doc_order").count()
    )
    return not counts.filter(col("count") > HOT_ID_ROWS).isEmpty()
