"""Detect and remove benchmark contamination in training documents, using one FM-index per corpus shard."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from spokewise.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    sanitized_text,
    with_arrow_columns,
)
from spokewise.llm.documents import pack_documents, unpack_documents
from spokewise.llm.expressions import remove_spans
from spokewise.llm.fm_index import FMIndex
from spokewise.llm.words import NOT_ALPHANUMERIC, Words, split_words
from spokewise.operators.joins import lookup, estimate_size_bytes
from spokewise.runtime import materialize

BENCHMARK_BLOCK_BYTES = 16 << 20
PHRASES_PER_SEARCH = 1 << 16

SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
CONTAMINATION_SCHEMA = f"n_words long, items array<string>, spans {SPANS_TYPE}"

# Symbol ids in a shard's index. The separator between documents prevents matches across document boundaries.
BETWEEN_DOCUMENTS, FIRST_WORD = 1, 2


@dataclass(frozen=True)
class Phrases:
    """The distinct word n-grams of a set of benchmark items.

    ``words`` holds the concatenated items as indices into ``vocabulary``. N-gram ``i`` consists of ``lengths[i]``
    words starting at ``firsts[i]``, and ``items[i]`` lists the ids of its source items.
    """

    vocabulary: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        """Extract n-grams of ``window`` words from each ``text`` and deduplicate them by word-by-word comparison."""
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        positions = np.arange(len(words.ids), dtype=np.int32)
        item_indices = words.owners()
        lengths = np.minimum(words.bounds[item_indices + 1] - positions, window).astype(
            np.int32
        )
        starts = positions[
            (lengths == window) | (positions == words.bounds[item_indices])
        ]
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            next_words = np.where(
                offset < lengths[starts],
                words.ids.take(starts + offset, mode="clip") + 1,
                0,
            )
            _, ngram_ids, counts = np.unique(
                ngram_ids << 32 | next_words, return_inverse=True, return_counts=True
            )
        starts = starts[np.argsort(ngram_ids)]
        bounds = sizes_to_offsets(counts)
        item_ids = (
            items["item_id"]
            .combine_chunks()
            .dictionary_encode()
            .take(item_indices[starts])
        )
        distinct = starts[bounds[:-1]]
        return cls(
            words.vocabulary,
            words.ids,
            distinct,
            lengths[distinct],
            pa.ListArray.from_arrays(bounds, item_ids),
        )

    def find(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id and start of every match in a shard, skipping n-grams with out-of-vocabulary words."""
        symbols = (
            pc.add(pc.index_in(self.vocabulary, vocabulary), FIRST_WORD)
            .fill_null(0)
            .to_numpy()[self.words]
        )
        oov_prefix_sums = sizes_to_offsets(symbols == 0)
        candidates = np.flatnonzero(
            oov_prefix_sums[self.firsts] == oov_prefix_sums[self.firsts + self.lengths]
        )
        offsets = np.arange(self.lengths.max(initial=1))
        matches = []
        for ngram_ids in np.array_split(
            candidates, 1 + len(candidates) // PHRASES_PER_SEARCH
        ):
            patterns = symbols.take(self.firsts[ngram_ids, None] + offsets, mode="clip")
            pattern_indices, starts = index.find(
                patterns * (offsets < self.lengths[ngram_ids, None])
            )
            matches.append((ngram_ids[pattern_indices], starts))
        return tuple(map(np.concatenate, zip(*matches)))


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Annotate each document with the n-grams of ``window`` words that its ``text`` shares with benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single n-gram, and an item or document without words matches nothing. The added columns are:

    - ``n_words``, and ``n_hit``, the number of words covered by any match;
    - ``items``, the distinct non-null ``item_id``s that matched, sorted as strings;
    - ``spans``, the contiguous ranges of matched words, as zero-based code point and word offsets;
    - ``contaminated``, true if there are matches and they cover at least ``min_hit_percent`` of the words.

    Each task indexes its documents in shards of ``shard_bytes``, so the search needs no shuffle and each row's result
    is independent of other rows. The benchmark is sent to tasks in size-bounded blocks, with one corpus scan per block.
    All scans but the last materialize only their hits, which are then joined back on a digest of the text.
    """

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        search_func = partial(_search_shard, Phrases.of(block.toArrow(), window))
        inputs = sanitized_text(), col("items"), col("spans")
        return with_arrow_columns(
            df, search_func, CONTAMINATION_SCHEMA, *inputs, slice_size=shard_bytes
        )

    def materialize_hits(block: DataFrame) -> DataFrame:
        hits_df = search_block(
            _with_earlier_hits(docs.select("text"), []), block
        ).filter(size("spans") > 0)
        return materialize(
            hits_df.select(_text_digest(), "items", "spans").dropDuplicates(["digest"])
        )

    *earlier_blocks, last_block = _split_benchmark(benchmark)
    annotated_df = search_block(
        _with_earlier_hits(docs, list(map(materialize_hits, earlier_blocks))),
        last_block,
    )
    n_hit = col("n_hit")
    stats_df = annotated_df.withColumn(
        "n_hit", aggregate("spans.n_words", lit(0).cast("long"), lambda a, b: a + b)
    )
    return stats_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest. Documents without matches are unchanged."""
    flagged_df = with_contamination(
        pack_documents(docs, "text"), benchmark, window, min_hit_percent
    )
    return unpack_documents(
        flagged_df.filter(~col("contaminated")),
        remove_spans(col("doc.text"), col("spans")),
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the distinct benchmark items into blocks with an estimated size of ``BENCHMARK_BLOCK_BYTES``."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    )
    n_blocks = max(1, math.ceil(estimate_size_bytes(items) / BENCHMARK_BLOCK_BYTES))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == i).distinct() for i in range(n_blocks)]


def _with_earlier_hits(docs: DataFrame, block_hits: Sequence[DataFrame]) -> DataFrame:
    """Add the unmerged ``items`` and ``spans`` that earlier benchmark blocks matched in each text."""
    defaults = {
        "items": array().cast("array<string>"),
        "spans": array().cast(SPANS_TYPE),
    }
    if not block_hits:
        return docs.withColumns(defaults)
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in defaults)
    hits_df = materialize(
        reduce(DataFrame.union, block_hits).groupBy("digest").agg(*agg_exprs)
    )
    doc = col("doc")
    for name, default in defaults.items():
        doc = doc.withField(name, coalesce(name, default))
    return (
        lookup(pack_documents(docs, _text_digest()), hits_df, ["digest"])
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def _search_shard(
    phrases: Phrases, texts: pa.Array, earlier_items: pa.Array, earlier_spans: pa.Array
) -> tuple:
    """Index one shard, search it for ``phrases``, and merge the matches with those from earlier blocks."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.ids + FIRST_WORD, words.bounds[1:], BETWEEN_DOCUMENTS)
    )
    ngram_ids, positions = phrases.find(index, words.vocabulary)
    doc_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), positions, side="right"
        )
        - 1
    )

    items = [set(ids) for ids in earlier_items.to_pylist()]
    for doc_index, ngram_id in set(zip(doc_indices.tolist(), ngram_ids.tolist())):
        items[doc_index].update(phrases.items[ngram_id].as_py())

    flat_spans = earlier_spans.flatten()
    doc_offsets = np.repeat(words.bounds[:-1], earlier_spans.value_lengths().to_numpy())
    starts = np.concatenate(
        [
            positions - doc_indices,
            doc_offsets + flat_spans.field("first_word").to_numpy(),
        ]
    )
    lengths = np.concatenate(
        [phrases.lengths[ngram_ids], flat_spans.field("n_words").to_numpy()]
    )
    return (
        words.counts,
        [sorted(ids - {None}) for ids in items],
        _merge_spans(words, starts, starts + lengths),
    )


def _merge_spans(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each document and return one list of spans per document."""
    starts, stops = np.sort(starts), np.sort(stops)
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    is_new_span = (starts > np.roll(stops, 1)) | (np.diff(doc_indices, prepend=-1) > 0)
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    doc_indices = doc_indices[is_new_span]
    fields = [
        *words.character_spans(starts, stops),
        starts - words.bounds[doc_indices],
        stops - starts,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)
