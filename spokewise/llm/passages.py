"""Deduplicate long passages across a corpus using paragraph-level MinHash LSH."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from spokewise.functions.values import null_to_zero
from spokewise.llm.batches import build_tile_edges, sanitized_text, with_arrow_columns
from spokewise.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    unpack_documents,
    join_annotations,
)
from spokewise.llm.expressions import extract_substrings, remove_spans
from spokewise.llm.minhash import (
    EXTENSION_SCHEMA,
    SKETCH_SCHEMA,
    Banding,
    MinHashSketcher,
)
from spokewise.llm.tiles import with_probe_tiles, with_trial_tiles
from spokewise.operators.components import connected_components
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize, short_lived_shuffles

TILE_CHARS = 1 << 19

LOCATION_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_repeated_passages(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 36,
    passage_words: int = 50,
    recall: float = 0.99,
) -> DataFrame:
    """Keep only the first passage of each near-duplicate cluster, and add ``removed_spans`` and ``n_chars_removed``.

    Paragraphs are split on line feeds. Two paragraphs of at least ``min_words`` words are near-duplicates if the
    Jaccard similarity of their shingles is at least ``similarity``, ignoring whitespace and ASCII case. The LSH bands
    are tuned so that such a pair collides with probability ``recall`` or higher. Every collision is verified exactly,
    and matches are clustered transitively. Adjacent shorter paragraphs are merged until they reach ``min_words``.

    Paragraph similarity misses passages embedded in other text, so windows of ``min_words`` words are also
    deduplicated by exact match. This finds every duplicate of ``passage_words`` words and removes it in full: its
    boundary windows are extended word by word for as long as they match an earlier occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Spans are zero-based code point
    offsets into the original text. Every row is returned, null texts stay null, and rows with the same id and text
    get the same result.
    """
    if not 0 < shingle_words <= min_words <= passage_words:
        raise ValueError(
            "shingle_words, min_words and passage_words must be positive and in ascending order"
        )
    # Merged paragraphs have at most about 2 * min_words words. This stride keeps them from matching on overlap alone.
    stride = int(2 * min_words * (1 - similarity)) + 1
    sketcher = MinHashSketcher(
        Banding.tuned(similarity, recall),
        shingle_words,
        min_words,
        passage_words,
        stride,
    )
    keyed_docs = docs.select(*document_key(), "text")
    sketches = materialize(
        with_arrow_columns(keyed_docs, sketcher, SKETCH_SCHEMA, sanitized_text()).drop(
            "text"
        )
    )
    paragraphs = _explode_units(sketches, "paragraphs")
    windows = _explode_units(sketches, "windows")

    with short_lived_shuffles(docs.sparkSession):
        components = _cluster_similar_paragraphs(
            _fetch_candidate_paragraphs(docs, paragraphs), similarity, shingle_words
        )
        duplicates = _find_duplicate_units(
            paragraphs.drop("buckets"), windows, components
        )
        duplicates = materialize(duplicates.select(*LOCATION_COLUMNS, "group", "word"))
        extensions = _extend_duplicate_windows(
            docs, duplicates.filter("word IS NOT NULL"), windows, sketcher
        )
        annotated = join_annotations(
            docs,
            _merge_spans(
                duplicates.select(LOCATION_COLUMNS).union(
                    extensions.select(LOCATION_COLUMNS)
                )
            ),
        )
    spans = coalesce("spans", array())
    text = remove_spans(col("doc.text"), spans)
    return unpack_documents(
        annotated,
        text,
        removed_spans=spans,
        n_chars_removed=null_to_zero("n_chars_removed"),
    )


def _explode_units(sketches: DataFrame, kind: str) -> DataFrame:
    """Explode the ``kind`` column into one row per unit, with a ``place`` struct that sorts in corpus order."""
    array_cols = [
        col(kind)[name].alias(name) for name in sketches.schema[kind].dataType.names
    ]
    exploded = sketches.select(*DOCUMENT_KEY, inline(arrays_zip(*array_cols)))
    return exploded.withColumn("place", struct(*LOCATION_COLUMNS)).drop(
        *LOCATION_COLUMNS
    )


def _find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the distinct paragraphs of each ``bucket`` that has more than one, with their earliest ``place``.

    Near-duplicates collide in many bands. Bucket ids are hashed from their members, so identical buckets count once.
    """
    entries = paragraphs.select(
        "fingerprint", "place", explode("buckets").alias("band")
    )
    bands = entries.groupBy("band").agg(
        (F.min("fingerprint") != F.max("fingerprint")).alias("is_shared")
    )
    collisions = lookup(
        entries,
        materialize(bands.filter("is_shared").select("band")),
        ["band"],
        "inner",
    )
    members = materialize(
        collisions.groupBy("band", "fingerprint").agg(F.min("place").alias("place"))
    )
    bucket_ids = members.groupBy("band").agg(
        bit_xor(xxhash64("fingerprint")).alias("bucket")
    )
    return lookup(members, materialize(bucket_ids), ["band"])


def _fetch_candidate_paragraphs(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Return one row per colliding ``bucket`` and distinct paragraph. Text is fetched only for these candidates."""
    candidates = (
        _find_bucket_collisions(paragraphs)
        .groupBy("fingerprint")
        .agg(F.min("place").alias("place"), collect_set("bucket").alias("buckets"))
        .select("place.*", "fingerprint", "buckets")
    )
    candidate_spans = collect_list(
        struct("start", "end", "fingerprint", "buckets")
    ).alias("wanted")
    source_docs = join_annotations(
        docs.select("doc_id", "text"),
        candidates.groupBy(*DOCUMENT_KEY).agg(candidate_spans),
        "inner",
    )
    texts = extract_substrings(col("doc.text"), col("wanted.start"), col("wanted.end"))
    with_text = zip_with(
        "wanted", texts, lambda unit, text: unit.withField("paragraph", text)
    )
    deduplicated = materialize(
        source_docs.select(inline(with_text)).dropDuplicates(["fingerprint"])
    )
    return deduplicated.select(
        "fingerprint", "paragraph", explode("buckets").alias("bucket")
    )


def _cluster_similar_paragraphs(
    candidates: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return the connected components of near-duplicate paragraphs that share a bucket.

    In a hot bucket, only paragraphs outside the largest component after the trial pass are compared with all others.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        verify = partial(_find_similarity_edges, similarity, shingle_words)
        return build_tile_edges(
            tiled.select("tile", "fingerprint", "paragraph"), verify
        )

    trial_tiles = with_trial_tiles(candidates, TILE_CHARS, length("paragraph"))
    components = connected_components(find_edges(trial_tiles))
    hot_rows = lookup(
        trial_tiles.filter("in_crowd"),
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    hot_rows = hot_rows.select(
        *candidates.columns, coalesce("component", "fingerprint").alias("component")
    )
    component_sizes = hot_rows.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"), count("*").alias("n_components")
    )
    unresolved = materialize(bucket_stats.filter("n_components > 1"))
    if unresolved.isEmpty():
        return components

    probe_flags = when(col("component") == col("largest"), lit([False])).otherwise(
        lit([True, False])
    )
    members = lookup(hot_rows, unresolved, ["bucket"], "inner").select(
        *candidates.columns, explode(probe_flags).alias("is_probe")
    )
    probe_edges = find_edges(with_probe_tiles(members, TILE_CHARS, length("paragraph")))
    return connected_components(
        components.select("component", "node").toDF("a", "b").union(probe_edges)
    )


def _find_similarity_edges(
    similarity: float, shingle_words: int, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield fingerprint edges that connect the near-duplicate paragraphs within each tile."""

    def build_shingles(paragraph: str) -> set:
        words = paragraph.encode().lower().split()
        return set(zip(*(words[offset:] for offset in range(shingle_words))))

    edges = set()
    for _, rows in groupby(zip(*tiles.to_pydict().values()), key=itemgetter(0)):
        members = [
            (fingerprint, build_shingles(text))
            for _, fingerprint, text in sorted(set(rows))
        ]
        edges.update(_find_spanning_edges(members, similarity))
    if edges:
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], ["a", "b"]
        )


def _find_spanning_edges(
    members: Sequence[tuple[int, set]], similarity: float
) -> Iterator[tuple[int, int]]:
    """Link each member to at most one match per existing cluster. More edges would not change the clusters."""

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return intersection_size / (len(a) + len(b) - intersection_size) >= similarity

    clusters = []
    for fingerprint, shingles in members:
        merged, unmatched = [], []
        for cluster in clusters:
            neighbour = next(
                (
                    other
                    for other, other_shingles in cluster
                    if is_similar(shingles, other_shingles)
                ),
                None,
            )
            if neighbour is None:
                unmatched.append(cluster)
            else:
                merged += cluster
                yield neighbour, fingerprint
        clusters = [*unmatched, [*merged, (fingerprint, shingles)]]


def _find_duplicate_units(
    paragraphs: DataFrame, windows: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the locations of paragraphs and windows that duplicate an earlier one. ``word`` is null for paragraphs."""
    clustered = lookup(
        paragraphs, components.toDF("fingerprint", "group"), ["fingerprint"]
    )
    unclustered = (
        clustered.filter("group IS NULL")
        .drop("group")
        .unionByName(windows, allowMissingColumns=True)
    )
    near_duplicates = clustered.filter("group IS NOT NULL").drop("fingerprint")
    return _drop_first_occurrence(
        materialize(
            _with_copies(unclustered)
            .unionByName(near_duplicates, allowMissingColumns=True)
            .distinct()
        )
    )


def _extend_duplicate_windows(
    docs: DataFrame,
    duplicates: DataFrame,
    windows: DataFrame,
    sketcher: MinHashSketcher,
) -> DataFrame:
    """Return the locations of duplicate windows, extended over adjacent words that also match an earlier occurrence.

    Only a passage's boundary windows and their copies are extended, and only beyond what neighbouring windows cover.
    """
    word_offset = col("word")
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("word")
    coverage = duplicates.select(
        "group",
        (
            word_offset
            - F.min(word_offset).over(window_spec.rangeBetween(-sketcher.min_words, 0))
        ).alias("left"),
        (
            F.max(word_offset).over(window_spec.rangeBetween(0, sketcher.min_words))
            - word_offset
        ).alias("right"),
        word_offset,
    )
    coverage = coverage.withColumn(
        "left", when(col("left") == word_offset, sketcher.reach).otherwise(col("left"))
    )
    boundary_windows = coverage.filter(
        least("left", "right") < sketcher.reach
    ).withColumnRenamed("group", "fingerprint")
    boundary_windows = materialize(
        boundary_windows.groupBy("fingerprint").agg(
            *(F.min(side).alias(side) for side in ("left", "right"))
        )
    )
    occurrences = lookup(windows, boundary_windows, ["fingerprint"], "inner").select(
        "place.*", "word", "left", "right"
    )
    doc_windows = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("word", "left", "right")).alias("wanted")
    )
    source_docs = join_annotations(
        docs.select("doc_id", "text"), doc_windows, "inner"
    ).select(*DOCUMENT_KEY, "doc.text", "wanted")
    extended = with_arrow_columns(
        source_docs,
        sketcher.extensions,
        EXTENSION_SCHEMA,
        sanitized_text(),
        *map(col, ["wanted", *DOCUMENT_KEY])
    )
    units = _explode_units(materialize(extended.drop("text", "wanted")), "extensions")
    confirmed = units.filter("is_settled").select("place.*")
    unconfirmed = units.filter("NOT is_settled").drop("is_settled")
    # Keep only each window's longest extension on either side. The rows are already partitioned by document.
    longest = _drop_first_occurrence(materialize(_with_copies(unconfirmed)))
    longest = longest.groupBy(*DOCUMENT_KEY, "start").agg(F.max("end").alias("end"))
    return (
        longest.groupBy(*DOCUMENT_KEY, "end")
        .agg(F.min("start").alias("start"))
        .unionByName(confirmed)
    )


def _with_copies(units: DataFrame) -> DataFrame:
    """Keep the units whose fingerprint occurs more than once, and rename ``fingerprint`` to ``group``."""
    units = units.withColumnRenamed("fingerprint", "group")
    duplicate_keys = materialize(
        units.groupBy("group").count().filter("count > 1").select("group")
    )
    return lookup(units, duplicate_keys, ["group"], "left_semi")


def _drop_first_occurrence(units: DataFrame) -> DataFrame:
    """Return the locations of all units except the first of each ``group`` and any in the group that overlap it."""
    # Only the document containing a group's first unit needs its end offset. In all others, every unit is a duplicate.
    first_units = (
        units.groupBy("group")
        .agg(F.min("place").alias("place"))
        .withColumn("first_end", col("place.end"))
    )
    locations = (
        units.unionByName(first_units, allowMissingColumns=True)
        .select("*", "place.*")
        .drop("place")
    )
    first_end = null_to_zero(
        F.max("first_end").over(Window.partitionBy(*DOCUMENT_KEY, "group"))
    )
    return (
        locations.repartition(*DOCUMENT_KEY)
        .withColumn("is_later", col("start") >= first_end)
        .filter("is_later")
    )


def _merge_spans(locations: DataFrame) -> DataFrame:
    """Merge overlapping spans, and return each document's ``spans`` and their total length."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        locations.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_chars_removed"),
    )
