"""Remove exact and near-duplicate lines across the corpus. Runs entirely in the JVM."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    ltrim,
    posexplode,
    reverse,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokewise.functions.values import null_to_zero
from spokewise.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    unpack_documents,
    join_annotations,
)
from spokewise.llm.edit_distance import (
    banded_edit_distance,
    bigram_parities,
    common_prefix_length,
    may_be_within_distance,
)
from spokewise.llm.expressions import let
from spokewise.llm.tiles import with_probe_tiles, with_trial_tiles
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize, repartition_for_compute

MAX_EDITS = 2
MIN_NEAR_CHARS = 24
LONG_LINE_WORDS = 20
TILE_LINES = 256


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line from each ``text``, and add ``n_lines_removed``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position in the document. An
    earlier line counts as a match even if it is removed itself. Lines under ``min_near_chars`` code points, where
    an edit changes the meaning, only match exactly. Blank lines and null texts are preserved. Every row is
    returned, and rows with the same ID and text get the same result.

    A line of at least ``LONG_LINE_WORDS`` words is also removed if it differs from an earlier line by one word
    substitution, regardless of edit distance. If ``max_edits`` is 0, only exact duplicates are removed.

    Near duplicates are found with a segment join (Pass-Join). Each line is split into ``max_edits + 1`` segments,
    one of which must appear unchanged at a nearby offset in any near duplicate. This step shuffles only hashes, and
    text is fetched for the distinct lines that share a segment. Exact duplicates are identified by a 64-bit hash.
    """
    annotated_df = _with_duplicate_lines(docs, max_edits, min_near_chars)
    return unpack_documents(
        annotated_df,
        _remaining_text(),
        n_lines_removed=null_to_zero(array_size("repeats")).cast("long"),
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result. No columns are added."""
    annotated_df = _with_duplicate_lines(docs, max_edits, min_near_chars)
    # Use explode so the new text is evaluated once for both the filter and the output.
    deduped_df = annotated_df.withColumn("remaining", explode(array(_remaining_text())))
    return unpack_documents(
        deduped_df.filter(col("repeats").isNull() | _has_content(col("remaining"))),
        col("remaining"),
    )


def _with_duplicate_lines(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return packed documents with ``repeats``: the sorted line numbers to remove, or null if there are none."""
    if min_near_chars <= 2 * max_edits:
        raise ValueError(
            "min_near_chars must be more than twice max_edits, or a segment could be empty"
        )
    lines_df = materialize(_hash_lines(docs, max_edits, min_near_chars))
    candidates_df = _find_candidate_lines(docs, lines_df, "buckets", max_edits + 1)
    near_duplicates_df = _find_near_duplicates(
        materialize(candidates_df.withColumn("parities", bigram_parities(col("line")))),
        max_edits,
    )
    if max_edits:
        near_duplicates_df = near_duplicates_df.union(
            _find_one_word_variants(_find_candidate_lines(docs, lines_df, "halves", 2))
        )

    # Keep the first occurrence of an exact duplicate. Near duplicates, flagged by a null place, keep no occurrence.
    occurrences_df = lines_df.select("fingerprint", "place").unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    position_to_keep = when(count("place") == count("*"), F.min("place"))
    summary_df = occurrences_df.groupBy("fingerprint").agg(
        position_to_keep.alias("kept_place"), count("*").alias("n")
    )
    duplicates_df = materialize(summary_df.filter("n > 1").drop("n"))
    removals_df = lookup(
        lines_df.select("fingerprint", "place"), duplicates_df, ["fingerprint"], "inner"
    )
    removals_df = removals_df.filter(
        ~col("place").eqNullSafe(col("kept_place"))
    ).select("place.*")
    return join_annotations(
        docs,
        removals_df.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set("line_no")).alias("repeats")
        ),
    )


def _hash_lines(docs: DataFrame, max_edits: int, min_near_chars: int) -> DataFrame:
    """Return each non-blank line's ``place`` and ``fingerprint``, plus ``buckets`` and ``halves`` if long enough."""
    keyed_df = docs.select(*document_key(), "text")
    lines_df = keyed_df.select(
        *DOCUMENT_KEY, posexplode(_split_lines("text")).alias("line_no", "line")
    )
    return _with_buckets(lines_df.filter(_has_content(col("line"))), max_edits).select(
        struct(*DOCUMENT_KEY, "line_no").alias("place"),
        xxhash64("line").alias("fingerprint"),
        when(col("length") >= min_near_chars, col("buckets")).alias("buckets"),
        let(_words("line"), _hash_halves).alias("halves"),
    )


def _hash_halves(words: Column) -> Column:
    """Hash each half of a long line. A single word substitution leaves one of the hashes unchanged."""
    n_words = size(words)
    midpoint = shiftright(n_words, 1)
    halves = F.slice(words, 1, midpoint), F.slice(
        words, midpoint + 1, n_words - midpoint
    )
    hashes = [
        xxhash64(n_words, lit(i), array_join(half, " "))
        for i, half in enumerate(halves)
    ]
    return when(n_words >= LONG_LINE_WORDS, array(*hashes))


def _find_one_word_variants(candidates_df: DataFrame) -> DataFrame:
    """Return the fingerprints of lines that differ from an earlier line by one word substitution.

    Each line gets a leave-one-out hash per word. Variants share one of these hashes, avoiding pairwise comparison.
    """

    def hash_leave_one_out(hashes: Column) -> Column:
        combined_hash = aggregate(
            hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )
        return let(
            combined_hash,
            lambda line_hash: transform(
                hashes,
                lambda word_hash, i: xxhash64(i, line_hash.bitwiseXOR(word_hash)),
            ),
        )

    hashes = transform(_words("line"), lambda word, i: xxhash64(i, word))
    hashes_df = materialize(
        candidates_df.select(
            "fingerprint", "place", let(hashes, hash_leave_one_out).alias("gaps")
        )
    )
    hashes_df = hashes_df.select("fingerprint", "place", explode("gaps").alias("gap"))
    shared_hashes_df = materialize(
        hashes_df.groupBy("gap").count().filter("count > 1").select("gap")
    )
    variants_df = materialize(lookup(hashes_df, shared_hashes_df, ["gap"], "left_semi"))
    first_seen_df = materialize(
        variants_df.groupBy("gap").agg(F.min("place").alias("first_place"))
    )
    return (
        lookup(variants_df, first_seen_df, ["gap"], "inner")
        .filter("place > first_place")
        .select("fingerprint")
    )


def _with_buckets(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Add each ``line``'s ``length`` and the ``buckets`` to probe, with its own segment buckets first."""
    line = col("line")
    length_deltas = {"width": 0, "narrower": -max_edits, "wider": max_edits}
    widths = {
        name: _segment_width(col("length") + delta, max_edits)
        for name, delta in length_deltas.items()
    }
    other_width_buckets = [
        when(
            col(name) != col("width"), _probe_buckets(line, col(name), max_edits)
        ).otherwise(array())
        for name in ("narrower", "wider")
    ]
    buckets = concat(
        _probe_buckets(line, col("width"), max_edits), *other_width_buckets
    )
    return (
        lines_df.withColumn("length", F.length(line))
        .withColumns(widths)
        .withColumn("buckets", buckets)
        .drop(*widths)
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the line length divided by the segment count, rounded down to three significant bits.

    Each width has its own index. Rounding maps most similar lengths to the same index, which avoids most probes.
    """
    raw_width = greatest(floor(length / (max_edits + 1)), lit(1))
    step = F.pow(2, greatest(floor(log2(raw_width + 0.5)) - 2, lit(0)))
    return (raw_width - raw_width % step).cast("int")


def _probe_buckets(line: Column, width: Column, max_edits: int) -> Column:
    """Return the buckets in the ``width`` index that may contain an unchanged segment of a near duplicate.

    Some unchanged segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, so segment ``i`` is
    probed at shifts of up to ``i``. The last segment spans the rest of the line and is keyed by its final ``width``
    characters.
    """

    def hash_segment(segment: int, shift: int) -> Column:
        start = -width if segment == max_edits else segment * width + (1 + shift)
        return xxhash64(width, lit(segment), substring(line, start, width))

    aligned = [hash_segment(segment, 0) for segment in range(max_edits + 1)]
    shifted = [
        hash_segment(i, shift)
        for i in range(max_edits)
        for shift in range(-i, i + 1)
        if shift
    ]
    return array(*aligned, *shifted)


def _find_candidate_lines(
    docs: DataFrame, lines_df: DataFrame, buckets_col: str, n_segments: int
) -> DataFrame:
    """Return distinct lines that share a bucket, with their first ``place``, text and shared-bucket ``entries``."""
    entries_df = lines_df.select(
        "fingerprint", "place", posexplode(buckets_col).alias("slot", "bucket")
    )
    entries_df = entries_df.withColumn("is_segment", col("slot") < n_segments).drop(
        "slot"
    )
    is_shared = F.max("is_segment") & (F.min("fingerprint") != F.max("fingerprint"))
    shared_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("bucket")
    )
    candidates_df = (
        lookup(entries_df, materialize(shared_buckets_df), ["bucket"], "inner")
        .groupBy("fingerprint")
        .agg(
            F.min("place").alias("place"),
            collect_set(struct("bucket", "is_segment")).alias("entries"),
        )
    )
    by_document = candidates_df.groupBy(
        *(col("place")[name].alias(name) for name in DOCUMENT_KEY)
    )
    doc_candidates_df = by_document.agg(
        collect_list(struct("fingerprint", "place", "entries")).alias("wanted")
    )
    source_docs_df = join_annotations(
        docs.select("doc_id", "text"), doc_candidates_df, "inner"
    )
    with_text = transform(
        "wanted", lambda line: line.withField("line", col("lines")[line.place.line_no])
    )
    candidate_lines_df = source_docs_df.withColumn(
        "lines", explode(array(_split_lines("doc.text")))
    ).select(inline(with_text))
    return repartition_for_compute(
        candidate_lines_df.dropDuplicates(["fingerprint"]), "place"
    )


def _find_near_duplicates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the fingerprints of lines within ``max_edits`` of an earlier line.

    In a skewed bucket, only lines with no match in their trial tiles are compared against the whole bucket.
    """
    entries_df = candidates_df.select(
        "*", F.length("line").alias("length"), inline("entries")
    )
    probe_flags = when(col("is_segment"), lit([True, False])).otherwise(lit([True]))
    members_df = entries_df.withColumn("is_probe", explode(probe_flags)).drop(
        "entries", "is_segment"
    )
    trial_df = with_trial_tiles(
        _split_template_buckets(members_df, max_edits), 2 * TILE_LINES
    )
    matched_df = materialize(_match_probes(trial_df, max_edits).distinct())

    skewed_df = trial_df.filter("in_crowd").select(*members_df.columns)
    pending_df = lookup(
        skewed_df,
        matched_df.withColumn("is_probe", lit(True)),
        ["fingerprint", "is_probe"],
        "left_anti",
    )
    pending_df = materialize(pending_df)
    if pending_df.isEmpty():
        return matched_df
    return matched_df.union(
        _match_probes(with_probe_tiles(pending_df, TILE_LINES), max_edits)
    )


def _match_probes(tiled_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the fingerprints of probes that are near duplicates of an earlier line in the same tile.

    The semi-join stops at the first match instead of enumerating pairs.
    """
    probes_df = repartition_for_compute(tiled_df.filter("is_probe"), "tile").alias(
        "probe"
    )
    segments_df = repartition_for_compute(
        tiled_df.filter("NOT is_probe"), "tile"
    ).alias("segment")
    join_condition = (
        (col("probe.tile") == col("segment.tile"))
        & (F.abs(col("probe.length") - col("segment.length")) <= max_edits)
        & may_be_within_distance(
            col("probe.parities"), col("segment.parities"), max_edits
        )
        & (col("segment.place") < col("probe.place"))
        & (
            banded_edit_distance(col("probe.line"), col("segment.line"), max_edits)
            <= max_edits
        )
    )
    return probes_df.join(
        segments_df.hint("merge"), join_condition, "left_semi"
    ).select("fingerprint")


def _split_template_buckets(members_df: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets skewed by templated lines by reindexing only the part that varies.

    Each bucket's common prefix and suffix are stripped, and the remainder is segmented again. This repeats
    as long as it at least halves the bucket's comparison count.
    """
    finalized_dfs = []
    while not (
        affixes_df := materialize(_find_common_affixes(members_df, max_edits))
    ).isEmpty():
        stripped_line = substring(
            "line", col("prefix") + 1, col("length") - col("prefix") - col("suffix")
        )
        stripped_df = _with_buckets(
            lookup(members_df, affixes_df, ["bucket"], "inner").withColumn(
                "line", stripped_line
            ),
            max_edits,
        )
        child_buckets = when(col("is_probe"), col("buckets")).otherwise(
            F.slice("buckets", 1, max_edits + 1)
        )
        children_df = stripped_df.withColumn("child", explode(child_buckets))
        child_costs_df = children_df.groupBy("bucket", "before", "child").agg(
            _comparison_count().alias("after")
        )
        bucket_costs_df = child_costs_df.groupBy("bucket", "before").agg(
            F.sum("after").alias("after")
        )
        splittable_df = materialize(
            bucket_costs_df.filter("2 * after <= before").select("bucket")
        )
        if splittable_df.isEmpty():
            break
        finalized_dfs.append(lookup(members_df, splittable_df, ["bucket"], "left_anti"))
        split_df = lookup(
            children_df, splittable_df, ["bucket"], "left_semi"
        ).withColumn("bucket", xxhash64("bucket", "child"))
        members_df = materialize(split_df.select(*members_df.columns))
    return reduce(DataFrame.unionByName, finalized_dfs, members_df)


def _find_common_affixes(members_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each skewed bucket's comparison count (``before``) and removable ``prefix`` and ``suffix`` lengths."""
    skewed_df = (
        members_df.groupBy("bucket")
        .agg(_comparison_count().alias("before"))
        .filter(col("before") > TILE_LINES**2)
    )
    # A prefix shared by the first and last lines in sort order is shared by every line between them.
    prefix, suffix = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (col("line"), reverse("line"))
    )
    max_trim = F.min("length") - (2 * max_edits + 1)
    prefix = least(prefix, max_trim)
    by_bucket = lookup(members_df, materialize(skewed_df), ["bucket"], "inner").groupBy(
        "bucket", "before"
    )
    return by_bucket.agg(
        prefix.alias("prefix"), least(suffix, max_trim - prefix).alias("suffix")
    )


def _comparison_count() -> Column:
    return count_if("is_probe").cast("double") * count_if(~col("is_probe"))


def _remaining_text() -> Column:
    """Return the packed document's text without the lines listed in ``repeats``, in time linear in the line count."""
    duplicate_line_nos = col("repeats")
    gaps = transform(
        duplicate_line_nos,
        lambda line_no, i: line_no
        - coalesce(get(duplicate_line_nos, i - 1), lit(-1))
        - 1,
    )
    removal_mask = flatten(
        transform(gaps, lambda gap: array_append(array_repeat(lit(False), gap), True))
    )
    retained_lines = zip_with(
        _split_lines("doc.text"),
        removal_mask,
        lambda line, is_duplicate: when(is_duplicate, None).otherwise(line),
    )
    return when(duplicate_line_nos.isNull(), col("doc.text")).otherwise(
        array_join(retained_lines, "\n")
    )


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _words(line_col: str) -> Column:
    return array_remove(split(line_col, r"\s+"), "")


def _has_content(text: Column) -> Column:
    return ltrim(text, lit(" \t\n\v\f\r")) != ""
