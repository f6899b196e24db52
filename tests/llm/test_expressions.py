"""Test substring extraction and span removal against Python slicing."""

import random
import time

from pyspark.sql.functions import array, col, lit, struct

from spokewise.llm.expressions import CHUNK_CHARS, extract_substrings, remove_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text
from tests.tables import create_df

SPANS_SCHEMA = "doc_id long, text string, spans array<struct<start: int, end: int>>"


def test_extract_substrings_and_remove_spans_match_python_slicing(spark):
    rng, rows, expected = random.Random(0), [], []
    unicode_text = "".join(rng.choices("a😀é語\n\r\x85 ", k=4 * CHUNK_CHARS))
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[1:], generate_text(1, 2_000), unicode_text] * 5
    ):
        offsets = [
            *range(0, len(text) + 1, CHUNK_CHARS),
            len(text),
            *rng.choices(range(len(text) + 1), k=5),
        ]
        bounds = [0, *sorted(rng.choices(offsets, k=2 * rng.randrange(6))), len(text)]
        segments = [text[start:end] for start, end in zip(bounds, bounds[1:])]
        rows.append(
            (
                doc_id,
                text,
                [
                    {"start": start, "end": end}
                    for start, end in zip(bounds[1::2], bounds[2::2])
                ],
            )
        )
        expected.append((segments[1::2], "".join(segments[0::2])))
    text, spans = col("text"), col("spans")
    columns = {
        "taken": extract_substrings(text, spans["start"], spans["end"]),
        "left": remove_spans(text, spans),
    }
    assert (
        collect_by_doc_id(
            create_df(spark, SPANS_SCHEMA, rows).withColumns(columns), "taken", "left"
        )
        == expected
    )


def test_remove_spans_is_noop_for_null_text_or_spans(spark):
    df = create_df(
        spark, SPANS_SCHEMA, [(0, None, []), (1, None, None), (2, "text", None)]
    )
    result_df = df.withColumn("text", remove_spans(col("text"), col("spans")))
    assert collect_by_doc_id(result_df, "text") == [None, None, "text"]


def test_invalid_utf8_bytes_count_as_one_code_point_each(spark):
    # Intentionally invalid UTF-8: a lead byte with no continuation bytes, and an unexpected continuation byte.
    text = lit(b"\xf0 a\x80 cut end").cast("string")
    spans = array(struct(lit(5).alias("start"), lit(9).alias("end")))
    assert spark.range(1).select(remove_spans(text, spans)).first()[0] == "� a� end"


def test_remove_spans_scales_to_long_text_with_many_spans(spark):
    spans = [{"start": 400 * i, "end": 400 * i + 399} for i in range(10_000)]
    df = create_df(
        spark, SPANS_SCHEMA, [(0, ("é" * 399 + "x") * 10_000, spans)]
    ).repartition(2)
    start_time = time.monotonic()
    assert df.select(remove_spans(col("text"), col("spans"))).first()[0] == "x" * 10_000
    # Rescanning the text from the start for every span would take minutes.
    assert time.monotonic() - start_time < 30
