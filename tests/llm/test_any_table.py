"""Test every operator on empty input and on extra columns that collide with intermediate or output names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from spokewise.llm.bpe import Codec, with_token_ids
from spokewise.llm.decontamination import with_contamination
from spokewise.llm.html_text import fit_token_weights, with_main_text
from spokewise.llm.lines import remove_repeated_lines
from spokewise.llm.passages import remove_repeated_passages
from spokewise.llm.quality_classifier import fit_quality_model, with_quality
from spokewise.llm.quality_rules import with_rule_verdicts
from spokewise.llm.simhash import near_duplicate_groups
from spokewise.llm.token_counts import PieceAutomaton, with_token_counts
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_with_ids,
)
from tests.tables import assert_same_rows

OPERATORS = {
    "contamination": lambda docs: with_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "passages": remove_repeated_passages,
    "token ids": lambda docs: with_token_ids(
        docs, Codec({bytes([byte]): byte for byte in range(256)})
    ),
    "token counts": lambda docs: with_token_counts(docs, PieceAutomaton("abx", "abx")),
    "classifier": lambda docs: with_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", lit(1)))
    ),
    "simhash": near_duplicate_groups,
    "lines": remove_repeated_lines,
    "main text": lambda pages: with_main_text(pages, fit_token_weights(pages)),
    "rules": with_rule_verdicts,
}


@pytest.fixture(scope="module")
def results(spark):
    """Return a future per operator and input table. They run concurrently because each leaves most cores idle."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, generate_text(1, 60)),
        (20, generate_text(1, 60)),
        (20, generate_text(1, 60)),
    ]
    base_df = make_documents_with_ids(spark, rows).withColumn("html", col("text"))
    tables = {
        "plain": base_df,
        "clashing": base_df.withColumns(
            dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine"))
        ),
    }
    tables["empty"] = base_df.limit(0)
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, variant): pool.submit(
                lambda operator=operator, df=df: operator(df).collect()
            )
            for name, operator in OPERATORS.items()
            for variant, df in tables.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(results, name):
    baseline = results[name, "plain"].result()
    actual = results[name, "clashing"].result()
    base_columns = list(baseline[0].asDict())
    assert len(baseline) == len(EDGE_CASE_TEXTS) + 4
    assert_same_rows(
        ([row[column] for column in base_columns] for row in actual), baseline
    )
    assert {
        value
        for row in actual
        for column, value in row.asDict().items()
        if column not in base_columns
    } <= {"mine"}
