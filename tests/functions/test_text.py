"""Tests for text cleaning and recoding functions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DoubleType, IntegerType, StructField

from spokewise.functions.recode import (
    format_code,
    merge_categories,
    lookup_label,
    lookup_field_label,
    choice_at_index,
    recode,
    require_label,
)
from spokewise.functions.text import (
    classify_by_substring,
    contains_any,
    join_words,
    parse_count,
    parse_rounded,
    strip_accents,
)
from tests.tables import evaluate_expression


def assert_maps(spark, expression, cases: dict, schema: str = "x string") -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_strip_accents_replaces_only_spanish_letters(spark):
    cases = {
        "PEÑÓN pingüino": "PENON pinguino",
        "çà": "çà",
        "plain": "plain",
        None: None,
    }
    assert_maps(spark, strip_accents("x"), cases)


def test_contains_any_is_false_for_null(spark):
    cases = {"la MUERTEs": True, "muert e": False, None: False}
    assert_maps(spark, contains_any("x", ["muerte"], ignore_case=True), cases)


def test_classify_by_substring_returns_first_matching_class(spark):
    cases = {
        "DECESO": "death",
        "DERECHO": "other",
        "deceso": "deceso",
        "": "",
        None: None,
    }
    assert_maps(
        spark, classify_by_substring("x", {"death": ["DECESO"], "other": ["EC"]}), cases
    )


def test_join_words_drops_only_exact_placeholder_matches(spark):
    cases = {
        (" a  nan", "NAN Nanche"): "a NAN Nanche",
        (None, "nan"): "",
        (None, None): "",
    }
    assert_maps(spark, join_words(["x", "y"], drop="nan"), cases, "x string, y string")


def test_parse_count(spark):
    cases = {
        " 1,918 ": 1918,
        "007": 7,
        "12.5": None,
        "-4": None,
        "ND": None,
        "": None,
        "1\n": None,
        "1" * 19: None,
    }
    assert_maps(spark, parse_count("x"), cases)


def test_parse_rounded_detects_ties_at_any_precision(spark):
    cases = {
        "26.5": 26,
        "27.500": 28,
        "26.5" + "0" * 30 + "1": 27,
        "26.05": 26,
        "027": 27,
        "26.": None,
        "+1": None,
    }
    assert_maps(spark, parse_rounded("x"), cases)


def test_format_code_uses_plain_decimal_notation(spark):
    codes = [8.0, -0.0, 2.5, 0.00001, 1e10, 1e20, float("nan"), None]
    actual = evaluate_expression(
        spark, format_code(StructField("x", DoubleType())), "x double", codes
    )
    assert actual == [
        "8",
        "0",
        "2.5",
        "0.00001",
        "10000000000",
        "1" + "0" * 20,
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_code_matches_only_its_canonical_string(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    labels = {"09": "padded", "1": "one", "-0": "signed", "x": "text", "9" * 19: "huge"}
    cases = {9: None, 1: "one", 0: None, None: None}
    assert_maps(
        spark,
        lookup_field_label(StructField("x", IntegerType()), labels),
        cases,
        "x int",
    )


def test_unmapped_codes_are_kept_by_recode_and_nulled_by_lookup_label(spark):
    assert_maps(spark, recode("x", {1: "yes"}), {1: "yes", 7: "7", None: None}, "x int")
    assert_maps(
        spark, lookup_label("x", {1: "yes"}), {1: "yes", 7: None, None: None}, "x int"
    )


@pytest.mark.parametrize(("code", "shown"), [(7, "7"), (None, "null")])
def test_require_label_error_includes_unmapped_code(spark, code, shown):
    with pytest.raises(PySparkException, match=f"unlisted answer: {shown}"):
        evaluate_expression(
            spark,
            require_label(lookup_label("x", {1: "yes"}), "x", "answer"),
            "x int",
            [1, code],
        )


def test_merge_categories_and_choice_at_index(spark):
    assert_maps(
        spark, merge_categories("x", [99], into=0), {99: 0, 5: 5, None: None}, "x int"
    )
    assert_maps(
        spark,
        choice_at_index(["a", "b"], "x"),
        {1: "b", 2: None, -1: None, 2**40: None},
        "x long",
    )
