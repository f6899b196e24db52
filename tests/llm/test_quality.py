"""Test the classifier against the textbook formula and held-out labels, and the rule cascade against naive counts."""

import math
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.quality_classifier import (
    QualityModel,
    drop_low_quality_documents,
    fit_quality_model,
    extract_text_features,
    with_quality,
)
from spokewise.llm.quality_rules import (
    RULES,
    compute_text_metrics,
    order_rules,
    with_rule_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
)
from tests.tables import create_df

LABEL_SCHEMA = "doc_id long, quality int"
WORDS = generate_text(0, 60).split()

# One synthetic low-quality text per rule. Each passes the base check but violates that rule.
LOW_QUALITY_TEXTS = {
    "word_length": " ".join(word * 9 for word in WORDS),
    "symbols": "## ".join(WORDS),
    "duplicate_lines": "\n".join(random.Random(0).choices(WORDS[:8], k=40)),
    "capitals": " ".join(WORDS).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "exclamations": "! ".join(WORDS),
    "bullets": "\n".join(f"• {word}" for word in WORDS),
    "ellipses": "...\n".join(WORDS),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "dominant_word": " buy ".join(WORDS),
}


def test_scores_match_regularized_discriminant_analysis():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift
        for n, shift in ((40, 0), (160, 1))
    ]
    augmented_samples = [
        np.column_stack([rows, np.ones(len(rows))]) for rows in class_samples
    ]
    model = QualityModel.from_moments(
        np.array([rows.T @ rows for rows in augmented_samples]), pooling=0.3, ridge=0.1
    )

    all_samples = np.concatenate(class_samples)
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in class_samples) / 200
    )
    densities = []
    for rows in class_samples:
        covariance = 0.9 * (
            0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_cov
        ) + 0.1 * np.diag(all_samples.var(axis=0))
        centred = all_samples - rows.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        model.score(all_samples), densities[1] / sum(densities), atol=1e-4
    )


def test_text_features_match_hand_computed_values():
    _, (n_words, word_length, *ratios), _ = extract_text_features(
        pa.array(["go go", "go go go go NOW! | end.", "go"])
    )
    assert (math.exp(n_words), math.exp(word_length)) == pytest.approx(
        (7 + 4, (17 + 20) / 11)
    )
    assert np.sin(ratios) ** 2 * 11 == pytest.approx([1, 2, 1, 1, 3, 3, 1])


def test_drops_unseen_low_quality_documents_despite_noisy_labels(spark):
    texts = [
        generate_text(n, 20 + n).replace(" ", "%% " if n % 4 == 0 else " ")
        for n in range(120)
    ] + [generate_text(1, 30_000)]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    docs = make_documents(spark, texts)
    model = fit_quality_model(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_labels=60
    )
    filtered_df = drop_low_quality_documents(docs, model).filter("doc_id < 120")
    assert collect_by_doc_id(filtered_df, "doc_id") == [n for n in range(120) if n % 4]
    scores = collect_by_doc_id(
        with_quality(make_documents(spark, EDGE_CASE_TEXTS + texts[-1:]), model),
        "score",
    )
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = make_documents(spark, ["some words", "### ###"])
    scored_df = with_quality(
        docs, fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_by_doc_id(scored_df, "score") == pytest.approx([prior, prior])


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["a ", "é ", "a\n", "\n", "#|", "\r", "\xa0"]), max_size=40
    ).map("".join)
)
def test_text_metrics_match_naive_counts(text):
    words = [
        word for word in text.replace("\n", " ").replace("\r", " ").split(" ") if word
    ]
    lines = [line for line in text.split("\n") if line.strip(" \r")]
    windows = [words[start : start + 5] for start in range(len(words) - 4)]
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if windows.count(window) > 1
        for n in range(5)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    counts = (
        len(words),
        len("".join(words)),
        text.count("#") + text.count("|"),
        n_dup_lines,
        len(repeated_positions),
    )
    assert compute_text_metrics(text)[3:] == (
        *counts,
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


@pytest.mark.parametrize("name", RULES)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(name):
    metrics = compute_text_metrics(LOW_QUALITY_TEXTS[name])
    assert (
        not metrics.base_failed
        and RULES[name](metrics)
        and not RULES[name](compute_text_metrics(" ".join(WORDS)))
    )


def test_only_prose_is_kept(spark):
    texts = [
        generate_text(1, 10),
        generate_text(2, 50_000),
        generate_text(3, 9),
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
    ]
    assert collect_by_doc_id(
        with_rule_verdicts(make_documents(spark, texts)), "kept"
    ) == [True] * 2 + [False] * (len(texts) - 2)


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(spark):
    def make_rule(cost_ms: int, min_words: int):
        def should_reject(metrics) -> bool:
            deadline = time.thread_time() + cost_ms / 1000
            while time.thread_time() < deadline:
                pass
            return metrics.n_words < min_words

        return should_reject

    rules = {
        "idle": make_rule(1, 0),
        "covered": make_rule(3, 15),
        "dear": make_rule(30, 28),
        "cheap": make_rule(2, 20),
    }
    docs = make_documents(spark, [generate_text(n, n) for n in range(10, 30)])
    assert order_rules(docs, rules, sample_size=100) == [
        "cheap",
        "dear",
        "idle",
        "covered",
    ]
    assert (
        collect_by_doc_id(with_rule_verdicts(docs, rules), "rejected_by")
        == ["cheap"] * 10 + ["dear"] * 8 + [None] * 2
    )
