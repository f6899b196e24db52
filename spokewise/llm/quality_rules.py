"""Heuristic quality rules, run as a cascade that stops at the first rule that rejects a document."""

import time
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from operator import eq
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from spokewise.llm.batches import (
    vectorize_text_function,
    sanitized_text,
    with_arrow_columns,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "·"))
ELLIPSES = tuple(ellipsis.encode() for ellipsis in ("...", "…"))

BASE_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


class TextMetrics(NamedTuple):
    """A text's UTF-8 bytes, words and non-blank lines, followed by the ``BASE_METRICS_SCHEMA`` column values."""

    data: bytes
    words: list[bytes]
    lines: list[bytes]
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool


def compute_text_metrics(text: str) -> TextMetrics:
    """Split a text into words and lines, and compute its base metrics."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(text) - (len(data) - sum(map(len, words)))
    n_repeat_words = _count_repeat_words(words)
    base_failed = len(
        words
    ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    counts = (
        len(words),
        word_chars,
        _count_characters(data, SYMBOLS),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return TextMetrics(data, words, lines, *counts, base_failed)


# A rule returns True to reject a text that passed the base check. None of these rules requires a word list.
Rules = Mapping[str, Callable[[TextMetrics], bool]]
RULES: Rules = {
    "word_length": lambda metrics: not 2 * metrics.n_words
    <= metrics.word_chars
    <= 15 * metrics.n_words,
    "symbols": lambda metrics: metrics.n_symbols > 0.25 * metrics.n_words,
    "duplicate_lines": lambda metrics: metrics.n_dup_lines > 0.6 * len(metrics.lines),
    "capitals": lambda metrics: _count_characters(metrics.data, CAPITALS)
    > 0.4 * metrics.word_chars,
    "few_letters": lambda metrics: len(metrics.data)
    - _count_characters(metrics.data, NOT_LETTERS)
    < 0.5 * metrics.word_chars,
    "exclamations": lambda metrics: metrics.data.count(b"!") > 0.5 * metrics.n_words,
    "bullets": lambda metrics: sum(
        line.lstrip().startswith(BULLETS) for line in metrics.lines
    )
    > 0.9 * len(metrics.lines),
    "ellipses": lambda metrics: sum(
        line.rstrip().endswith(ELLIPSES) for line in metrics.lines
    )
    > 1 + len(metrics.lines) / 3,
    "stutter": lambda metrics: sum(map(eq, metrics.words, metrics.words[1:]))
    > 0.3 * metrics.n_words,
    "dominant_word": lambda metrics: max(Counter(metrics.words).values())
    > 2 + 0.3 * metrics.n_words,
}


def with_rule_verdicts(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = 2000
) -> DataFrame:
    """Add the base metrics for the full ``text``, along with ``base_failed``, ``rejected_by`` and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words
    covered by 5-grams that occur more than once. A text fails the base check if it is null, has fewer than ten words,
    or has over 20% of its words in repeated 5-grams. A text that passes is ``kept`` unless a rule rejects it.

    ``rules`` run in the order that ``order_rules`` derives from about ``sample_size`` documents. The order affects
    run time and which rule is reported in ``rejected_by`` when several apply, but never ``kept``.
    """
    cascade = partial(
        _run_cascade,
        {name: rules[name] for name in order_rules(docs, rules, sample_size)},
    )
    evaluated = with_arrow_columns(
        docs,
        vectorize_text_function(cascade),
        f"{BASE_METRICS_SCHEMA}, rejected_by string",
        sanitized_text(),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def order_rules(docs: DataFrame, rules: Rules, sample_size: int) -> list[str]:
    """Profile the rules on a sample and return their names in descending order of rejections per unit of time.

    Each rule is scored only on documents that pass the preceding rules. Rules with no remaining rejections go last,
    cheapest first.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    schema = "rejections array<string>, nanoseconds array<long>"
    profiled = with_arrow_columns(
        sample,
        vectorize_text_function(partial(_profile_rules, rules)),
        schema,
        sanitized_text(),
    )
    total_times = array(
        *(F.sum(col("nanoseconds")[rule_idx]) for rule_idx in range(len(rules)))
    )
    # The collect is bounded by the sample size: it returns one row per observed combination of rejecting rules.
    outcomes = (
        profiled.groupBy("rejections")
        .agg(count("*").alias("n_docs"), total_times.alias("times"))
        .collect()
    )
    costs = {
        name: 1 + sum(outcome.times[rule_idx] for outcome in outcomes)
        for rule_idx, name in enumerate(rules)
    }

    def score_rule(name: str) -> tuple[float, int]:
        n_rejected = sum(
            outcome.n_docs for outcome in outcomes if name in outcome.rejections
        )
        return n_rejected / costs[name], -costs[name]

    order = []
    while len(order) < len(rules):
        order.append(max((name for name in rules if name not in order), key=score_rule))
        outcomes = [
            outcome for outcome in outcomes if order[-1] not in outcome.rejections
        ]
    return order


def _run_cascade(cascade: Rules, content: str) -> tuple:
    metrics = compute_text_metrics(content)
    rejections = (name for name, rejects in cascade.items() if rejects(metrics))
    _, _, _, *base_metrics = metrics
    return *base_metrics, None if metrics.base_failed else next(rejections, None)


def _profile_rules(rules: Rules, content: str) -> tuple[list[str], list[int]]:
    """Return the rules that reject a text and each rule's CPU time. Rules are skipped if the base check fails."""
    metrics = compute_text_metrics(content)
    rejections, durations_ns = [], []
    for name, rejects in rules.items():
        start_ns = time.thread_time_ns()
        if not metrics.base_failed and rejects(metrics):
            rejections.append(name)
        durations_ns.append(time.thread_time_ns() - start_ns)
    return rejections, durations_ns


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(REPEAT_WINDOW, next_start - start)
        for start, next_start in zip(starts, starts[1:])
    )


def _count_characters(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))
