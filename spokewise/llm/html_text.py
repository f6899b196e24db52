"""Extract the main text of web pages by finding the highest-scoring contiguous span of words and tags."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from spokewise.llm.batches import (
    vectorize_text_function,
    sanitized_text,
    with_arrow_columns,
)
from spokewise.llm.html_blocks import BLOCK_TAGS, LAYOUT_TAGS, Block, parse_blocks

# A token is a (zone, setting, kind) tuple. The zone is "inside" or "beside" the page's main content element, or
# "unmarked" if the page has none. The setting is "links" in and around a link-dense block, and "prose" otherwise.
# The kind is "word", the name of a block-level tag, "a", or "inline" for any other tag.
Token = tuple[str, str, str]

WEIGHTED_TAGS = BLOCK_TAGS | {"a"}
MAX_WEIGHT = 5.0
MIN_WORD_WEIGHT = 1e-6
MIN_TAG_COST = 0.01
# Pseudocount: a token's prior weight is equivalent to this many labelled occurrences.
PRIOR_STRENGTH = 20


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None
) -> dict[Token, float]:
    """Fit naive Bayes token weights as the log-likelihood ratio of content to non-content.

    If ``label_col`` is given, an ``html`` block is content when it matches a line in that column. Otherwise, labels
    are inferred from ``<article>`` or ``<main>`` elements. Every labelled page is also counted as unmarked, so the
    weights generalize to pages without such markup. Unlabelled pages are ignored.

    Word weights are floored at half their prior, and tag weights are always negative. The vocabulary is limited to
    a few hundred tokens regardless of the input.
    """
    label_cols = [col(label_col).alias("label")] if label_col else []
    schema = "zone string, setting string, kind string, is_content boolean, n long"
    counts_df = (
        pages.select(sanitized_text("html").alias("html"), *label_cols)
        .dropna()
        .mapInArrow(_count_tokens, schema)
    )
    pos_counts, neg_counts = Counter(), Counter()
    for *token, is_content, n in (
        counts_df.groupBy("zone", "setting", "kind", "is_content").sum("n").collect()
    ):
        (pos_counts if is_content else neg_counts)[tuple(token)] = n
    if not pos_counts or not neg_counts:
        return {}

    def compute_weight(token: Token) -> float:
        ratio = (pos_counts[token] / pos_counts.total() + 1e-12) / (
            neg_counts[token] / neg_counts.total() + 1e-12
        )
        observed = max(-MAX_WEIGHT, min(MAX_WEIGHT, math.log(ratio)))
        n = pos_counts[token] + neg_counts[token]
        smoothed = (n * observed + PRIOR_STRENGTH * _prior_weight(token)) / (
            n + PRIOR_STRENGTH
        )
        return (
            max(smoothed, _prior_weight(token) / 2)
            if token[2] == "word"
            else min(smoothed, -MIN_TAG_COST)
        )

    return {token: compute_weight(token) for token in pos_counts | neg_counts}


def with_main_text(pages: DataFrame, weights: Mapping[Token, float]) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its ``n_chars``. Null or wordless pages yield empty text.

    The text is the contiguous span of blocks with the highest total token weight. Words in menus, notices, ads,
    forms and user comments score zero and are excluded. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined by two newlines. Tokens missing from ``weights`` use their prior weights.
    """
    extracted_df = with_arrow_columns(
        pages,
        vectorize_text_function(partial(_extract_main_text, weights)),
        "text string",
        sanitized_text("html"),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm), empty if no sum is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_range = range(start, index + 1)
            best_sum = current_sum
    return best_range


def _extract_main_text(weights: Mapping[Token, float], page: str) -> tuple[str]:
    def score_tokens(tokens: list[Token]) -> float:
        return sum(weights.get(token) or _prior_weight(token) for token in tokens)

    blocks = parse_blocks(page)
    has_content_markup = any(block.is_marked for block in blocks)
    scores = []
    for block in blocks:
        leading_tokens, tag_tokens, word_token = _tokenize_block(
            block, has_content_markup
        )
        scores += [
            score_tokens(leading_tokens),
            score_tokens(tag_tokens) + block.n_words * score_tokens([word_token]),
        ]
    selected_blocks = (
        blocks[index // 2] for index in find_max_subarray(scores) if index % 2
    )
    return ("\n\n".join(block.text for block in selected_blocks if block.text),)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for page in (row for batch in batches for row in batch.to_pylist()):
        blocks = parse_blocks(page["html"])
        has_content_markup = any(block.is_marked for block in blocks)
        if "label" in page:
            content_lines = {
                " ".join(line.split()) for line in page["label"].split("\n")
            } - {""}
            labels = [block.text in content_lines for block in blocks]
        else:
            labels = (
                [block.is_marked and not block.is_links for block in blocks]
                if has_content_markup
                else []
            )
        for block, is_content, follows_content in zip(blocks, labels, [False, *labels]):
            for use_content_markup in {has_content_markup, False}:
                leading_tokens, tag_tokens, word_token = _tokenize_block(
                    block, use_content_markup
                )
                counts.update(
                    (*token, is_content and follows_content) for token in leading_tokens
                )
                counts.update((*token, is_content) for token in tag_tokens)
                counts[*word_token, is_content] += (
                    block.n_words + block.n_furniture_words
                )
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "setting", "kind", "is_content", "n"])


def _tokenize_block(
    block: Block, has_content_markup: bool
) -> tuple[list[Token], list[Token], Token]:
    """Return a block's leading tag tokens, its inline tag tokens, and the token shared by all its words."""

    def make_token(kind: str, is_marked: bool, is_links: bool) -> Token:
        zone = (
            ("inside" if is_marked else "beside") if has_content_markup else "unmarked"
        )
        return zone, "links" if is_links else "prose", kind

    def tokenize_tags(tags: list[tuple[str, bool]], is_links: bool) -> list[Token]:
        return [
            make_token(name if name in WEIGHTED_TAGS else "inline", is_marked, is_links)
            for name, is_marked in tags
        ]

    leading_tokens = tokenize_tags(block.leading, block.is_links or block.follows_links)
    return (
        leading_tokens,
        tokenize_tags(block.tags, block.is_links),
        make_token("word", block.is_marked, block.is_links),
    )


def _prior_weight(token: Token) -> float:
    zone, setting, kind = token
    if kind == "word":
        return MIN_WORD_WEIGHT if zone == "beside" or setting == "links" else 1.0
    is_boundary = zone != "inside" and (setting == "links" or kind in LAYOUT_TAGS)
    return -MAX_WEIGHT if is_boundary else -MIN_TAG_COST
