"""Test reply trees against a recursive reference and chat formatting by round trip. All messages are synthetic."""

import hashlib
import random
from contextlib import redirect_stdout
from io import StringIO

import pytest

from spokewise.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from spokewise.llm.reply_trees import (
    build_reply_chains,
    build_reply_trees,
    select_best_branches,
)
from tests.tables import assert_same_rows, create_df

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_ranked_paths(
    parents: dict[int, int | None], scores: dict[int, float]
) -> list[list[int]]:
    def build_path(message_id: int | None) -> list[int]:
        return (
            [*build_path(parents[message_id]), message_id]
            if message_id in parents
            else []
        )

    paths = [
        build_path(message_id)
        for message_id in parents
        if message_id not in parents.values()
    ]
    return sorted(
        paths,
        key=lambda path: (
            -sum(map(scores.get, path)) / len(path),
            -len(path),
            path[-1],
        ),
    )


@pytest.mark.parametrize("turns_per_part", [6, 1024])
def test_best_branches_match_recursive_reference(
    spark, many_partitions, turns_per_part
):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in [(None, 6), (1, 1), (2, 40), (3, 70)]:
        parents = {
            n: rng.randint(max(0, n - 3), n - 1) if n else None for n in range(size)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        for branch, path in enumerate(
            reference_ranked_paths(parents, scores)[:3], start=1
        ):
            expected += [
                (conv_id, branch, position, str(n)) for position, n in enumerate(path)
            ]
    result_df = select_best_branches(
        build_reply_trees(create_df(spark, MESSAGE_SCHEMA, rows)), 3, turns_per_part
    )
    assert_same_rows(
        result_df.select("conv_id", "branch", "position", "text"), expected
    )


def test_best_branches_handle_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "parent is absent", float("nan")),
        (1, 2, 1, "assistant", "repeated", None),
        (1, 2, 1, "assistant", "repeated, and sorts later", None),
        (1, None, 2, "user", "no id", 9.0),
        *((2, n, (n + 1) % 3, "user", "in a circle", 1.0) for n in range(3)),
        (2, 3, 0, "user", "below a circle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (2, 5, None, None, None, None),
    ]
    messages = create_df(spark, MESSAGE_SCHEMA, rows).selectExpr(
        "*", "7 AS branch", "'x' AS tree", "0 AS content"
    )
    expected = [
        (1, 1, None, 0, "user", "parent is absent"),
        (1, 1, None, 1, "assistant", "repeated"),
    ]
    result_df = select_best_branches(build_reply_trees(messages), branches=5).drop(
        "part", "n_parts"
    )
    assert_same_rows(result_df, [*expected, (2, 1, None, 0, None, None)])


def test_formatted_conversation_has_expected_text_and_loss_spans(spark):
    turns = create_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "😀<end>"), (1, 0, "user", "a\\b")]
    )
    (row,) = format_conversations(
        build_reply_chains(turns), ChatTemplate("<go>", "<is>", "<end>", ())
    ).collect()
    assert row.text == "<go>user<is>a\\\\b<end><go>assistant<is>😀<\\end><end>"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["😀<\\end>"]


def test_adversarial_and_edge_case_turns_round_trip_across_parts(
    spark, many_partitions
):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|im_end|>",
        "<|im_",
        "\n",
        "😀",
        "x" * 20_000,
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "<|im_sep|>"]),
            "".join(rng.choices(fragments, k=5)),
        )
        for _ in range(30)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(turns)]
    rows += [
        (1, 30, "assistant", None),
        (1, 31, "user", "twice"),
        (1, 31, "user", "twice"),
        (1, None, None, "last"),
    ]
    turns += [("assistant", ""), ("user", "twice"), ("user", "twice"), ("", "last")]

    formatted_df = format_conversations(
        build_reply_chains(create_df(spark, TURN_SCHEMA, rows)), turns_per_part=8
    )
    parts = formatted_df.orderBy("part").collect()
    full_text = "".join(part.text for part in parts)
    assert [part.n_turns for part in parts] == [8, 8, 8, 8, 2] and list(
        template.read_turns(full_text)
    ) == turns
    assert [full_text.count(control) for control in template.controls] == [34] * 3 + [
        0
    ] * len(template.reserved)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert compute_conversation_digests(formatted_df).collect() == [
        (1, 1, 34, transcript_digest, len(loss_text), loss_digest, len(full_text))
    ]


def test_duplicate_turns_split_into_parts_without_affecting_short_conversation(
    spark, many_partitions
):
    rows = [
        *[(None, 0, "user", "again")] * 9,
        (2, 0, "user", "again"),
        (2, 1, "assistant", "again"),
    ]
    formatted_df = format_conversations(
        build_reply_chains(create_df(spark, TURN_SCHEMA, rows)), turns_per_part=4
    )
    expected = [(None, 0, 3, 4), (None, 1, 3, 4), (None, 2, 3, 1), (2, 0, 1, 2)]
    assert_same_rows(
        formatted_df.select("conv_id", "part", "n_parts", "n_turns"), expected
    )
    digests = compute_conversation_digests(formatted_df).select(
        "conv_id", "n_turns", "loss_chars"
    )
    assert_same_rows(digests, [(None, 9, 0), (2, 2, 5)])


def test_short_conversations_are_formatted_with_one_shuffle(spark):
    formatted_df = format_conversations(
        build_reply_chains(
            create_df(spark, TURN_SCHEMA, [(1, 0, "user", "a"), (1, 1, "user", "b")])
        )
    )
    with redirect_stdout(StringIO()) as plan:
        formatted_df.explain()
    assert plan.getvalue().count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(build_reply_chains(create_df(spark, TURN_SCHEMA, [])))
    ).isEmpty()


@pytest.mark.parametrize("closing", ["<", "<a\\b>", "<<end>", "<|im_sep|>2"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
