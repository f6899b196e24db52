"""Format conversations as training text with a loss mask, and parse that text for validation."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokewise.llm.batches import sanitized_text
from spokewise.llm.reply_trees import TURNS_PER_PART, ReplyTrees, select_best_branches

CONVERSATION_KEY = ["conv_id", "branch"]
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening``, role, ``separator``, text, ``closing``.

    To prevent injection, these markers and the ``reserved`` strings of other formats are escaped in roles and text:
    existing backslashes are doubled, and a backslash is inserted after the first character of each control string.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for i, control in enumerate(self.controls):
            others = self.controls[:i] + self.controls[i + 1 :]
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or control.startswith(others)
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or can overlap another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding ``(role, text)`` for each turn."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    trees: ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    n_branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``n_branches`` of each reply tree, chosen by ``select_best_branches``, as separate conversations.

    Returns ``conv_id``, ``branch``, ``score``, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``. The
    spans mark the text of ``trained_roles`` as zero-based code point offsets. A null role or text is treated as empty.

    A conversation of up to ``turns_per_part`` turns is a single row. Longer ones continue in parts 1, 2, ..., so no
    row or task has to hold the whole conversation. Text is shuffled once, or twice for multi-part conversations.
    """
    part_cols = [*CONVERSATION_KEY, "score", "part", "n_parts"]
    turns = select_best_branches(trees, n_branches, turns_per_part).select(
        *part_cols,
        "position",
        col("role").isin(*trained_roles).alias("is_trained"),
        template.escape(sanitized_text("role")).alias("role"),
        template.escape(sanitized_text()).alias("text"),
    )
    turn = concat(
        lit(template.opening),
        "role",
        lit(template.separator),
        "text",
        lit(template.closing),
    )
    running_window = Window.partitionBy(*part_cols).orderBy("position")
    turns_with_offsets = turns.withColumn(
        "end", F.sum(length(turn)).over(running_window) - len(template.closing)
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    return turns_with_offsets.groupBy(*part_cols).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["turn"], "").alias("text"),
        sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations in part order and compute counts and checksums to validate against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Only multi-part conversations are shuffled.
    """
    schema = StructType(
        [
            *formatted_df.select(*CONVERSATION_KEY).schema,
            *StructType.fromDDL(DIGEST_SCHEMA),
        ]
    )
    digest_func = partial(_digest_partition, template, to_arrow_schema(schema))
    df = formatted_df.select(*CONVERSATION_KEY, "part", "n_parts", "text", "loss_spans")
    sorted_df = (
        df.where("n_parts > 1")
        .repartition(*CONVERSATION_KEY)
        .sortWithinPartitions(*CONVERSATION_KEY, "part")
    )
    return (
        df.where("n_parts = 1")
        .mapInArrow(digest_func, schema)
        .union(sorted_df.mapInArrow(digest_func, schema))
    )


def _digest_partition(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()),
        itemgetter(*CONVERSATION_KEY),
    )
    digests = (
        dict(zip(schema.names, (*key, *_digest_conversation(template, parts))))
        for key, parts in conversations
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_conversation(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.read_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
