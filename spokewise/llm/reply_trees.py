"""Select the best root-to-leaf paths of reply trees. Paths are computed on ids only; text is attached at the end."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    conv,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    xxhash64,
)

from spokewise.functions.values import finite_or_null, integer_divide
from spokewise.operators.joins import lookup
from spokewise.operators.ordering import with_rank
from spokewise.runtime import materialize

NODE_KEY = ["tree", "message_id"]
CONTENT_KEY = ["tree", "content_id"]
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ReplyTrees:
    """Conversation trees, with the reply structure separated from the message content.

    ``links`` is materialized and has ``parent_id``, ``score`` and ``content_id`` per ``tree`` and ``message_id``.
    ``contents`` is a lazy projection of the source, with the role and text of each ``content_id`` in ``content``.
    """

    links: DataFrame
    contents: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from rows of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    Message ids are scoped to their conversation, and messages with a null id are dropped. Rows with the same ids are
    deduplicated to the lowest by parent, score, role and text. A null ``conv_id`` is a valid conversation key.
    """
    content = struct(
        "parent_id",
        finite_or_null("score").cast("double").alias("score"),
        "role",
        "text",
    )
    contents = messages.filter(col("message_id").isNotNull()).select(
        struct("conv_id").alias("tree"),
        col("message_id").alias("content_id"),
        content.alias("content"),
    )
    links = contents.groupBy(*CONTENT_KEY).agg(
        F.min(col("content").dropFields("role", "text")).alias("link")
    )
    return ReplyTrees(
        materialize(
            links.select(*CONTENT_KEY, col("content_id").alias("message_id"), "link.*")
        ),
        contents,
    )


def build_reply_chains(turns: DataFrame) -> ReplyTrees:
    """Build chains from rows of ``conv_id``, ``turn``, ``role`` and ``text``, each replying to the previous row.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and then by
    the first 60 bits of the text's SHA-256. A null role or text becomes an empty string.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    digest = conv(substring(sha2("text", 256), 1, 15), 16, 10).cast("long")
    hashed_turns = turns.select("conv_id", "turn", role, text).withColumn(
        "digest", digest
    )
    order_by = [col("turn").asc_nulls_last(), col("role"), col("digest")]
    ranked_turns = with_rank(
        hashed_turns.drop("text"), order_by, ["conv_id"], "message_id"
    )

    key_cols = [
        struct("conv_id").alias("tree"),
        xxhash64("role", "digest").alias("content_id"),
    ]
    parent_id = (col("message_id") - 1).alias("parent_id")
    score = lit(None).cast("double").alias("score")
    links = materialize(ranked_turns.select(*key_cols, "message_id", parent_id, score))
    return ReplyTrees(
        links, hashed_turns.select(*key_cols, struct("role", "text").alias("content"))
    )


def select_best_branches(
    trees: ReplyTrees, branches: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``role`` and ``text`` at each ``position`` (0 at the root) of each conversation's top paths.

    Paths are ranked as ``branch`` 1, 2, ... by ``score``, the mean of their finite scores; paths with none rank
    last. Ties go to the longer path and then to the lower leaf id. A message whose parent is null or missing is a
    root. Messages that cannot reach a root because of a reply cycle are excluded.

    Each path is split into ``n_parts`` parts of up to ``turns_per_part`` turns. The output is partitioned by
    ``conv_id`` and ``part``.
    """
    paths = lookup(
        root_to_leaf_paths(trees.links), trees.links.drop("parent_id"), NODE_KEY
    )
    # Round so that floating-point summation order cannot decide a tie.
    score = F.round(avg("score"), 9).alias("score")
    path_stats = paths.groupBy("tree", "leaf").agg(
        score, F.max("height").alias("depth")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc_nulls_last("score"), desc("depth"), "leaf"
    )
    top_branches = path_stats.withColumn(
        "branch", row_number().over(rank_window)
    ).filter(col("branch") <= branches)

    position = col("depth") - col("height")
    n_parts = integer_divide("depth", turns_per_part) + 1
    steps = lookup(
        paths.drop("score"), materialize(top_branches), ["tree", "leaf"], "inner"
    ).select(
        *CONTENT_KEY,
        integer_divide(position, turns_per_part).alias("part"),
        struct(
            "branch", "score", n_parts.alias("n_parts"), position.alias("position")
        ).alias("step"),
    )
    # A join would add a shuffle by content. With a union, each text goes straight to the task that formats its part.
    combined = steps.unionByName(
        _assign_content_parts(trees.contents, steps, turns_per_part),
        allowMissingColumns=True,
    )
    partitioned = combined.select(
        "tree.conv_id", "part", "content_id", "step", "content"
    ).repartition("conv_id", "part")
    enriched = partitioned.withColumn(
        "content",
        F.min("content").over(Window.partitionBy("conv_id", "part", "content_id")),
    )
    return enriched.filter(col("step").isNotNull()).select(
        "conv_id", "part", "step.*", "content.role", "content.text"
    )


def _assign_content_parts(
    contents: DataFrame, steps: DataFrame, turns_per_part: int
) -> DataFrame:
    """Assign contents to each ``part`` that uses them. Only trees larger than one part need a join with ``steps``."""
    large_trees = materialize(
        contents.groupBy("tree")
        .count()
        .filter(col("count") > turns_per_part)
        .select("tree")
    )
    if large_trees.isEmpty():
        return contents.withColumn("part", lit(0))
    single_part_contents = lookup(
        contents, large_trees, ["tree"], "left_anti"
    ).withColumn("part", lit(0))
    deduped = (
        lookup(contents, large_trees, ["tree"], "left_semi")
        .groupBy(*CONTENT_KEY)
        .agg(F.min("content").alias("content"))
    )
    part_assignments = lookup(
        steps.select(*CONTENT_KEY, "part"), large_trees, ["tree"], "left_semi"
    ).distinct()
    return single_part_contents.unionByName(deduped.join(part_assignments, CONTENT_KEY))


def root_to_leaf_paths(links: DataFrame) -> DataFrame:
    """Return one row per ``tree``, ``leaf`` and ``message_id`` on the leaf's path, with its ``height`` above the leaf.

    Uses pointer jumping: each iteration extends the unfinished paths by one jump from each of their messages, then
    self-joins the jump table to double the stride. A depth of ``d`` takes about ``log2(d)`` iterations, on
    progressively fewer rows.
    """
    ids = links.select(*NODE_KEY)
    replies = links.select(*NODE_KEY, col("parent_id").alias("ancestor"))
    jumps = materialize(
        lookup(
            replies,
            ids.withColumnRenamed("message_id", "ancestor"),
            ["tree", "ancestor"],
            "inner",
        )
    )
    leaves = ids.join(
        jumps.select("tree", col("ancestor").alias("message_id")).distinct(),
        NODE_KEY,
        "left_anti",
    )
    active_paths = leaves.select(
        *NODE_KEY, col("message_id").alias("leaf"), lit(0).cast("long").alias("height")
    )

    finished, stride, n_jumps = [], 1, jumps.count()
    while n_jumps:
        with_ancestors = materialize(lookup(active_paths, jumps, NODE_KEY))
        finished.append(
            with_ancestors.filter(col("ancestor").isNull()).drop("ancestor")
        )
        ancestor_node = struct(
            col("ancestor").alias("message_id"),
            (col("height") + stride).alias("height"),
        )
        node_and_ancestor = inline(array(struct("message_id", "height"), ancestor_node))
        active_paths = with_ancestors.filter(col("ancestor").isNotNull()).select(
            "tree", "leaf", node_and_ancestor
        )

        next_jumps = jumps.select(
            "tree", col("message_id").alias("halfway"), "ancestor"
        )
        doubled = lookup(
            jumps.withColumnRenamed("ancestor", "halfway"),
            next_jumps,
            ["tree", "halfway"],
            "inner",
        )
        jumps = materialize(doubled.drop("halfway"))
        stride = 2 * stride
        prev_n_jumps = n_jumps
        n_jumps = jumps.count()
        if n_jumps == prev_n_jumps:
            # No jump terminated at a root, so all remaining jumps lead into cycles.
            return reduce(DataFrame.unionByName, finished)
    return reduce(DataFrame.unionByName, finished, active_paths)
