"""Select the top-scoring root-to-leaf paths in conversation trees using built-in Spark functions.

A message is a row of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_and,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
)

from keytide.scratch import ScratchSpace

_MESSAGE_KEY = ["conv_id", "message_id"]
_PATH_KEY = ["conv_id", "leaf_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear message threads.

    Every row, including duplicates, becomes a message whose parent is the previous one. Null turns
    sort last, and ties are broken by role and text, nulls first.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.select(
        "conv_id", "role", "text", row_number().over(turn_window).alias("place")
    )
    return numbered.selectExpr(
        "conv_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def select_top_paths(
    messages: DataFrame, scratch: ScratchSpace, *, branches: int = 1
) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` paths by mean score.

    Columns: ``conv_id``, ``branch`` (1-based path rank), ``score`` (path mean), ``turn`` (0 at the
    root), ``message_id``, ``role`` and ``text``. Null scores are ignored, and paths with no scores
    rank last. Ties are broken by longer path, then by smaller leaf id.

    A message whose parent is null or missing is a root. Messages with a null message or
    conversation id, or with a cycle in their ancestry, are excluded. Rows with the same key are
    deduplicated, keeping the one with the highest score.
    """
    return _with_contents(_rank_paths(messages, scratch, branches), messages)


def threaded_paths(turns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the equivalent of ``select_top_paths`` applied to ``turns_to_messages(turns)``.

    Text breaks ties between equal turns but does not affect the thread structure, so the paths are
    computed without reading it.
    """
    thread_structure = turns_to_messages(
        turns.withColumns({"role": lit(""), "text": lit("")})
    )
    return _with_contents(
        _rank_paths(thread_structure, scratch, 1), turns_to_messages(turns)
    )


def _deduplicate_messages(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Keep the top-scoring row per message. ``content_cols`` only break ties and never alter the tree."""
    fields = struct(
        col("score").cast("double").alias("score"), "parent_id", *content_cols
    )
    deduplicated = (
        messages.dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(fields).alias("row"))
    )
    return deduplicated.select(*_MESSAGE_KEY, "row.*")


def _rank_paths(messages: DataFrame, scratch: ScratchSpace, branches: int) -> DataFrame:
    """Return the rows of ``select_top_paths`` without the ``role`` and ``text`` columns."""
    deduplicated = _deduplicate_messages(messages)
    parents = deduplicated.selectExpr(
        "conv_id", "message_id AS parent_id", "true AS has_parent"
    )
    nodes = deduplicated.join(parents, ["conv_id", "parent_id"], "left")
    nodes = scratch.keep(nodes.fillna({"has_parent": False}))
    ancestors = _find_leaf_ancestors(nodes, scratch)

    paths = (
        ancestors.join(nodes, _MESSAGE_KEY)
        .groupBy(*_PATH_KEY)
        .agg(
            avg("score").alias("score"),
            count("*").alias("turns"),
            bool_and("has_parent").alias("endless"),
        )
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("turns"), "leaf_id"
    )
    ranked = paths.filter("NOT endless").withColumn(
        "branch", row_number().over(rank_window)
    )
    top_paths = ancestors.join(ranked.filter(col("branch") <= branches), _PATH_KEY)
    return top_paths.selectExpr(
        "conv_id", "branch", "score", "turns - 1 - height AS turn", "message_id"
    )


def _with_contents(paths: DataFrame, messages: DataFrame) -> DataFrame:
    # Force a sort-merge join so that text is never broadcast, however small its compressed size.
    contents = (
        _deduplicate_messages(messages, "role", "text").drop("score").hint("merge")
    )
    return contents.join(paths, _MESSAGE_KEY).select(*paths.columns, "role", "text")


def _find_leaf_ancestors(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each leaf with itself and all its ancestors, with ``height`` as the distance from the leaf.

    Uses pointer jumping: each self-join extends the known ancestors by the current pointer distance
    and doubles that distance, so a tree of depth ``d`` needs ``log2(d)`` joins.
    """
    pointers = nodes.filter("has_parent").selectExpr(
        "conv_id",
        "message_id AS origin",
        "parent_id AS message_id",
        "bigint(NULL) AS height",
    )
    leaves = nodes.join(
        pointers.select(*_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_anti"
    )
    ancestors = scratch.keep(
        leaves.selectExpr(
            "conv_id", "message_id AS origin", "message_id", "bigint(0) AS height"
        )
    )
    distance = 1
    prev_count = None
    pointer_count = pointers.count()
    # In a tree the pointer count drops every iteration; if it stalls, the rest lead into cycles.
    while pointer_count not in (0, prev_count):
        next_hops = pointers.selectExpr(
            "conv_id", "origin AS message_id", "message_id AS ancestor"
        )
        joined = ancestors.union(pointers).join(next_hops, _MESSAGE_KEY)
        joined = scratch.keep(
            joined.selectExpr(
                "conv_id",
                "origin",
                "ancestor AS message_id",
                f"height + {distance} AS height",
            )
        )
        ancestors = ancestors.union(joined.filter("height IS NOT NULL"))
        pointers = joined.filter("height IS NULL")
        distance = 2 * distance
        prev_count = pointer_count
        pointer_count = pointers.count()
    return ancestors.withColumnRenamed("origin", "leaf_id")
