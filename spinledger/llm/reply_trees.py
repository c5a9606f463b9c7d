"""Flatten reply trees into linear conversations using only DataFrame operations.

Ancestors are resolved by pointer jumping: each self-join doubles the lookup distance, so depth ``d``
takes about ``log2(d)`` passes, each materialised to shared storage. These joins shuffle only ids and
scores. Paths are scored and ranked before expansion, and text is joined to the selected paths last.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullifzero,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from spinledger.operators.ranking import top_per_group
from spinledger.operators.sequences import with_running_values
from spinledger.sources.scratch import materialise

_MESSAGE_KEYS = ["conv_id", "message_id"]
_PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into messages that each reply to the previous one.

    Rows with the same turn, including duplicates, are all kept and ordered by role and text. Null
    turns sort last. Null roles and texts become empty strings, and other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    numbered = with_running_values(
        turns, ["conv_id"], ["is_unnumbered", "turn", "role", "text"]
    )
    return numbered.select(
        "conv_id",
        col("position").alias("message_id"),
        nullifzero(col("position") - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return ``conv_id, branch, leaf_id, score, turn, role, text`` for each tree's top paths.

    ``messages`` has columns ``conv_id, message_id, parent_id, role, text, score``. A path runs from
    a root to a leaf, and its ``score`` is the mean of its message scores. ``branch`` is the path's
    1-based rank within the conversation, with ties going to the lower leaf id. ``turn`` starts at 0
    at the root. Pass ``n_branches=None`` to return every path.

    A message with a null or unknown parent is a root. Messages in or below a cycle have no root and
    are dropped. Null and NaN scores are treated as 0. Rows are deduplicated on ``conv_id`` and
    ``message_id``, keeping the highest score, and dropped if either id is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    nodes = materialise(_deduplicate_messages(messages))
    ancestor_tables, root_paths = _build_ancestor_tables(nodes)

    parents = nodes.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = root_paths.join(parents, _MESSAGE_KEYS, "left_anti").select(
        "conv_id",
        col("message_id").alias("leaf_id"),
        (col("total") / col("n_messages")).alias("score"),
        (col("n_messages") - 1).alias("turn"),
    )
    top_leaves = _rank_leaves(leaves, n_branches).select(
        *_PATH_COLUMNS, col("leaf_id").alias("message_id"), "turn"
    )
    path_nodes = _expand_paths(materialise(top_leaves), ancestor_tables)
    contents = nodes.select(*_MESSAGE_KEYS, "role", "text")
    return path_nodes.join(contents, _MESSAGE_KEYS).select(
        *_PATH_COLUMNS, "turn", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    return (
        messages.dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max(struct(score, "parent_id", "role", "text")).alias("best"))
        .select(*_MESSAGE_KEYS, "best.*")
    )


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the ancestor tables for distances 1, 2, 4, ... and each message's root path totals.

    A segment holds the message count and total score from a message up to, but excluding,
    ``ancestor``.
    """
    parent_lookup = nodes.select(*_MESSAGE_KEYS, "message_id").toDF(
        "conv_id", "parent_id", "ancestor"
    )
    segments = nodes.join(parent_lookup, ["conv_id", "parent_id"], "left").select(
        *_MESSAGE_KEYS,
        "ancestor",
        lit(1).cast("long").alias("n_messages"),
        col("score").alias("total"),
    )
    ancestor_tables = []
    resolved = []
    prev_n_unresolved = None
    while True:
        segments = materialise(segments)
        resolved.append(segments.filter(isnull("ancestor")))
        unresolved = segments.filter(isnotnull("ancestor"))
        n_unresolved = unresolved.count()
        # In a tree each pass resolves at least one message, so no progress means only cycles remain.
        if n_unresolved in (0, prev_n_unresolved):
            return ancestor_tables, reduce(DataFrame.union, resolved)
        ancestor_tables.append(unresolved)
        ancestor_segments = reduce(DataFrame.union, resolved, unresolved)
        ancestor_segments = ancestor_segments.toDF(
            "conv_id", "ancestor", "further", "n_above", "total_above"
        )
        segments = unresolved.join(ancestor_segments, ["conv_id", "ancestor"]).select(
            *_MESSAGE_KEYS,
            col("further").alias("ancestor"),
            (col("n_messages") + col("n_above")).alias("n_messages"),
            (col("total") + col("total_above")).alias("total"),
        )
        prev_n_unresolved = n_unresolved


def _rank_leaves(leaves: DataFrame, n_branches: int | None) -> DataFrame:
    leaves = leaves.withColumn("loss", -col("score"))
    order_by = ["loss", "leaf_id"]
    if n_branches is None:
        return with_running_values(leaves, ["conv_id"], order_by).withColumnRenamed(
            "position", "branch"
        )
    return top_per_group(leaves, ["conv_id"], order_by, n_branches).withColumnRenamed(
        "rnk", "branch"
    )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand ``leaves`` into one row per path node, halving the ancestor distance at each level.

    A path is added only once the distance fits its depth, so one deep tree adds no work for others.
    """
    path_nodes = leaves.limit(0)
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        level_leaves = leaves.filter(shiftright("turn", level) == 1)
        path_nodes = _with_ancestors(path_nodes.union(level_leaves), ancestors)
    return path_nodes.union(leaves.filter(col("turn") == 0))


def _with_ancestors(path_nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Return ``path_nodes`` plus a row for each node's match in ``ancestors``, if any."""
    node = struct("message_id", "turn")
    ancestor = struct(
        col("ancestor").alias("message_id"),
        (col("turn") - col("n_messages")).alias("turn"),
    )
    expanded = when(isnull("ancestor"), array(node)).otherwise(array(node, ancestor))
    # Use a sort-merge join: all levels share one plan, which should not broadcast them all at once.
    return path_nodes.join(ancestors.hint("merge"), _MESSAGE_KEYS, "left").select(
        *_PATH_COLUMNS, inline(expanded)
    )
