"""Select conversations from reply trees.

Messages have a ``conv_id``, a ``message_id`` within it, the ``parent_id`` that they reply to, a
``role``, a ``text`` and a ``score``. Each root-to-leaf path is a conversation.

Paths are found by pointer jumping: each self-join doubles the distance covered towards the root,
so a depth of ``d`` takes ``log2(d)`` joins. The joins carry only ids and sums. Every path is
ranked, but only the selected ones are expanded into turns, and no tree is collected into a single
task. Texts are read last and shuffled once, unless they are needed as a tiebreaker. The input is
scanned several times, so persist it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.tasks import broadcast_if_small, sanitized_text
from playcast.operators.ordered import PreviousNonNull, build_ordered_groups
from playcast.operators.ranking import first_per_group, with_row_number, top_n_per_group
from playcast.session import checkpoint, materialize_to_disk


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a log of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    All rows are kept, including duplicates. Null turns sort last; role and text break ties.
    """
    cleaned_turns = turns.select(
        "conv_id", "turn", *_role_and_text(), F.lit(1).alias("position")
    )
    numbered_turns = _resolve_duplicate_keys(
        cleaned_turns,
        F.struct("conv_id", "turn"),
        lambda df: with_row_number(
            df.drop("position"), ["conv_id", "turn"], ["role", "text"]
        ),
    )
    # The id is derived from the row alone, so looking up its text needs no window function.
    message_id = F.struct(F.col("turn").isNull().alias("is_last"), "turn", "position")
    messages = numbered_turns.select(
        "conv_id", message_id.alias("message_id"), "role", "text"
    )
    ordered_groups = build_ordered_groups(messages, ["conv_id"], ["message_id"])
    replies = ordered_groups.running(
        parent_id=PreviousNonNull(F.col("message_id"))
    ).rows
    return replies.withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the turns of the top ``per_tree`` paths by mean score for each ``conv_id``.

    The output has ``conv_id``, ``branch`` (1 for the best), the path's ``score`` and ``length``,
    ``turn`` (zero-based), ``role`` and ``text``. Ties go to the longer path, then to the smaller
    leaf id. A null score counts as 0, a null role or text as empty, and a null ``conv_id`` as its
    own tree. Duplicate ids keep the highest-scoring row. A message whose parent is missing is a
    root; messages that lead into a cycle have no root and are dropped.
    """
    parent_key = _message_key(
        F.col("parent_id").cast(messages.schema["message_id"].dataType)
    )
    keyed_messages = messages.select(
        _message_key(F.col("message_id")).alias("node"),
        F.when(F.col("parent_id").isNotNull(), parent_key).alias("above"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("total"),
        *_role_and_text(),
    )
    dedup_order = [F.desc("total"), "above", "role", "text"]
    nodes = _resolve_duplicate_keys(
        keyed_messages,
        F.col("node"),
        lambda df: first_per_group(df, ["node"], dedup_order),
    )
    edges = materialize_to_disk(
        nodes.select("node", "above", "total", F.lit(1).cast("long").alias("n"))
    )
    root_paths, jump_tables = _aggregate_ancestor_paths(edges)

    leaves = root_paths.join(
        edges.select(F.col("above").alias("node")).distinct(), "node", "left_anti"
    )
    scored_paths = leaves.selectExpr("node.conv_id", "node", "n", "total / n AS score")
    top_paths = top_n_per_group(
        scored_paths, ["conv_id"], [F.desc("score"), F.desc("n"), "node"], per_tree
    )
    path_cols = ["conv_id", "branch", "score", "length"]
    turns = top_paths.withColumnsRenamed({"position": "branch", "n": "length"}).select(
        *path_cols, "node", (F.col("length") - 1).alias("turn")
    )
    # Each distance from the leaf has a unique binary representation, so no turn is duplicated.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = f"stack(2, node, turn, above, turn - {1 << level}) AS (node, turn)"
        turns = (
            turns.join(jump_table, "node", "left")
            .selectExpr(*path_cols, stack_expr)
            .where(F.col("turn") >= 0)
        )
    return (
        materialize_to_disk(turns)
        .join(nodes, "node")
        .select(*path_cols, "turn", "role", "text")
    )


def _resolve_duplicate_keys(
    df: DataFrame, key: Column, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``resolve`` to the rows with a duplicate ``key`` and pass the other rows through.

    Keys are compared by hash and may collide, so ``resolve`` must not change unique-key rows.
    """
    key_hash = F.xxhash64(key)
    counts = df.groupBy(key_hash.alias("shared")).count()
    duplicate_hashes = checkpoint(counts.where(F.col("count") > 1).select("shared"))
    if duplicate_hashes.isEmpty():
        return df
    duplicate_hashes = broadcast_if_small(duplicate_hashes)
    join_condition = key_hash == F.col("shared")
    resolved_df = materialize_to_disk(
        resolve(df.join(duplicate_hashes, join_condition, "left_semi"))
    )
    return df.join(duplicate_hashes, join_condition, "left_anti").unionByName(
        resolved_df
    )


def _role_and_text() -> list[Column]:
    return [sanitized_text(name).alias(name) for name in ("role", "text")]


def _message_key(message_id: Column) -> Column:
    """Build a message's join key as a struct, so that its fields compare null-safely."""
    return F.struct("conv_id", message_id.alias("message_id"))


def _aggregate_ancestor_paths(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the length ``n`` and ``total`` score of each root-to-node path, and the jump tables.

    Each row of ``paths`` aggregates its node and the ancestors up to, but excluding, ``above``.
    Jump table ``k`` maps each node to its ancestor at distance ``2 ** k``.
    """
    is_complete = F.col("above").isNull()
    jump_tables = []
    prev_pending = None
    while (num_pending := paths.where(~is_complete).count()) not in (0, prev_pending):
        prev_pending = num_pending
        jump_tables.append(paths.where(~is_complete).select("node", "above"))
        ancestor_paths = paths.select(
            F.col("node").alias("above"), F.struct("*").alias("ahead")
        )
        extended_paths = (
            paths.where(~is_complete)
            .join(ancestor_paths, "above", "left")
            .select(
                "node",
                "ahead.above",
                (F.col("total") + F.coalesce("ahead.total", F.lit(0.0))).alias("total"),
                (F.col("n") + F.coalesce("ahead.n", F.lit(0))).alias("n"),
            )
        )
        paths = materialize_to_disk(
            extended_paths.unionByName(paths.where(is_complete))
        )
    return paths.where(is_complete), jump_tables
