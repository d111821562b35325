"""Depth-first ordering of reply trees of arbitrary depth and fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import materialize

SIBLING_BLOCK_BITS = 16


def compute_reply_order(messages_df: DataFrame) -> DataFrame:
    """Order messages within threads, given a unique ``number`` and a null or smaller ``parent``.

    Returns ``number``, the thread's ``root``, the ``depth`` below it, and the zero-based
    ``position`` in a preorder traversal that visits earlier replies first.

    An Euler tour enters and exits each message once, and each step points to its predecessor.
    Prefix sums over that linked list, computed by pointer doubling, give position and depth in a
    logarithmic number of joins. No two steps share a lookup key, which avoids skew in those joins.
    """
    messages_df = messages_df.select("number", "parent")
    replies_df = messages_df.dropna(subset="parent")
    last_replies_df = (
        replies_df.groupBy("parent").agg(F.max("number")).toDF("number", "last")
    )
    # Step 2n enters message n, and step 2n + 1 exits it.
    steps_df = (
        messages_df.join(_find_previous_siblings(replies_df), "number", "left")
        .join(last_replies_df, "number", "left")
        .selectExpr(
            """stack(2,
                2 * number, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
                2 * number + 1, coalesce(2 * last + 1, 2 * number), 0L, -1L
            ) AS (step, before, entered, depth)""",
            "number AS root",
        )
    )
    steps_df = materialize(steps_df)
    while not (pending_df := steps_df.dropna(subset="before")).isEmpty():
        updated_df = pending_df.alias("own").join(
            steps_df.alias("far"), F.expr("own.before = far.step")
        )
        sum_exprs = "own.entered + far.entered", "own.depth + far.depth"
        updated_df = updated_df.selectExpr(
            "own.step", "far.before", *sum_exprs, "far.root"
        )
        steps_df = materialize(steps_df.filter("before IS NULL").union(updated_df))
    return steps_df.filter("step % 2 = 0").selectExpr(
        "step DIV 2 AS number", "root", "depth - 1 AS depth", "entered - 1 AS position"
    )


def _find_previous_siblings(replies_df: DataFrame) -> DataFrame:
    """Find each reply's previous sibling within its ``number`` block, or else in an earlier one."""
    replies_df = replies_df.withColumn(
        "block", F.shiftright("number", SIBLING_BLOCK_BITS)
    )
    prev_block_max = F.lag(F.max("number")).over(
        Window.partitionBy("parent").orderBy("block")
    )
    blocks_df = replies_df.groupBy("parent", "block").agg(
        prev_block_max.alias("across")
    )
    prev_in_block = F.lag("number").over(
        Window.partitionBy("parent", "block").orderBy("number")
    )
    prev_sibling = F.coalesce(prev_in_block, F.col("across")).alias("elder")
    return replies_df.join(blocks_df, ["parent", "block"]).select(
        "number", prev_sibling
    )
