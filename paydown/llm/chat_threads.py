"""Reconstruct chat threads for training from messages that quote one another.

Quoted passages are hashed and matched to their most recent source message to infer reply
relationships. The threads are then formatted in reply order, with the quotes removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.quotes import extract_passages, parse_quoted_lines, text_at_quote_level
from paydown.llm.reply_order import compute_reply_order
from paydown.llm.tables import stored_result, sanitized_text

CHAT_TURN = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

# Minimum fraction of a quote's passages, by length, that its source message must contain.
MIN_QUOTE_FRACTION = 0.25

SAYING_BLOCK_BITS = 16


@stored_result
def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each message (``conv_id``, ``turn``, ``role``, ``text``) to a thread.

    Returns those columns, with quotes stripped from the text, plus ``parent_turn``, ``thread_id``,
    ``depth`` and ``position``. The parent is the earlier message in the conversation quoted at the
    shallowest level, so nested quotes act as a fallback when a message is missing. Ties go to the
    most quoted message, then the latest. A passage found in several messages is attributed to the
    latest one before the quote. A message with no matched quotes starts a new thread.

    Rows are deduplicated. Ties on turn are broken by a hash, and null turns sort last. Null text
    is treated as empty, and a null ``conv_id`` as a regular conversation. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    messages = materialize(_number_messages(messages))
    parents = materialize(_find_parents(_explode_passages(messages)))
    reply_order = compute_reply_order(messages.join(parents, "number", "left"))
    roots = messages.select(
        F.col("number").alias("root"), F.col("lot").alias("thread_id")
    )
    positions = materialize(reply_order.join(roots, "root")).join(
        parents, "number", "left"
    )
    unquoted_text = text_at_quote_level(F.col("lines"), 0).alias("text")
    return messages.join(positions, "number").select(
        "conv_id",
        "turn",
        "role",
        unquoted_text,
        "parent_turn",
        "thread_id",
        "depth",
        "position",
    )


def format_threads(linked_df: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Format the threads from `link_replies` as ``messages`` and a ``transcript`` of `CHAT_TURN`s.

    Each thread is split into numbered ``part``s of `messages_per_part` messages to bound row size.
    Messages with no unquoted text appear in ``messages`` but not in the transcript. A null role
    is rendered as `UNKNOWN_ROLE`, and turn markers inside a role or text are escaped.
    """

    def format_turn(message: Column) -> Column:
        fields = F.coalesce(message.role, F.lit(UNKNOWN_ROLE)), message.text
        escaped = (
            F.regexp_replace(field, r"<\|(im_start|im_end)\|>", "<$1>")
            for field in fields
        )
        return F.when(message.text != "", F.format_string(CHAT_TURN, *escaped))

    part = F.expr(f"position DIV {messages_per_part}").alias("part")
    messages = F.collect_list(
        F.struct("position", "turn", "parent_turn", "depth", "role", "text")
    )
    return (
        linked_df.groupBy("conv_id", "thread_id", part)
        .agg(F.count("*").alias("n_messages"), F.sort_array(messages).alias("messages"))
        .withColumn(
            "transcript", F.array_join(F.transform("messages", format_turn), "")
        )
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``number`` in turn order; the sort splits skewed groups."""
    return (
        messages.select(
            "conv_id", "turn", F.col("role").cast("string"), sanitized_text()
        )
        .distinct()
        .withColumn("lot", F.xxhash64("conv_id", "turn", "role", F.lit(0), "text"))
        .orderBy("conv_id", F.col("turn").asc_nulls_last(), "lot")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("lines", parse_quoted_lines(F.col("text")))
        .drop("text")
    )


def _explode_passages(messages: DataFrame) -> DataFrame:
    """Return one row per message, quote level and passage, with its ``share`` of that level."""
    total_chars = F.aggregate(
        "passages.n_chars", F.lit(0.0), lambda acc, n_chars: acc + n_chars
    )
    passages = (
        messages.withColumn("level", F.explode(F.array_distinct("lines.level")))
        .withColumn(
            "passages",
            extract_passages(text_at_quote_level(F.col("lines"), F.col("level"))),
        )
        .withColumn("total", total_chars)
        .select(
            "conv_id", "number", "turn", "level", "total", F.inline_outer("passages")
        )
        .withColumn("share", (F.col("n_chars") / F.col("total")).cast("float"))
        .withColumn("passage", F.xxhash64("conv_id", "passage"))
    )
    return materialize(passages.drop("total", "n_chars")).dropna(subset="share")


def _find_parents(passages: DataFrame) -> DataFrame:
    candidates = (
        _match_quotes_to_originals(passages)
        .groupBy("number", "level", "original")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= MIN_QUOTE_FRACTION)
    )
    best_match = F.max(F.struct(-F.col("level"), "share", "original"))["original"]
    parent_cols = best_match["number"].alias("parent"), best_match["turn"].alias(
        "parent_turn"
    )
    return candidates.groupBy("number").agg(*parent_cols)


def _match_quotes_to_originals(passages: DataFrame) -> DataFrame:
    """Match each quoted passage to its latest earlier unquoted occurrence, as ``original``.

    Unmatched quotes are dropped. The lookup runs within blocks of message numbers and then across
    blocks, so a passage repeated throughout a huge conversation is still spread over many tasks.
    """
    source = F.when(F.col("level") == 0, F.struct("number", "turn"))
    blocked_df = passages.withColumn("block", F.shiftright("number", SAYING_BLOCK_BITS))
    keys = ["conv_id", "passage", "block"]
    preceding = Window.rangeBetween(Window.unboundedPreceding, -1)
    latest_before_block = F.max(F.max(source)).over(
        preceding.partitionBy("conv_id", "passage").orderBy("block")
    )
    block_sources = materialize(
        blocked_df.groupBy(keys)
        .agg(latest_before_block.alias("across"))
        .dropna(subset="across")
    )
    latest_in_block = F.max(source).over(preceding.partitionBy(keys).orderBy("number"))
    return (
        blocked_df.withColumn("within", latest_in_block)
        .filter("level > 0")
        .join(
            block_sources,
            [blocked_df[key].eqNullSafe(block_sources[key]) for key in keys],
            "left",
        )
        .select(
            "number", "level", "share", F.coalesce("within", "across").alias("original")
        )
        .dropna(subset="original")
    )
