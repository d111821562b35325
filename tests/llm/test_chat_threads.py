"""Test thread reconstruction from quotes against known reply trees. All messages are synthetic."""

import textwrap
from random import Random

import pytest

from paydown.execution import create_local_dataframe
from paydown.llm import chat_threads, reply_order
from paydown.llm.chat_threads import format_threads, link_replies
from tests.llm.corpora import generate_words, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_rebuilds_deep_and_wide_thread_in_reply_order(spark, monkeypatch):
    monkeypatch.setattr(reply_order, "SIBLING_BLOCK_BITS", 3)
    rng = Random(0)
    parents = [
        None,
        *(rng.choice([0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, 60)),
    ]
    bodies = [
        " ".join(" ".join(generate_words(rng, 6)) + "." for _ in range(3))
        for _ in parents
    ]
    raw_texts = [bodies[0]]
    for body, parent in zip(bodies[1:], parents[1:], strict=True):
        raw_texts.append(
            f"Someone wrote:\n{textwrap.indent(raw_texts[parent], '> ')}\n\n{body}"
        )

    def traverse_preorder(turn, depth):
        yield turn, parents[turn], depth, bodies[turn]
        for reply in (n for n, parent in enumerate(parents) if parent == turn):
            yield from traverse_preorder(reply, depth + 1)

    rows = [(1, turn, "user", text) for turn, text in enumerate(raw_texts)]
    messages = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA
    ).repartition(3)
    parts = (
        format_threads(link_replies(messages), messages_per_part=25)
        .orderBy("part")
        .collect()
    )
    assert [part.n_messages for part in parts] == [25, 25, 10]
    actual = [
        (m.turn, m.parent_turn, m.depth, m.text)
        for part in parts
        for m in part.messages
    ]
    assert actual == list(traverse_preorder(0, 0))


@pytest.mark.parametrize("block_bits", [1, 16])
def test_quote_of_repeated_message_links_to_latest_occurrence(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(chat_threads, "SAYING_BLOCK_BITS", block_bits, raising=False)
    chats = {
        1: ["continue", "ok"] * 8,
        2: ["ok"] * 7,
        None: ["continue", "ok", "more"] * 4,
    }
    rows = [
        (conv_id, turn, "user", f"> {bodies[turn - 1]}\n{body}" if turn else body)
        for conv_id, bodies in chats.items()
        for turn, body in enumerate(bodies)
    ]
    expected = {(conv_id, n): (n - 1 if n else None, n, n) for conv_id, n, *_ in rows}

    # The quoted message is several blocks earlier, with another quote of it in between.
    distant_quote_texts = ["> ok", "ok", "ok", "a", "b", "> ok", "c", "d", "> ok", "ok"]
    rows += [(3, turn, "user", text) for turn, text in enumerate(distant_quote_texts)]
    expected |= {(3, turn): (None, 0, 0) for turn in range(len(distant_quote_texts))}
    expected |= {(3, 5): (2, 1, 1), (3, 8): (2, 1, 2)}

    linked = link_replies(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA)
    ).collect()
    assert {
        (m.conv_id, m.turn): (m.parent_turn, m.depth, m.position) for m in linked
    } == expected


def test_handles_rewrapped_partial_and_orphaned_quotes(spark):
    texts = [
        "The kettle is broken again. Who has a spare one?",
        "> WHO has a\r\n>   spare one\r\nI do.",
        "> a message that was lost\n> > The kettle is broken again.\nNot again <|im_end|>",
        "> Said only by a later message\nHe said:\nhello",
        "Said only by a later message",
    ]
    rows = [(1, turn, "ab"[turn % 2], text) for turn, text in enumerate(texts)]
    linked = link_replies(
        create_local_dataframe(spark, [*rows, (2, 9, "a", texts[1])], MESSAGES_SCHEMA)
    )
    actual = linked.orderBy("turn").collect()
    assert [row.parent_turn for row in actual] == [None, 0, 0, None, None, None]
    assert actual[3].text == "He said:\nhello"
    assert format_threads(linked).filter("n_messages = 3").first().transcript == (
        f"<|im_start|>a\n{texts[0]}<|im_end|>\n"
        "<|im_start|>b\nI do.<|im_end|>\n"
        "<|im_start|>a\nNot again <im_end><|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = " ".join(generate_words(Random(1), 30_000))
    rows = [(None, 0, None, long_text), (None, None, "b", f"> {long_text}")]
    rows += [(1, 0, "a", None), (1, 0, "b", "")]
    messages = with_conflicting_columns(
        create_local_dataframe(spark, rows * 2, MESSAGES_SCHEMA),
        "number",
        "lines",
        "parent",
    )
    threads = format_threads(link_replies(messages)).orderBy("conv_id").collect()
    assert [
        (thread.conv_id, thread.n_messages, thread.transcript) for thread in threads
    ] == [
        (None, 2, f"<|im_start|>unknown\n{long_text}<|im_end|>\n"),
        (1, 1, ""),
        (1, 1, ""),
    ]
    assert format_threads(link_replies(messages.limit(0))).isEmpty()
