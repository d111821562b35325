"""Tests for the FM-index and substring deduplication against brute-force window comparison."""

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paydown.llm import queries
from paydown.llm.arrays import lengths_to_offsets
from paydown.llm.fm_index import FMIndex
from paydown.llm.substring_dedup import remove_repeats, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)


def compute_expected_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, retained_words = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        retained_words.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
        seen.update(ngrams)
    return retained_words


PASSAGE_STRATEGY = st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=20))


@settings(deadline=None)
@given(st.lists(PASSAGE_STRATEGY, min_size=1, max_size=8))
def test_matching_statistics_return_longest_match_and_earliest_document(passages):
    doc_ids, texts = map(np.array, zip(*passages, strict=True))
    symbols = np.array([ord(letter) - ord("a") + 1 for letter in "".join(texts)])
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = FMIndex(symbols, offsets, doc_ids).matching_statistics(
        symbols, offsets, doc_ids
    )

    def find_longest_match(query_id, suffix):
        for length in range(len(suffix), 0, -1):
            source_ids = [
                doc_id
                for doc_id, text in passages
                if doc_id < query_id and suffix[:length] in text
            ]
            if source_ids:
                return length, min(source_ids)
        return 0, 0

    expected = [
        find_longest_match(query_id, text[i:])
        for query_id, text in passages
        for i in range(len(text))
    ]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize(
    ("window", "n_kinds", "shard_passages"),
    [(1, 900, 50), (9, 2, 8), (12, 50, 6), (50, 999, 2000)],
)
def test_remove_repeats_matches_brute_force_including_skewed_anchors(
    spark, window, n_kinds, shard_passages
):
    rng = Random(window)
    boilerplate, texts = generate_words(rng, 2 * window, n_kinds), []
    for _ in range(60):
        copied_words = words_of(rng.choice(texts or [""]))[rng.randrange(window + 5) :]
        parts = [
            generate_words(rng, rng.randrange(9), n_kinds),
            copied_words[: 2 * window],
        ]
        parts.append(boilerplate[: rng.randrange(window // 2, 2 * window + 1)])
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", " \t "]).join(sum(parts, [])))
    texts += ["la " * 5 * window, "la " * window, *EDGE_CASE_TEXTS, texts[0]]

    deduped_df = remove_repeats(make_documents(spark, texts), window, shard_passages)
    actual = sorted(deduped_df.collect())
    expected = compute_expected_words(texts, window)
    assert [words_of(row.text) for row in actual] == expected
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in actual] == list(map(len, expected))


def test_spans_include_source_document(spark):
    spans = repeated_spans(make_documents(spark, ["x", "a b c", "q a b c r"]), window=3)
    assert spans.drop("text_hash").collect() == [(2, 1, 4, 1)]


def test_preserves_whitespace_extra_columns_and_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b a b"),
        (1, "a b a b"),
        (1, "a b c"),
        (2, " x\n\na b\ty "),
        (None, "a b"),
    ]
    docs = make_documents_with_ids(spark, [*rows, rows[3], (3, None)])
    docs = with_conflicting_columns(docs, "repeats", "n_words", "spans")
    deduped_df = remove_repeats(docs, window=2)
    assert deduped_df.orderBy("doc_id", "text").select(
        "text", "n_removed", "repeats"
    ).collect() == [
        ("a b", 0, "mine"),
        *[("a b a b", 0, "mine")] * 2,
        ("a b c", 0, "mine"),
        *[(" x\n\ny ", 2, "mine")] * 2,
        (None, 0, "mine"),
    ]
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_report_matches_brute_force(spark, medium_folder):
    rows = sorted(
        read_table_rows(medium_folder, "documents"), key=lambda row: row["doc_id"]
    )
    expected = []
    for row, retained_words in zip(
        rows, compute_expected_words([row["text"] for row in rows], 50), strict=True
    ):
        n_words = len(words_of(row["text"]))
        digest = hashlib.sha256(" ".join(retained_words).encode())
        expected.append(
            (row["doc_id"], n_words, n_words - len(retained_words), digest.hexdigest())
        )
    assert sorted(queries.repeated_passages(spark, medium_folder).collect()) == expected
