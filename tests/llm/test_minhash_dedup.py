"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import string
from itertools import combinations
from random import Random

import numpy as np
import pytest

from paydown.llm import minhash_dedup, queries
from paydown.llm.arrays import mix64
from paydown.llm.minhash import MinHash
from paydown.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_words,
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)

LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_expected_groups(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").translate(LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}

    def is_similar(left, right):
        min_size, max_size = sorted([len(left), len(right)])
        n_shared = len(left & right) if 100 * min_size >= percent * max_size else 0
        return n_shared > 0 and 100 * n_shared >= percent * (
            min_size + max_size - n_shared
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), components[n], components[n] == n)
        for n in sorted(shingles)
    ]


def test_collisions_at_similarity_threshold_are_binomial_and_reach_min_collisions():
    minhash = MinHash(min_percent=85)
    shingles = mix64(np.arange(200_000)).reshape(1000, 200)
    collisions = [
        sum(minhash.signature(row[:185]) == minhash.signature(row[15:]))
        for row in shingles
    ]
    assert np.mean(collisions) == pytest.approx(0.85 * 96, abs=0.4)
    assert np.var(collisions) == pytest.approx(0.85 * 0.15 * 96, rel=0.15)
    assert min(collisions) >= minhash.min_collisions > 0.6 * 96


@pytest.mark.parametrize(("width", "percent", "block_rows"), [(3, 85, 8), (5, 80, 512)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, block_rows):
    monkeypatch.setattr(minhash_dedup, "PARTNERS_PER_WAVE", 2)
    rng = Random(width)
    sliding_source = generate_words(rng, 400)
    original = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    texts = [sliding_source[start : start + 100] for start in range(0, 300, 7)]
    for n_edits in [1, 2, 3, 4] * 15:
        edit_indices = set(rng.sample(range(120), n_edits))
        texts.append(
            [
                str(rng.random()) if n in edit_indices else w
                for n, w in enumerate(original)
            ]
        )
    texts += [
        boilerplate + generate_words(rng, rng.randrange(3, 20)) for _ in range(50)
    ]
    # One pair is exactly at the similarity threshold, and one is just below it.
    for n_shingles in (percent, percent - 1):
        words = generate_words(rng, 100 + width - 1)
        texts += [words, words[: n_shingles + width - 1]]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, "ONE", "É", "é"]
    rng.shuffle(texts)

    groups = near_duplicate_groups(
        make_documents(spark, texts), MinHash(width, percent), block_rows
    )
    assert sorted(groups.collect()) == compute_expected_groups(
        dict(enumerate(texts)), width, percent
    )


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "id", "digest", "kept", "component"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        3,
    ]
    assert near_duplicate_groups(docs.limit(0)).isEmpty()


def test_report_matches_brute_force(spark, medium_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_folder, "documents")
    }
    actual = sorted(queries.near_duplicate_documents(spark, medium_folder).collect())
    assert actual == compute_expected_groups(texts, 3, 85)
    assert not all(row.kept for row in actual)
