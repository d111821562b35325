"""Test fingerprint collision rates against the exact generalised Jaccard similarity."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from paydown.execution import materialize
from paydown.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    get_physical_plan,
    generate_words,
    with_conflicting_columns,
)


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng = Random(0)
    short_doc = generate_words(rng, 300, n_kinds=40)
    long_doc = generate_words(rng, 6_000, n_kinds=10**6)
    pairs = [
        (["a"] * 1, ["a"] * 4),
        (["a"] * 900 + ["b"] * 100, ["a"] * 100 + ["b"] * 900),
        (short_doc, short_doc[:200] + generate_words(rng, 100, n_kinds=60)),
        (long_doc[:2_000], long_doc[:2_000] + ["a"] * 2_000),
        (long_doc[:1_500], long_doc[500:2_000]),
        (short_doc, short_doc[::-1]),
        (short_doc, ["other"]),
    ]
    docs = make_documents(spark, (" ".join(words) for pair in pairs for words in pair))
    fingerprints = materialize(compute_fingerprints(docs, n_samples=2_048))
    joined = fingerprints.alias("a").join(
        fingerprints.alias("b"), F.expr("b.doc_id = a.doc_id + 1")
    )
    collision_rates = joined.select(
        "a.doc_id",
        fingerprint_similarity(F.col("a.fingerprint"), F.col("b.fingerprint")),
    )

    for (left, right), (_, rate) in zip(
        pairs, sorted(collision_rates.collect())[::2], strict=True
    ):
        left, right = Counter(left), Counter(right)
        jaccard = (left & right).total() / (left | right).total()
        assert rate == pytest.approx(
            jaccard, abs=0.001 + 4 * math.sqrt(jaccard * (1 - jaccard) / 2_048)
        )


def test_fingerprint_format_is_consistent_for_edge_cases_and_duplicates(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "\tone\n")]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "term", "weight", "band", "fingerprint"
    )
    fingerprints = dict(compute_fingerprints(docs).collect())
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint)
        for fingerprint in fingerprints.values()
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[None]
    )
    assert len(set(fingerprints.values())) == 5
    assert compute_fingerprints(docs, keys=["band", "term"]).count() == 1
    assert compute_fingerprints(docs.limit(0)).isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(compute_fingerprints(docs))
    )
