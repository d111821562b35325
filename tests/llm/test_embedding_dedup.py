"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from paydown.execution import create_local_dataframe
from paydown.llm import queries
from paydown.llm.embedding_dedup import near_duplicate_vectors
from paydown.llm.product_codes import CapFilters, list_decode
from tests.llm.corpora import (
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_list_decode_returns_directions_above_threshold_or_falls_back_to_best():
    dot_products = np.random.default_rng(0).normal(size=(3, 40, 5))
    codes = product(range(5), repeat=3)
    scores = np.array(
        [
            sum(dot_products[n, :, codeword] for n, codeword in enumerate(code))
            for code in codes
        ]
    ).T
    expected = np.argwhere(
        (scores >= 3) | (scores == scores.max(axis=1, keepdims=True))
    )
    assert np.column_stack(list_decode(dot_products, 3)).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("n_dims", "n_caps"), [(3, 64), (64, 4_000), (64, 10**8), (300, 10**5)]
)
def test_pairs_at_threshold_share_a_cap_across_dimensions_and_cap_counts(
    n_dims, n_caps
):
    rng = np.random.default_rng(1)
    filters = CapFilters(n_dims, n_caps, 0.9, 0.999)
    base_vectors = normalise_vectors(rng.normal(size=(500, n_dims)))
    cap_assignments = (
        filters.caps(vectors)
        for vectors in (base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9))
    )
    collisions = set.intersection(
        *(set(zip(*assignment, strict=True)) for assignment in cap_assignments)
    )
    assert len({pair_id for pair_id, _ in collisions}) >= 0.99 * 500


@pytest.mark.parametrize("block_rows", [40, 512])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    base_vectors = normalise_vectors(rng.normal(size=(200, 32)))
    centres = np.tile(base_vectors[0], (75, 1))
    cluster = np.vstack(
        [make_vectors_at_cosine(rng, centres, cosine) for cosine in (0.995, 0.975)]
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    above_threshold = make_vectors_at_cosine(rng, base_vectors[2:30], 0.96)
    below_threshold = make_vectors_at_cosine(rng, base_vectors[30:60], 0.89999)
    duplicates = cluster[:9], base_vectors[:3]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                *chain,
                above_threshold * 7,
                below_threshold,
                *duplicates,
            ]
        )
    )

    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).repartition(3)
    actual = near_duplicate_vectors(vectors_df, block_rows=block_rows)
    assert sorted(actual.collect()) == compute_expected_groups(vectors)


def test_counts_all_links_in_dense_cluster_with_a_third_of_the_rows(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalise_vectors(rng.normal(size=(6_000, 64)))
    vectors = np.vstack(
        [
            base_vectors[1:],
            make_vectors_at_cosine(rng, np.tile(base_vectors[0], (3_000, 1)), 0.998),
        ]
    )
    actual = near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    counts = actual.groupBy("n_links", "kept").count().collect()
    assert sorted(counts) == [(0, True, 5_999), (2_999, False, 2_999), (2_999, True, 1)]


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalise_vectors(rng.normal(size=(1_500, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.90001)]
    )
    actual = near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert (
        actual.filter("n_links = 1 AND component_id = vec_id % 1500").count()
        >= 0.99 * 3_000
    )


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    vectors_df = create_local_dataframe(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "id", "digest", "n_links", "cell")
    singletons = [(n, 0, n, True) for n in range(12)]
    expected = [*singletons, (20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert sorted(near_duplicate_vectors(vectors_df).collect()) == expected
    assert near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_embedding_duplicates_query_matches_brute_force(spark, small_folder):
    rows = sorted(
        read_table_rows(small_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = compute_expected_groups(np.array([row["embedding"] for row in rows]))
    assert (
        sorted(queries.embedding_duplicates(spark, small_folder).collect()) == expected
    )
