"""Test connected components and tiling, which both near-duplicate detection methods use."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from paydown.execution import create_local_dataframe
from paydown.llm.components import connected_components
from paydown.llm.tiles import replicate_to_tiles
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_finds_components_of_path_star_and_random_graphs_across_tasks(
    spark, links_per_task
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(0)
    edges = [*pairwise(range(-150, 150)), *((1000, leaf) for leaf in range(900, 1200))]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges_df = create_local_dataframe(session, edges, "a long, b long")
    actual = connected_components(edges_df, links_per_task).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(expected.items())


def test_each_pair_not_within_largest_cluster_is_in_exactly_one_small_tile(spark):
    members = spark.range(120).selectExpr("id", "1 AS group", "least(id, 30) AS circle")
    tiles = defaultdict(list)
    for row in replicate_to_tiles(members, ["group"], "circle", 10).collect():
        tiles[row.low_block, row.high_block].append((row.id, row.block))

    pair_counts = Counter(
        (a, b)
        for (low_block, high_block), rows in tiles.items()
        for (a, block_a), (b, block_b) in combinations(sorted(rows), 2)
        if low_block == high_block or block_a != block_b
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(120), 2) if pair[0] < 30
    )
    assert max(map(len, tiles.values())) < 40
