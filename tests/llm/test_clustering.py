"""Test that graph contraction within tasks preserves the connected components."""

import random

from farefence.llm.clustering import find_connected_components
from farefence.sources.literals import create_literal_df
from tests.llm.corpora import find_components


def test_matches_union_find_regardless_of_edge_partitioning(either):
    rng = random.Random(0)
    chain = rng.sample(range(-9, 9), 18)
    edges = [
        *zip(chain, chain[1:]),
        *((100, n) for n in range(50, 100)),
        (7, 7),
        (50, 100),
    ]
    components_df = find_connected_components(
        create_literal_df(either, edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == find_components(
        {node for edge in edges for node in edge}, edges
    )
