"""Test ball-tree top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from farefence.llm import jobs
from farefence.llm.ball_tree import NO_SCORE, Ball, Search
from farefence.llm.definitions import sql_definition
from farefence.llm.top_k_search import quantize, search_top_k
from farefence.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, queries, k):
    matches = []
    for query_id, query in queries:
        scores = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        )
        matches += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def search(points, floors=None):
    ids = np.arange(len(points))
    state = Search(
        ids[:40], points[:40], 3, np.full(40, NO_SCORE) if floors is None else floors
    )
    return state.run(Ball.around(ids, points, leaf_vectors=16)), state.scored


@pytest.mark.parametrize(
    "largest", [2, 1000, 10**9], ids=["ties", "plain", "beyond doubles"]
)
def test_single_tree_matches_brute_force(largest):
    points = np.random.default_rng(0).integers(-largest, largest, (500, 4))
    (queries, matches, scores), _ = search(points)
    rows = list(enumerate(points.tolist()))
    expected = [
        (q, n, score) for q, _, n, score in brute_force_top_k(rows, rows[:40], 3)
    ]
    assert list(zip(queries, matches, scores)) == expected


def test_bounds_prune_candidates_and_score_floors_improve_pruning():
    points = np.random.default_rng(0).normal(0, 1000, (8000, 3)).astype(int)
    (_, _, scores), num_scored = search(points)
    (_, _, best_scores), num_scored_with_floors = search(points, floors=scores[::3])
    assert num_scored_with_floors < num_scored < 0.2 * 40 * len(points)
    assert np.array_equal(best_scores, scores[::3])


def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choices(range(-3, 4), k=4) if n % 3 else [2] * 4)
        for n in range(-20, 200)
    ]
    rows += [
        (300, []),
        (310, [9]),
        (320, [0, 0, 0, 0]),
        (330, [5, 1, 0, 0]),
        (330, [5, 1, 0, 0]),
    ]
    invalid_rows = [(340, None), (350, [9, None]), (None, [9, 9, 9, 9])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows + invalid_rows, SCHEMA)
    )
    matches_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), 5, tile_components=200
    )
    assert sorted(matches_df.collect()) == brute_force_top_k(
        rows, [r for r in rows if r[0] % 2 == 0], 5
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-3])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = create_literal_df(spark, rows, SCHEMA)
    assert sorted(
        search_top_k(vectors_df, vectors_df, 5).collect()
    ) == brute_force_top_k(rows, rows, 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    vectors_df = create_literal_df(spark, zip(embeddings), "embedding array<double>")
    quantized = [
        row[0] for row in vectors_df.select(quantize("embedding", 256)).collect()
    ]
    assert quantized == [[128, -1], [], *[None] * 5]


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    expected = run_sql(sql_definition("nearest_vectors"), sample_dir)
    assert_same_rows(
        collect_rows(jobs.nearest_vectors(spark, sample_dir)), collect_rows(expected)
    )
