"""Test vector best-fit sequence packing: placement, capacity constraints and token round trips."""

import math
from collections import Counter

import numpy as np
import pytest

from farefence.llm import jobs, packing
from farefence.llm.packing import (
    WEIGHTS,
    Capacity,
    best_fit,
    dot_product,
    residual_norm,
)
from farefence.llm.tokenizing import ID_TYPE
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

parametrize_rules = pytest.mark.parametrize("rule", [residual_norm, dot_product])


@parametrize_rules
def test_selects_best_fit_over_first_fit(rule):
    sequences, offsets = best_fit(np.array([1, 4, 5, 7]), Capacity(10), rule, WEIGHTS)
    assert (sequences.tolist(), offsets.tolist()) == ([1, 1, 1, 0], [9, 5, 0, 0])


@parametrize_rules
def test_weights_determine_sequence_assignment(rule):
    # Sequence [7] has more token capacity left than [5, 4], but less attention budget left.
    sequences, _ = best_fit(np.array([1, 4, 5, 7]), Capacity(10), rule, (0, 0, 1))
    assert sequences.tolist() == [0, 1, 1, 0]


@parametrize_rules
def test_capacity_limits_are_reached_but_not_exceeded(rule):
    lengths = np.concatenate(
        [np.random.default_rng(0).integers(1, 61, 600), np.ones(900, int)]
    )
    sequences, _ = best_fit(lengths, Capacity(100, 5, 3600), rule, (1, 1, 1))
    max_loads = [
        np.bincount(sequences, cost).max() for cost in (lengths, None, lengths**2)
    ]
    assert max_loads == [100, 5, 3600]


def test_raises_when_piece_exceeds_capacity():
    with pytest.raises(ValueError):
        best_fit(np.array([8]), Capacity(10, attention=50), residual_norm, WEIGHTS)


def test_edge_case_rows_round_trip(splitting, encoder, ids_of):
    boundary_rows = [(1, "a " * 255), (2, "a " * 256), *[(3, "so often")] * 300]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *((n, generate_text(n, n)) for n in range(10, 90)),
    ]
    capacity = Capacity(256, 40)
    pieces_df = packing.split_into_pieces(corpus(splitting, rows), encoder, capacity)
    packed_df = packing.pack_pieces(pieces_df, capacity, pool_pieces=150)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sum(row.lengths) <= 256 and len(row.lengths) <= 40 for row in sequences.values()
    )

    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        actual[
            piece.doc_id, piece.piece, piece.start, *ids[piece.offset :][: piece.length]
        ] += 1
    assert actual == Counter(
        (doc_id, start // 256, start, *ids[start : start + 256])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 256)
    )


def test_sequence_count_is_near_optimal_on_sample_data(spark, sample_dir):
    sequence_lengths = (
        jobs.packed_pieces(spark, sample_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= math.ceil(sequence_lengths.sum() / 4096) + 1
    )


def test_empty_table(spark):
    assert jobs.packing_plan(corpus(spark, [])).collect() == []
