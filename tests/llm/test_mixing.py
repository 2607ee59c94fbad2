"""Test raking against a NumPy reference, and the sampled mixture against its target shares."""

import itertools
from collections import Counter

import numpy as np
import pytest

from farefence.llm import mixing
from farefence.sources.literals import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus

CELL_SCHEMA = "source string, lang string, topic string, n_tokens bigint"


def compute_raked_probabilities(spark, rows, targets, keep_share) -> dict[tuple, float]:
    raked_df = mixing.rake(
        create_literal_df(spark, rows, CELL_SCHEMA), targets, keep_share
    )
    return {tuple(cell): probability for cell, probability in raked_df.collect()}


def test_matches_reference_iterative_proportional_fitting(either):
    token_counts = np.random.default_rng(0).integers(100, 1000, (21, 2, 2))
    cells = list(itertools.product(map(str, range(21)), ["en", None], "ab"))
    targets = {"source": 0.0, "lang": {"en": 3, None: 2}, "topic": 0.5}
    target_weights = [
        np.ones(21),
        np.array([3, 2]),
        token_counts.sum(axis=(0, 1)) ** 0.5,
    ]
    fitted = token_counts.astype(float)
    for axis in [0, 1, 2] * 50:
        axis_view = np.moveaxis(fitted, axis, -1)
        axis_view *= (
            target_weights[axis]
            / target_weights[axis].sum()
            * 0.2
            * token_counts.sum()
            / axis_view.sum(axis=(0, 1))
        )
    rows = [(*cell, count) for cell, count in zip(cells, token_counts.ravel().tolist())]
    expected = dict(zip(cells, (fitted / token_counts).ravel()))
    assert compute_raked_probabilities(either, rows, targets, 0.2) == pytest.approx(
        expected, rel=1e-3
    )


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    rows = [
        (name, "en", "a", n) for name, n in dict(a=10, b=400, c=400, d=190, e=0).items()
    ]
    probabilities = compute_raked_probabilities(
        spark, rows, {"source": {"a": 1, "b": 1, "c": 2, "e": 1, "absent": 9}}, 0.31
    )
    assert [probabilities[name,] for name in "abcd"] == pytest.approx([1, 0.25, 0.5, 0])


def test_redistributes_shortfall_from_capped_cell(spark):
    rows = [
        ("a", "en", "", 900),
        ("a", "de", "", 100),
        ("b", "en", "", 300),
        ("b", "de", "", 50),
    ]
    probabilities = compute_raked_probabilities(
        spark, rows, {"source": 0.0, "lang": {"en": 3, "de": 1}}, 0.4
    )
    allocated_tokens = [
        probabilities[source, lang] * n_tokens for source, lang, _, n_tokens in rows
    ]
    assert allocated_tokens == pytest.approx([185, 85, 220, 50], rel=0.01)


def test_warns_about_contradictory_targets(spark, caplog):
    rows = [("a", "en", "", 100), ("b", "de", "", 100)]
    probabilities = compute_raked_probabilities(
        spark, rows, {"source": 0.0, "lang": {"en": 3, "de": 1}}, 0.2
    )
    assert probabilities == pytest.approx({("a", "en"): 0.3, ("b", "de"): 0.1})
    assert "cannot all be met" in caplog.text


def test_sampled_mixture_meets_targets(spark):
    df = spark.range(60_000).selectExpr(
        "id AS document",
        "if(id % 5 = 0, 'rare', 'hot') AS source",
        "1 + id % 7 AS n_tokens",
    )
    sampled_df = mixing.sample_mixture(df, {"source": 0.0}, keep_share=0.25).filter(
        "selected"
    )
    tokens_by_source = dict(sampled_df.groupBy("source").sum("n_tokens").collect())
    assert tokens_by_source == pytest.approx({"rare": 30_000, "hot": 30_000}, rel=0.04)


def test_assigns_topics_by_keyword(spark):
    topics = {
        None: "general",
        "a b": "general",
        "LICENSE http": "legal",
        "http phone @": "contact",
    }
    profiled_df = mixing.profile_documents(corpus(spark, enumerate(topics)))
    assert dict(profiled_df.select("row.text", "topic").collect()) == topics


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, "a", None, None), (2, None, "de", None)]]
)
def test_full_keep_share_returns_edge_case_rows_unchanged(spark, rows):
    docs = corpus(spark, rows)
    mixed_df = mixing.mix_documents(docs, keep_share=1.0)
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == Counter(
        docs.collect()
    )
