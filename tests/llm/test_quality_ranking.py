"""Test the Bradley-Terry ranker on known preferences and held-out labels."""

import random

import pytest

from farefence.llm import jobs, quality_ranking
from farefence.llm.documents import hash_sample
from farefence.sources.literals import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

PAIR_SCHEMA = "better_id bigint, worse_id bigint"


def test_ranks_held_out_documents_by_preference_and_applies_quantile_cutoff(either):
    def generate_noisy_text(n: int) -> str:
        """Generate synthetic text with junk symbols appended to the first n words."""
        return generate_text(n, 200).replace(" ", "#$ ", n)

    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(400)]
    pairs += [(None, 2), (2, 777), (9001, 4), (6, 6), pairs[0]]
    features_df = quality_ranking.extract_features(
        corpus(
            either,
            [*((n, generate_noisy_text(n)) for n in range(200)), *EDGE_CASE_ROWS],
        )
    )
    ranker = quality_ranking.fit_ranker(
        features_df, create_literal_df(either, pairs, PAIR_SCHEMA)
    )
    results = quality_ranking.score_quality(
        features_df, ranker, reject_share=0.25
    ).toPandas()

    held_out = results.query("0 < doc_id < 200 and doc_id % 2 == 1")
    assert held_out.score.rank().corr(held_out.doc_id) < -0.98
    assert list(results.kept) == list(
        results.strength >= results.strength.quantile(0.25)
    )
    assert (
        len(results) == 200 + len(EDGE_CASE_ROWS) and results.score.between(0, 1).all()
    )
    assert list(results[results.strength.isna()].score) == [0] * 4


def test_preference_pairs_match_labels_and_scale_linearly(spark):
    labels = [*((n, n % 3) for n in range(400)), (None, 2), (400, None)]
    labels_df = create_literal_df(spark, labels, "doc_id bigint, stars int")
    pairs = quality_ranking.preferences_from_labels(labels_df, "stars").collect()
    assert 400 < len(pairs) <= 800 and all(
        better % 3 > worse % 3 for better, worse in pairs
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        hash_sample(spark.range(0, 9000, 1, n), ["id"], 300).collect() for n in (1, 7)
    )
    assert 250 < len(first) <= 300 and sorted(first) == sorted(second)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    results = (
        jobs.quality_scores(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    assert list(results.predicted) == list(results.score >= 0.7)
    positive_rates = results[results.held_out].groupby("quality").predicted.mean()
    assert positive_rates[0] < 0.2 and positive_rates[1] > 0.95


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, "c")]])
def test_keeps_all_documents_with_equal_scores_without_labels(spark, rows):
    features_df = quality_ranking.extract_features(corpus(spark, rows))
    labels_df = create_literal_df(spark, [], "doc_id bigint, stars int")
    preferences_df = quality_ranking.preferences_from_labels(labels_df, "stars")
    ranker = quality_ranking.fit_ranker(features_df, preferences_df)
    reject_share = quality_ranking.estimate_low_quality_share(
        features_df, ranker, labels_df, "stars"
    )
    scored_df = quality_ranking.score_quality(features_df, ranker, reject_share)
    assert scored_df.select("score", "kept").collect() == [(0.7, True)] * len(rows)
