"""Test the lattice against brute-force segmentation, and language ID accuracy on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from farefence.llm import jobs, language_id
from farefence.llm.piece_lattice import Lattice, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

VOCABULARY = Vocabulary.of(
    [b"ab", b"ba", b"aba", b"abab", b" a", b"bbbb", "да".encode()]
)
SAMPLE_WORDS = [b" ababa", b"", b"b", b"bbbbb\xff", "да".encode()]
WORD_BYTES = np.frombuffer(b"".join(SAMPLE_WORDS), np.uint8)
LATTICE = Lattice(VOCABULARY, WORD_BYTES, np.array([*map(len, SAMPLE_WORDS)]))
PIECE_PROBABILITIES = (
    np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES_BY_LANGUAGE = {
    "ab": ["ab", "abab"],
    "bb": ["aaaa", "bbbb"],
    "da": ["да", "нет"],
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (n, piece)
        for n, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    segmentations = [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]
    return segmentations if word else [[]]


def test_forward_algorithm_sums_all_segmentations():
    likelihoods = [
        sum(
            PIECE_PROBABILITIES[path].prod(axis=0)
            for path in enumerate_segmentations(word)
        )
        for word in SAMPLE_WORDS
    ]
    assert LATTICE.log_likelihoods(np.log(PIECE_PROBABILITIES)) == pytest.approx(
        np.log(likelihoods)
    )


def test_expected_piece_counts_are_weighted_over_all_segmentations():
    expected = np.zeros(len(VOCABULARY.pieces))
    for paths in map(enumerate_segmentations, SAMPLE_WORDS):
        weights = [math.prod(PIECE_PROBABILITIES[path, 0]) for path in paths]
        for path, weight in zip(paths, weights):
            np.add.at(expected, path, weight / sum(weights))
    posteriors = LATTICE.posteriors(np.log(PIECE_PROBABILITIES[LATTICE.pieces, 0]))
    assert np.bincount(LATTICE.pieces, posteriors, len(expected)) == pytest.approx(
        expected
    )


def test_identifies_synthetic_languages_and_handles_edge_cases(spark):
    def make_document(n: int) -> tuple:
        lang = list(SYLLABLES_BY_LANGUAGE)[n % 3]
        return n, generate_text(n, 20, SYLLABLES_BY_LANGUAGE[lang]).upper(), lang, None

    invalid_rows = [
        (None, "ab ab", None, None),
        (100, None, "zz", None),
        (None, "12 ?", "ab", None),
    ]
    train_df = corpus(spark, [*map(make_document, range(60)), *invalid_rows])
    model = language_id.fit_languages(train_df, VOCABULARY, sample_documents=10)
    mixed_language_row = (99, "ab " * 3000 + "да" * 20_000, "da", None)
    held_out = [
        *map(make_document, range(60, 90)),
        mixed_language_row,
        (98, "1 + 2 …", "und", None),
    ]
    predictions = language_id.identify_languages(
        corpus(spark, [*held_out, *EDGE_CASE_ROWS]), model
    ).collect()

    assert model.languages == list(SYLLABLES_BY_LANGUAGE)
    assert [row[:2] for row in predictions[: len(held_out)]] == [
        (n, lang) for n, _, lang, _ in held_out
    ]
    undetermined = Counter(
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    )
    assert undetermined == Counter([98, 9001, 9002, 9003, None])
    assert len(predictions) == len(held_out) + len(EDGE_CASE_ROWS) and all(
        0 <= r.score <= 1 for r in predictions
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = jobs.predicted_languages(spark, sample_dir).where("held_out")
    results = predictions_df.join(
        jobs.read_table(spark, sample_dir), "doc_id"
    ).toPandas()
    assert len(results) > 200 and (results.lang_pred == results.lang).mean() > 0.98


@pytest.mark.parametrize("rows", [[], [(1, "text", None, None)]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs = corpus(spark, rows)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_languages(docs, VOCABULARY)
    )
    assert predictions_df.collect() == [(1, "und", 0)] * len(rows)
