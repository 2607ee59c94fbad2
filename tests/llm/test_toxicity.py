"""Test the ordinal regression toxicity model on simulated grades and held-out documents."""

import numpy as np
import pytest

from farefence.llm import jobs, toxicity
from farefence.sources.literals import create_literal_df
from tests.comparing import index_by_key
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

LABEL_SCHEMA = "doc_id bigint, grade int"

# Synthetic insults for severity grades 0, 1, 2 and 5.
INSULTS_BY_GRADE = {
    0: "",
    1: "Grumf, grumf!",
    2: "grumf snarkle snarkle",
    5: "snarkle" + " vexnod" * 3,
}


def test_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    ranks = np.searchsorted(
        [-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=len(dense))
    )
    matrix = toxicity.SparseMatrix(*dense.nonzero(), dense[dense != 0], dense.shape)
    weights, thresholds = toxicity.fit_cumulative_logit(matrix, ranks)
    assert weights == pytest.approx([2, -1, 0], abs=0.1)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_predicts_held_out_grades_and_scores_edge_case_rows(spark):
    grades = {n: list(INSULTS_BY_GRADE)[n % 4] for n in range(240)}
    rows = [
        (n, f"{generate_text(n, 40)} {INSULTS_BY_GRADE[grade]}")
        for n, grade in grades.items()
    ]
    docs = corpus(spark, [*rows, *EDGE_CASE_ROWS])
    labels = [
        *list(grades.items())[:200],
        (3, 0),
        (None, 1),
        (4, None),
        (9001, 2),
        (9006, 0),
    ]
    model = toxicity.fit_severity(docs, create_literal_df(spark, labels, LABEL_SCHEMA))
    scored_df = toxicity.score_severity(docs, model)

    assert model.grades == [0, 1, 2, 5] and model.thresholds == sorted(model.thresholds)
    for n, row in index_by_key(
        scored_df.where("doc_id BETWEEN 200 AND 240"), "doc_id"
    ).items():
        assert (row["grade"], row["toxic"]) == (grades[n], grades[n] > 0)
        assert row["expected_severity"] == pytest.approx(grades[n], abs=0.3)
    edge_cases = [row for row in scored_df.collect() if row.doc_id not in grades]
    assert len(edge_cases) == len(EDGE_CASE_ROWS) and all(
        0 <= row.toxic_probability < 0.5 for row in edge_cases
    )


def test_detects_toxic_documents_in_held_out_split(spark, large_sample_dir):
    docs, labels_df = (
        jobs.read_table(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    model = toxicity.fit_severity(
        docs, labels_df.where("doc_id % 4 > 0"), "toxic", split_top_grade=2
    )
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scored_df = toxicity.score_severity(docs.join(held_out_df, "doc_id"), model)
    results = scored_df.join(held_out_df, "doc_id").toPandas()
    assert set(results.grade) == {0, 1, 2}
    assert (
        results[results.truth].toxic.mean() > 0.85
        and results[results.toxic].truth.mean() > 0.9
    )


@pytest.mark.parametrize(
    ("rows", "labels", "expected"),
    [([], [], []), ([(1, "a")], [], [0]), ([(1, "a")], [(1, 2)], [2])],
    ids=["empty", "unlabelled", "one grade"],
)
def test_handles_fewer_than_two_grades(spark, rows, labels, expected):
    docs = corpus(spark, rows)
    model = toxicity.fit_severity(docs, create_literal_df(spark, labels, LABEL_SCHEMA))
    assert [
        row.grade for row in toxicity.score_severity(docs, model).collect()
    ] == expected
