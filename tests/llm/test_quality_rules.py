"""Test text statistics against their SQL definition, and robust covariance against NumPy."""

from collections import Counter

import numpy as np
import pytest

from farefence.llm import jobs, quality_rules, robust_covariance
from farefence.llm.definitions import sql_definition
from farefence.llm.quality_rules import STATISTICS
from farefence.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text


def test_statistics_match_hand_computed_values(spark):
    half_repeated = "a b c d e " * 5 + " ".join(map(str, range(25)))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "🙂\xa0é <b>": (2, 6, 2, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b\nc\nA b c\na b\nc \n\n": (9, 9, 0, 1, 6, True),
        half_repeated: (50, 65, 0, 0, 25, False),
        f"e {half_repeated}": (51, 66, 0, 0, 26, True),
    }
    stats_df = quality_rules.text_statistics(corpus(spark, enumerate(expected)), "text")
    rows = stats_df.select("text", *STATISTICS, "base_failed").collect()
    assert {row.text: row[1:] for row in rows} == expected


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        robust_covariance.chi_square_quantile(0.975, dof) for dof in (1, 2, 5, 6)
    ]
    assert quantiles == pytest.approx([5.024, 7.378, 12.833, 14.449], abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, 5], covariance, 2000)
    # Add multivariate outliers: each coordinate is typical, but their combination is not.
    cohorts = [inliers, np.vstack([-inliers, rng.normal([-7, -3], 0.4, (1000, 2))])]
    rows = [
        (n, *point) for n, points in enumerate(cohorts) for point in points.tolist()
    ]
    points_df = create_literal_df(spark, rows, "cohort bigint, x0 double, x1 double")
    model = robust_covariance.fit_covariances(points_df, [0.05, 0.05])

    for n, fit in index_by_key(model, "cohort").items():
        centre = [fit["m0"], fit["m1"]]
        cholesky = [[fit["l0_0"], 0], [fit["l1_0"], fit["l1_1"]]]
        distances = (np.linalg.solve(cholesky, (cohorts[n] - centre).T) ** 2).sum(
            axis=0
        )
        nearest_half = cohorts[n][np.argsort(distances)[: len(distances) // 2]]
        assert centre == pytest.approx(nearest_half.mean(axis=0), abs=0.02)
        assert np.abs(centre) == pytest.approx([5, 5], abs=0.15)
        if n == 0:
            assert np.dot(cholesky, np.transpose(cholesky)) == pytest.approx(
                covariance, abs=0.25
            )
    outliers_df = robust_covariance.with_distances(points_df, model, 2).where(
        "squared_distance > 18.4"
    )
    assert outliers_df.count() == pytest.approx(1000, abs=10)


def test_detects_outliers_per_language_and_source(spark):
    # These synthetic texts are symbol-heavy, which is typical only for the "code" source.
    def generate_symbol_text(n: int) -> str:
        return generate_text(n).replace(" ", " | ")

    inliers = [(n, generate_text(n, 60 + n), "en", "web") for n in range(100)]
    inliers += [(n, generate_symbol_text(n), "en", "code") for n in range(100, 140)]
    inliers += [
        (140, generate_text(140), "en", "rare"),
        (141, generate_text(141), None, None),
    ]
    outliers = [
        *((n, generate_symbol_text(100), "en", "web") for n in [100, *range(200, 400)]),
        (150, generate_text(150).upper(), "en", "web"),
        (151, generate_symbol_text(151), "en", "rare"),
        (152, generate_symbol_text(152), None, None),
    ]
    docs = corpus(spark, [*inliers, *outliers, *EDGE_CASE_ROWS])
    filtered_df = quality_rules.drop_outliers(docs)
    assert filtered_df.columns == docs.columns
    valid_edge_cases = [
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50
    ]
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        r[:2] for r in inliers + valid_edge_cases
    )


def test_matches_sql_definition_and_labels_on_sample_data(spark, sample_dir):
    verdicts_df = jobs.quality_rule_verdicts(spark, sample_dir)
    expected = run_sql(sql_definition("text_statistics"), sample_dir)
    assert_same_rows(
        collect_rows(verdicts_df.select(*expected.column_names)), collect_rows(expected)
    )
    labelled = verdicts_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled[labelled.base_failed].kept.any()
    keep_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1).upper()), (2, "short")]])
def test_falls_back_to_base_rules_with_too_few_documents(spark, rows):
    verdicts_df = quality_rules.evaluate_documents(corpus(spark, rows))
    actual = sorted(verdicts_df.select("doc_id", "distance", "kept").collect())
    assert actual == [(1, None, True), (2, None, False)][: len(rows)]
