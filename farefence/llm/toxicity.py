"""Grade toxicity by cumulative-link ordinal regression on sparse term counts.

A single weight vector maps a text to a latent severity s, and ordered thresholds divide that scale
into grades: P(grade > k) = sigmoid(s - threshold k). This is McCullagh's proportional odds model.

Feature selection is a Spark aggregation over a bounded sample of labelled documents. Only the
counts of the selected terms are collected for fitting. Scoring is a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from farefence.llm.documents import sample_labelled_rows
from farefence.llm.optimize import minimize, sigmoid
from farefence.llm.tasks import apply_text_udf
from farefence.operators.relational import deduplicate
from farefence.sources.workspace import materialize, scratch_scope

SAMPLE_DOCUMENTS = 25_000
VOCABULARY_TERMS = 1000

_STEM_BYTES = 6
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Chi-square critical value for one degree of freedom at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class SeverityModel:
    """Term weights shared by all grades, and the ascending thresholds between the grades."""

    weights: Mapping[bytes, float]
    grades: Sequence[int]
    thresholds: Sequence[float]

    def latent_severity(self, text: bytes) -> float:
        """Return the weighted sum of a text's features."""
        return math.fsum(
            self.weights[term] * value for term, value in features(text, self.weights)
        )


def extract_terms(text: bytes) -> list[bytes]:
    """Return a text's lowercased words, plus prefix stems of the longer ones."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_PUNCTUATION).split()
    )
    return words + [
        word[:_STEM_BYTES] + b"-" for word in words if len(word) > _STEM_BYTES
    ]


def features(
    text: bytes, vocabulary: Mapping[bytes, object]
) -> list[tuple[bytes, float]]:
    """Return in-vocabulary term counts, divided by the square root of the total term count."""
    terms = extract_terms(text)
    counts = Counter(filter(vocabulary.__contains__, terms))
    return [(term, count / math.sqrt(len(terms))) for term, count in counts.items()]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    split_top_grade: int = 1,
    sample_size: int = SAMPLE_DOCUMENTS,
    max_terms: int = VOCABULARY_TERMS,
) -> SeverityModel:
    """Fit a severity model on at most ``sample_size`` documents graded in ``labels``.

    Grades are integers, with 0 meaning non-toxic. For binary labels, ``split_top_grade`` divides
    the highest grade into that many quantile bins, by the density of terms typical of toxic texts.
    Rows with a null id, text or grade are dropped. Texts are deduplicated, keeping the highest
    grade on conflict. If there are no labelled texts, the returned model assigns grade 0 to
    every text.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        labelled = sample_labelled_rows(
            docs.select("doc_id", "text"), labels, grade_col, sample_size
        )
        by_text = deduplicate(labelled.dropna(), ["doc_id"], xxhash64("text")).groupBy(
            "text"
        )
        sample = materialize(by_text.agg(F.max("label").alias("label")))
        log_ratios = _select_discriminative_terms(sample, max_terms)
        matrix, grades = _collect_features(sample, list(log_ratios))
    if not len(grades):
        return SeverityModel({}, [0], [])

    ratios = np.array(list(log_ratios.values()))
    if grades.max() > 0:
        top_grade_indices = np.flatnonzero(grades == grades.max())
        scores = matrix.times(ratios)[top_grade_indices]
        quantiles = np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade)
        grades[top_grade_indices] += np.searchsorted(quantiles, scores)
    levels, ranks = np.unique(grades, return_inverse=True)
    # Scale features by their log ratios so that the most discriminative terms are penalised least.
    scaled = matrix._replace(values=matrix.values * ratios[matrix.columns])
    weights, thresholds = fit_cumulative_logit(scaled, ranks)
    term_weights = dict(zip(log_ratios, (weights * ratios).tolist(), strict=True))
    return SeverityModel(term_weights, levels.tolist(), thresholds.tolist())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the toxicity of each document's full text.

    Returns one row per input row with ``doc_id``, ``expected_severity``, the median ``grade``,
    ``toxic_probability`` (P(grade > 0)) and ``toxic`` (whether the median grade is above 0).
    Null and empty texts have no terms and get the model's base rates. Duplicate rows and rows
    with a null id are scored normally, and other columns are ignored.
    """
    latent = apply_text_udf(docs.sparkSession, model.latent_severity, "double")
    min_grade = model.grades[0]
    expected = lit(float(min_grade))
    median = lit(min_grade)
    p_toxic = lit(float(min_grade > 0))
    for lower, upper, threshold in zip(
        model.grades, model.grades[1:], model.thresholds, strict=False
    ):
        p_exceeds = 1 / (1 + exp(threshold - col("latent")))
        expected += (upper - lower) * p_exceeds
        median = when(col("latent") > threshold, upper).otherwise(median)
        p_toxic = p_exceeds if lower <= 0 < upper else p_toxic
    return docs.select("doc_id", latent.alias("latent")).select(
        "doc_id",
        expected.alias("expected_severity"),
        median.alias("grade"),
        p_toxic.alias("toxic_probability"),
        (median > 0).alias("toxic"),
    )


def fit_cumulative_logit(
    matrix: SparseMatrix, ranks: np.ndarray, penalty: float = 0.001
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge-penalised weights and the thresholds for ranks 0, 1, ..., which must all occur."""
    num_features = matrix.shape[1]
    num_thresholds = int(ranks.max())
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = np.r_[-np.inf, params[num_features:], np.inf]
        gaps = np.diff(thresholds)[ranks]
        if gaps.min() <= 0:
            return np.inf, params
        latent = matrix.times(weights)
        z_above = latent - thresholds[ranks + 1]
        z_below = thresholds[ranks] - latent
        # Negative log-likelihood, factored to avoid catastrophic cancellation.
        loss = (
            np.logaddexp(0, z_above)
            + np.logaddexp(0, z_below)
            - np.log(-np.expm1(-gaps))
        )
        p_above = sigmoid(z_above)
        p_below = sigmoid(z_below)
        gap_grad = np.exp(-gaps) / np.expm1(-gaps)
        threshold_grad = np.bincount(ranks + 1, gap_grad - p_above, num_thresholds + 2)
        threshold_grad += np.bincount(ranks, p_below - gap_grad, num_thresholds + 2)
        weight_grad = matrix.transposed_times(p_above - p_below) + penalty * weights
        return (
            loss.sum() + penalty / 2 * weights @ weights,
            np.r_[weight_grad, threshold_grad[1:-1]],
        )

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    solution = minimize(
        objective, np.r_[np.zeros(num_features), np.log(cdf / (1 - cdf))]
    )
    return solution[:num_features], solution[num_features:]


def _select_discriminative_terms(
    sample: DataFrame, max_terms: int
) -> dict[bytes, float]:
    """Select terms overrepresented in toxic texts by chi-square, with log frequency ratios."""
    num_toxic, num_benign = sample.selectExpr(
        "count_if(label > 0)", "count_if(label <= 0)"
    ).first()
    if not num_toxic or not num_benign:
        return {}
    distinct_terms = apply_text_udf(
        sample.sparkSession,
        lambda text: list(set(extract_terms(text))),
        "array<binary>",
    )
    toxic_freq = count_if(col("label") > 0)
    benign_freq = count_if(col("label") <= 0)
    total = num_toxic + num_benign
    rate_diff = toxic_freq / num_toxic - benign_freq / num_benign
    pooled = (toxic_freq + benign_freq) / total
    chi_square = try_divide(
        rate_diff**2 * num_toxic * num_benign / total, pooled * (1 - pooled)
    )
    log_ratio = log((toxic_freq + num_toxic / total) / num_toxic) - log(
        (benign_freq + num_benign / total) / num_benign
    )
    return dict(
        sample.select("label", explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(chi_square.alias("chi_square"), log_ratio.alias("log_ratio"))
        .filter(
            f"log_ratio > 0 AND chi_square >= {min(_SIGNIFICANCE_THRESHOLD, total / 10)}"
        )
        .orderBy(desc("chi_square"), "term")
        .select("term", "log_ratio")
        .take(max_terms)
    )


def _collect_features(
    sample: DataFrame, vocabulary: list[bytes]
) -> tuple[SparseMatrix, np.ndarray]:
    term_indices = {term: index for index, term in enumerate(vocabulary)}
    entries = apply_text_udf(
        sample.sparkSession,
        lambda text: [
            (term_indices[term], value) for term, value in features(text, term_indices)
        ],
        "array<struct<column: int, value: float>>",
    )
    table = sample.select(
        xxhash64("text").alias("order"), "label", entries.alias("entries")
    )
    table = table.toArrow().sort_by("order")
    row_entries = table["entries"].combine_chunks()
    coo_arrays = row_entries.value_parent_indices(), *row_entries.flatten().flatten()
    matrix = SparseMatrix(
        *(arr.to_numpy() for arr in coo_arrays), (len(table), len(vocabulary))
    )
    return matrix, np.array(table["label"], np.int64)
