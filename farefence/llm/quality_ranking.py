"""Score document quality with a Bradley-Terry model and filter by a quantile threshold.

A text's strength is linear in its features, and one text is preferred to another with probability
sigmoid(difference in strength). Training therefore minimizes a logistic loss on feature differences.

Features are computed once for all documents. The model is trained on a bounded sample of pairs; the
threshold is an exact quantile of all documents' strengths.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farefence.llm.documents import hash_sample, get_max_labels, sample_labelled_rows
from farefence.llm.optimize import minimize, sigmoid
from farefence.llm.tasks import apply_text_udf
from farefence.operators.quantiles import exact_quantiles
from farefence.sources.workspace import materialize

SAMPLE_PAIRS = 50_000
SAMPLE_LABELS = 50_000
PASS_THRESHOLD = 0.7

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>=_~^{}[]\\",
}
FEATURES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "short_words",
    "distinct_words",
    "top_word",
    "repeated_triples",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)

_IN_CLASS = np.array(
    [[chr(c) in chars for c in range(256)] for chars in _CHARACTER_CLASSES.values()]
)
_SHORT_WORD_BYTES = 3
_DOCUMENTS_PER_BUCKET = 4
_MIN_SCALE = 0.01


def text_features(text: bytes) -> list[float] | None:
    """Return the ``FEATURES`` of a full text, or None if it has no words. Ratios are square-rooted."""
    words = text.split()
    if not words:
        return None
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    word_bytes = word_lengths.sum()
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    ratios = [
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        max(len(words) - 2 - len(trigrams), 0) / len(words),
        1 - len(set(lines)) / len(lines),
        *_IN_CLASS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / word_bytes,
    ]
    length_stats = len(words), word_bytes / len(words), len(words) / len(lines)
    return [*map(math.log, length_stats), *map(math.sqrt, ratios)]


@dataclass(frozen=True)
class Ranker:
    """A piecewise linear model with a typical value per feature and weights above and below it."""

    typical: Sequence[float]
    above: Sequence[float]
    below: Sequence[float]

    def strength(self) -> Column:
        """Return the strength computed from a row's ``features``; null for a text with no words."""
        total = lit(0.0)
        for index, center in enumerate(self.typical):
            offset = col("features")[index] - center
            total += offset * when(offset > 0, self.above[index]).otherwise(
                -self.below[index]
            )
        return total


def extract_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each row's ``doc_id`` and ``features``, ignoring other columns."""
    features = apply_text_udf(docs.sparkSession, text_features, "array<float>")
    return materialize(docs.select("doc_id", features.alias("features")))


def preferences_from_labels(
    labels: DataFrame, label_col: str, num_rounds: int = 8
) -> DataFrame:
    """Build (``better_id``, ``worse_id``) preference pairs from documents with different labels.

    Each round hashes the labelled documents into small buckets and pairs the highest label in each
    bucket with the lowest, so the number of pairs grows only linearly with the number of labels.
    """
    max_labels = materialize(get_max_labels(labels, label_col))
    doc_hash = xxhash64("doc_id", "round")
    num_buckets = max(max_labels.count() // _DOCUMENTS_PER_BUCKET, 1)
    sort_key = struct("label", doc_hash.alias("draw"), "doc_id")
    return (
        max_labels.withColumn("round", explode(sequence(lit(1), lit(num_rounds))))
        .groupBy("round", pmod(doc_hash, lit(num_buckets)))
        .agg(F.max(sort_key).alias("best"), F.min(sort_key).alias("worst"))
        .filter("best.label > worst.label")
        .selectExpr("best.doc_id AS better_id", "worst.doc_id AS worse_id")
    )


def fit_ranker(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = SAMPLE_PAIRS
) -> Ranker:
    """Fit a ranker on a hash-based sample of at most ``max_pairs`` preference pairs.

    Pairs with an unknown or blank document are skipped. If none remain, all texts rank equally.
    """
    id_cols = ["better_id", "worse_id"]
    pairs = hash_sample(preferences.select(*id_cols).dropna(), id_cols, max_pairs)
    sampled_ids = broadcast(pairs.select(explode(array(*id_cols)).alias("doc_id")))
    feature_table = (
        doc_features.join(sampled_ids, "doc_id", "left_semi")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = feature_table["doc_id"].to_numpy()
    pair_ids = np.column_stack(
        pairs.toArrow().sort_by([(name, "ascending") for name in id_cols]).columns
    )
    better_idx, worse_idx = doc_ids.searchsorted(
        pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    if not len(better_idx):
        return Ranker(*np.zeros((3, len(FEATURES))).tolist())

    features = np.array(
        feature_table["features"].combine_chunks().flatten(), float
    ).reshape(len(doc_ids), -1)
    center = np.median(features[better_idx], axis=0)
    scale = features.std(axis=0) + _MIN_SCALE
    standardized = (features - center) / scale
    hinge_features = np.maximum(np.hstack([standardized, -standardized]), 0)
    weights = (
        _fit_logistic(hinge_features[better_idx] - hinge_features[worse_idx]).reshape(
            2, -1
        )
        / scale
    )
    return Ranker(center.tolist(), *weights.tolist())


def estimate_low_quality_share(
    doc_features: DataFrame,
    ranker: Ranker,
    labels: DataFrame,
    label_col: str,
    sample_size: int = SAMPLE_LABELS,
) -> float:
    """Estimate the fraction of texts that would be labelled 0, for use as the cutoff quantile.

    Fits a logistic regression of label on strength using at most ``sample_size`` ids, then averages
    its predictions over the corpus, whose distribution may differ from the labelled documents'.
    """
    ranked = doc_features.select("doc_id", ranker.strength().alias("strength"))
    sample = sample_labelled_rows(ranked.dropna(), labels, label_col, sample_size)
    table = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("strength"))
        .toArrow()
        .sort_by("doc_id")
    )
    signs = np.where(table["label"].to_numpy() > 0, 1, -1)
    strengths = table[2].to_numpy()
    if len(set(signs)) < 2:
        return 0.0
    slope, intercept = _fit_logistic(
        np.column_stack([signs * strengths, signs]), penalty=0.01
    )
    low_quality_prob = 1 / (1 + exp(col("strength") * float(slope) + float(intercept)))
    return round(ranked.agg(avg(low_quality_prob)).first()[0], 9)


def score_quality(
    doc_features: DataFrame,
    ranker: Ranker,
    reject_share: float,
    pass_threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` from 0 to 1, and ``kept`` flag.

    The score increases with strength and equals ``pass_threshold`` at the ``reject_share`` quantile
    of all strengths. Documents exactly at that quantile are kept. Null and blank texts have null
    strength and score 0. Duplicate rows all count, and empty input returns an empty result.
    """
    ranked = doc_features.select("doc_id", ranker.strength().alias("strength"))
    corpus = materialize(ranked.select("strength", lit(0).alias("corpus")))
    quantile = exact_quantiles(
        corpus, ["corpus"], "strength", {"cut": reject_share}
    ).first()
    gap_to_cutoff = lit(quantile and quantile.cut).cast("double") - col("strength")
    score = pass_threshold / (
        pass_threshold + (1 - pass_threshold) * exp(gap_to_cutoff)
    )
    scored = ranked.withColumn("score", coalesce(score, lit(0.0)))
    return scored.withColumn("kept", col("score") >= pass_threshold)


def _fit_logistic(features: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Fit L2-regularized logistic regression weights, treating every row as a positive example."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights
        loss = np.logaddexp(0, -margins).sum() + penalty / 2 * weights @ weights
        return loss, penalty * weights - sigmoid(-margins) @ features

    return minimize(objective, np.zeros(features.shape[1]))
