"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject texts that are too short or too repetitive to evaluate. The statistics of the
rest are transformed to be roughly normal, and a robust mean and covariance are fitted per cohort. A
document is dropped if its Mahalanobis distance exceeds a threshold. Everything runs as DataFrame
functions in the JVM, and only the statistics are shuffled, never the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from farefence.llm.documents import WORD, document, join_document_results, words
from farefence.llm.robust_covariance import (
    chi_square_quantile,
    fit_covariances,
    with_distances,
)
from farefence.operators.skew import join_lookup
from farefence.sources.workspace import materialize, materialize_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COVERAGE = 0.9999
MIN_COHORT = 30

# Feature expression -> standard deviation to tolerate even if a cohort has zero variance.
FEATURES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A document belongs to one cohort per level and is evaluated against the first that is large enough.
_COHORT_LEVELS = (("lang", "source"), ("lang",), ())


def text_statistics(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return ``passthrough_cols``, counts computed over each full ``text``, and ``base_failed``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        struct(*passthrough_cols).alias("kept"),
        words().alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )
    # Sort by hash so that identical trigrams are adjacent.
    trigrams = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> struct(xxhash64(word, words[i + 1], words[i + 2]) AS code, i AS place)))"""
    repeated_trigrams = """filter(windows, (window, i) ->
        window.code = get(windows, i - 1).code OR window.code = get(windows, i + 1).code)"""
    repeated_positions = f"flatten(transform({repeated_trigrams}, window -> sequence(window.place, window.place + 2)))"
    return tokenized.withColumn("windows", expr(trigrams)).selectExpr(
        "kept.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "n_symbols",
        "n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(array_distinct({repeated_positions}))) AS n_repeat_words",
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        " AS base_failed",
    )


def evaluate_documents(
    docs: DataFrame, coverage: float = COVERAGE, min_cohort_size: int = MIN_COHORT
) -> DataFrame:
    """Return a materialized table with the quality check result for each row.

    The columns are ``doc_id``, ``document``, ``cohort``, the ``STATISTICS``, ``base_failed``, the
    Mahalanobis ``distance``, and ``kept``. The distance threshold is inclusive and is the radius
    that encloses probability ``coverage`` of a multivariate normal distribution.

    Estimates use all documents that pass the base rules, with feature vectors deduplicated so that
    copies cannot bias the fit. A (language, source) cohort with fewer than ``min_cohort_size``
    vectors falls back to its language, then to the whole corpus. If the corpus is also too small,
    only the base rules apply. A null ``lang`` or ``source`` is treated as its own value.
    Null and empty texts have no words and fail the base rules. Duplicate rows get the same result,
    empty input returns an empty result, and other columns are ignored.
    """
    feature_cols = {
        f"x{index}": when(~col("base_failed"), expr(feature))
        for index, feature in enumerate(FEATURES)
    }
    max_squared_distance = chi_square_quantile(coverage, len(FEATURES))

    def compute() -> DataFrame:
        cohort_keys = array(*map(_cohort_key, _COHORT_LEVELS)).alias("cohorts")
        doc_stats = materialize(
            text_statistics(docs, "doc_id", document(), cohort_keys)
        )
        points = doc_stats.withColumns({**feature_cols, "cohort": col("cohorts")[0]})
        valid_points = points.filter("NOT base_failed")
        cohort_points = valid_points.select(
            explode("cohorts").alias("cohort"), *feature_cols
        ).distinct()
        cohort_points = materialize(cohort_points)
        cohort_mapping = materialize(
            _choose_cohorts(valid_points, cohort_points, min_cohort_size)
        )
        cohorts_to_fit = materialize(cohort_mapping.select("cohort").distinct())
        cohort_points = materialize(
            join_lookup(cohort_points, cohorts_to_fit, ["cohort"], list(feature_cols))
        )
        estimates = fit_covariances(cohort_points, list(FEATURES.values()))
        model = join_lookup(cohort_mapping, estimates, ["cohort"], ["finest"])
        model = materialize(model.drop("cohort").withColumnRenamed("finest", "cohort"))
        return with_distances(points, model, len(FEATURES)).selectExpr(
            "doc_id",
            "document",
            "cohort",
            *STATISTICS,
            "base_failed",
            "sqrt(squared_distance) AS distance",
            f"NOT base_failed AND coalesce(squared_distance <= {max_squared_distance}D, true) AS kept",
        )

    return materialize_result(docs.sparkSession, compute)


def drop_outliers(
    docs: DataFrame, coverage: float = COVERAGE, min_cohort_size: int = MIN_COHORT
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all their columns."""
    rejected = evaluate_documents(docs, coverage, min_cohort_size).filter("NOT kept")
    rejected_keys = materialize(
        rejected.select("document", "cohort", "kept").distinct()
    )
    joined = join_document_results(
        docs, rejected_keys, _cohort_key(_COHORT_LEVELS[0]).alias("cohort")
    )
    return joined.filter("kept IS NULL").select("row.*")


def _cohort_key(columns: tuple[str, ...]) -> Column:
    return xxhash64(lit(len(columns)), *columns, *map(isnull, columns))


def _choose_cohorts(
    valid_points: DataFrame, cohort_points: DataFrame, min_cohort_size: int
) -> DataFrame:
    """Map each ``finest`` cohort to the most specific enclosing ``cohort`` that is large enough."""
    eligible_cohorts = materialize(
        cohort_points.groupBy("cohort").count().filter(col("count") >= min_cohort_size)
    )
    candidates = valid_points.select("cohorts").distinct()
    candidates = candidates.selectExpr(
        "cohorts[0] AS finest", "posexplode(cohorts) AS (width, cohort)"
    )
    return (
        join_lookup(candidates, eligible_cohorts, ["cohort"], ["finest"])
        .groupBy("finest")
        .agg(min_by("cohort", "width").alias("cohort"))
    )
