"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell (a combination of dimension values). Iterative proportional fitting then
scales the cell weights to each dimension's targets in turn until convergence. A cell's weight,
capped at 1, is the sampling probability of its documents. The cap is applied during fitting, so
other cells compensate for saturated ones.

Everything runs as DataFrame operations in the JVM, and the cells stay in a DataFrame throughout.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from farefence.llm.documents import document, words
from farefence.operators.skew import (
    SaltSpec,
    find_hot_keys,
    join_lookup,
    max_group_rows,
    with_group_totals,
)
from farefence.sources.workspace import materialize, materialize_result

# A dimension's target is either a weight per value (unlisted values get 0) or an exponent applied
# to the current shares: 1 preserves the distribution and 0 makes it uniform.
Target = Mapping[str | None, float] | float

TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.9}
KEEP_SHARE = 0.5

# Lowercase keywords used to infer topics for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved", "warranty"),
    "technical": ("http", "password", "token", "api_key", "function"),
    "contact": ("@", "phone", "address"),
}
OTHER_TOPIC = "general"

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
_STALL_RATIO = 0.995

_log = logging.getLogger(__name__)


def profile_documents(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Return each ``row`` with its ``document``, ``source``, ``lang``, ``topic`` and ``n_tokens``.

    ``n_tokens`` is the word count. The topic with the most matching keywords is assigned, with ties
    going to the first listed. Documents with no matches get ``general``.
    """
    lowercased = docs.select(
        struct("*").alias("row"),
        document(),
        "source",
        "lang",
        size(words()).cast("bigint").alias("n_tokens"),
        lower("text").alias("lowered"),
    )
    match_counts = [(lit(0), OTHER_TOPIC)] + [
        (
            sum(
                col("lowered").contains(keyword).cast("int")
                for keyword in topic_keywords
            ),
            topic,
        )
        for topic, topic_keywords in keywords.items()
    ]
    scores = (
        struct(
            hits.alias("hits"), lit(-index).alias("place"), lit(topic).alias("topic")
        )
        for index, (hits, topic) in enumerate(match_counts)
    )
    return lowercased.withColumn("topic", array_max(array(*scores))["topic"]).drop(
        "lowered"
    )


def rake(df: DataFrame, targets: Mapping[str, Target], keep_share: float) -> DataFrame:
    """Fit and materialize a sampling ``probability`` per ``cell`` (a struct of the dimensions).

    In expectation, the sample contains ``keep_share`` of the total ``n_tokens`` in the target
    shares. A value with too few tokens is kept in full, and its shortfall is redistributed to the
    other values. If targets conflict, the last dimension takes precedence and a warning is logged.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "Give at least one target, and a share to keep above 0 and up to 1"
        )
    spark, axes = df.sparkSession, range(len(targets))

    def compute_probabilities() -> DataFrame:
        tokens = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
        value_cols = {
            f"value{i}": struct(col("cell")[name]) for i, name in enumerate(targets)
        }
        token_counts = df.groupBy(struct(*targets).alias("cell")).agg(tokens)
        cells = materialize(token_counts.withColumns(value_cols))
        num_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
        salts = [
            (
                SaltSpec(find_hot_keys(cells, [f"value{i}"]), ["cell"])
                if num_cells > max_group_rows(spark)
                else SaltSpec()
            )
            for i in axes
        ]
        cells = _with_quotas(
            cells, list(targets.values()), keep_share * (total_tokens or 0), salts
        )
        cells = cells.withColumn(
            "weight", when(col("is_wanted"), keep_share).otherwise(0.0)
        )
        return _fit_weights(cells, salts).selectExpr(
            "cell", "least(weight, 1) AS probability"
        )

    return materialize_result(spark, compute_probabilities)


def sample_mixture(
    df: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    keep_share: float = KEEP_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's calibrated sampling ``probability`` and ``selected`` flag.

    ``df`` must have ``document``, ``n_tokens`` and the dimension columns, and is scanned twice.
    Sampling uses a hash of the document and seed, so it is deterministic and duplicate rows get
    the same decision. Null is treated as a regular dimension value. Rows without tokens do not
    affect the fit and are sampled at their cell's rate. Empty input returns an empty result.
    """
    keyed = df.select(
        struct(*targets).alias("cell"),
        (shiftrightunsigned(xxhash64("document", lit(seed)), 11) / 2.0**53).alias(
            "draw"
        ),
        struct(*df.drop("probability", "selected")).alias("given"),
    )
    calibrated = join_lookup(
        keyed, rake(df, targets, keep_share), ["cell"], ["draw"], "left"
    )
    return calibrated.selectExpr(
        "given.*", "probability", "draw < probability AS selected"
    )


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    keep_share: float = KEEP_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Profile documents and return those selected by ``sample_mixture``, with all input columns."""
    decisions = sample_mixture(profile_documents(docs), targets, keep_share, seed)
    return decisions.filter("selected").select("row.*")


def _listed_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Target weights cannot be negative")
    weight_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    map_keys = lit(list(weight_by_name))
    map_values = lit(list(weight_by_name.values()))
    weight_map = map_from_arrays(
        map_keys.cast("array<string>"), map_values.cast("array<double>")
    )
    mapped_weight = coalesce(try_element_at(weight_map, value.cast("string")), lit(0.0))
    return when(value.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)


def _with_quotas(
    cells: DataFrame,
    targets: Sequence[Target],
    budget: float,
    salts: Sequence[SaltSpec],
) -> DataFrame:
    """Add the token quota for each of a cell's dimension values as ``quota0``, ``quota1``, ..."""
    axes = range(len(targets))
    dimensions = cells.schema["cell"].dataType.names
    weights = {
        i: _listed_weight(col("cell")[dimensions[i]], target)
        for i, target in enumerate(targets)
        if isinstance(target, Mapping)
    }
    is_eligible = array_min(array(lit(1.0), *weights.values())) > 0
    cells = cells.withColumn("is_wanted", is_eligible)
    cells = cells.withColumn("tokens", expr("if(is_wanted, tokens, 0)"))
    for i in axes:
        cells = with_group_totals(
            cells, [f"value{i}"], {f"supply{i}": F.sum("tokens")}, salts[i]
        )
        share = weights[i] if i in weights else F.pow(f"supply{i}", float(targets[i]))
        cells = cells.withColumn(f"share{i}", share)
    cells = materialize(cells)

    # Water-filling: raise each dimension's scale factor until its quotas sum to the budget. A
    # value's share is repeated in all its cells, so weight by cell tokens to avoid double counting.
    scales, prev_scales = [0.0] * len(axes), None
    while scales != prev_scales:
        scale_exprs = []
        for i in axes:
            is_capped = col(f"supply{i}") <= col(f"share{i}") * scales[i]
            used = F.sum(when(is_capped, col("tokens")).otherwise(0))
            uncapped_shares = F.sum(
                when(~is_capped, expr(f"share{i} * tokens / supply{i}"))
            )
            scale_exprs.append(
                coalesce(try_divide(budget - used, uncapped_shares), lit(0.0))
            )
        prev_scales, scale_pairs = scales, zip(
            scales, cells.agg(*scale_exprs).first(), strict=True
        )
        scales = [new if new > old * (1 + 1e-9) else old for old, new in scale_pairs]
    quotas = {
        f"quota{i}": least(f"supply{i}", col(f"share{i}") * scales[i]) for i in axes
    }
    return cells.withColumns(quotas)


def _fit_weights(cells: DataFrame, salts: Sequence[SaltSpec]) -> DataFrame:
    totals = {
        "drawn": expr("sum(tokens * least(weight, 1))"),
        "uncapped": expr("sum(if(weight < 1, tokens * weight, 0))"),
    }
    error = math.inf
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("misfit", lit(0.0))
        for i, salt in enumerate(salts):
            # Only cells below the cap can compensate for a shortfall.
            adjustment = (
                f"try_divide(quota{i} - drawn, if(quota{i} > drawn, uncapped, drawn))"
            )
            cells = with_group_totals(cells, [f"value{i}"], totals, salt).withColumns(
                {
                    "weight": expr(f"weight * (1 + coalesce({adjustment}, 0))"),
                    "misfit": expr(
                        f"greatest(misfit, abs(ln(try_divide(drawn, quota{i}))))"
                    ),
                }
            )
            cells = cells.drop(*totals)
        cells = materialize(cells)
        prev_error = error
        error = cells.agg(F.max("misfit")).first()[0] or 0.0
        if error <= _TOLERANCE:
            return cells
        if _STALL_RATIO < error / prev_error < 1 / _STALL_RATIO:
            break
    _log.warning(
        "The targets cannot all be met; one is off by a factor of %.3f", math.exp(error)
    )
    return cells
