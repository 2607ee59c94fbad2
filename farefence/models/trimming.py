"""Iteratively remove outliers from each market's competitor prices until none remain.

Each iteration drops prices outside the IQR fence around the median of the remaining prices. Small
markets iterate over an array in a single row. Hot markets use distributed aggregations instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions.flags import price_fence
from farefence.functions.numeric import round_for_comparison
from farefence.operators.ordering import with_running_totals
from farefence.operators.quantiles import interpolate, ranked_quantile
from farefence.operators.skew import (
    SaltSpec,
    find_hot_keys,
    fits_broadcast,
    salted_join,
)
from farefence.schema import MARKET_KEY, PRICE
from farefence.sources.workspace import materialize

_QUARTILES = (0.25, 0.5, 0.75)


def trim_markets(featured: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Return each market's retained price count, range, median and number of trimming ``rounds``."""
    prices = featured.filter("NOT is_own").select(
        struct(*MARKET_KEY).alias("market"), col(PRICE).alias("price")
    )
    hot_markets = find_hot_keys(prices, ["market"])
    regular_prices, hot_prices = hot_markets.split(prices)
    trimmed = _trim_with_arrays(regular_prices, config.iqr_multiplier)
    if hot_markets:
        trimmed = trimmed.unionByName(
            _trim_distributed(hot_prices, config.iqr_multiplier)
        )
    return trimmed.selectExpr("market.*", "* EXCEPT (market)")


def _compute_fence(q1: Column, median: Column, q3: Column, multiplier: float) -> Column:
    lower, upper = price_fence(
        median, median, round_for_comparison(q3 - q1), multiplier
    )
    return struct(lower.alias("lower"), upper.alias("upper"))


def _is_within_fence(price: Column, fence: Column) -> Column:
    return round_for_comparison(price).between(fence["lower"], fence["upper"])


def _sorted_quantile(prices: Column, probability: float) -> Column:
    position = (size(prices) - 1) * probability
    lower, upper = (
        get(prices, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, position)


def _trim_with_arrays(prices: DataFrame, multiplier: float) -> DataFrame:
    def build_state(
        retained: Column, previous_count: Column, iterations: Column
    ) -> Column:
        return struct(
            retained.alias("kept"),
            previous_count.alias("before"),
            iterations.alias("passes"),
        )

    def trim_once(state: Column, _: Column) -> Column:
        retained = state["kept"]
        fence = _compute_fence(
            *(_sorted_quantile(retained, p) for p in _QUARTILES), multiplier
        )
        # Wrap the fence in a one-element array so it is evaluated once rather than per price.
        inliers = transform(
            array(fence), lambda f: F.filter(retained, lambda p: _is_within_fence(p, f))
        )
        next_state = build_state(inliers[0], size(retained), state["passes"] + 1)
        return when(size(retained) == state["before"], state).otherwise(next_state)

    # Every iteration but the last removes a price, so one step per price guarantees convergence.
    final_state = aggregate(
        "prices", build_state(col("prices"), lit(-1), lit(0)), trim_once
    )
    return (
        prices.groupBy("market")
        .agg(sort_array(collect_list("price")).alias("prices"))
        .withColumn("end", final_state)
        .select(
            "market",
            expr("bigint(size(prices)) AS listings"),
            expr("bigint(size(end.kept)) AS kept"),
            expr("end.passes - 1 AS rounds"),
            array_min("end.kept").alias("min_price"),
            _sorted_quantile(col("end.kept"), 0.5).alias("median_price"),
            array_max("end.kept").alias("max_price"),
        )
    )


def _trim_distributed(prices: DataFrame, multiplier: float) -> DataFrame:
    """Trim hot markets using distributed aggregations.

    Retained prices always form a contiguous range of ranks, so prices are ranked only once. A
    market converges when an iteration removes nothing, and is excluded from later iterations.
    """
    counts = materialize(
        prices.groupBy("market", "price").agg(count("*").alias("weight"))
    )
    salt = SaltSpec(find_hot_keys(counts, ["market"]), ["price"])
    ranked = materialize(
        with_running_totals(
            counts, ["market"], ["price"], {"weight": col("weight")}, salt.hot
        )
    )

    def compute_market_stats(retained: DataFrame, iteration: int) -> DataFrame:
        return retained.groupBy("market").agg(
            F.max("total_weight").alias("listings"),
            F.sum("weight").alias("kept"),
            expr(f"if(sum(weight) < max(kept), {iteration}, max(rounds)) AS rounds"),
            F.min("price").alias("min_price"),
            F.max("median").alias("median_price"),
            F.max("price").alias("max_price"),
            expr("min(running_weight - weight) AS removed_below"),
        )

    untrimmed = ranked.selectExpr(
        "*", "0 AS kept", "0 AS rounds", "double(NULL) AS median"
    )
    active_markets = materialize(compute_market_stats(untrimmed, 0))
    can_broadcast = fits_broadcast(active_markets)

    def join_on_market(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        if can_broadcast:
            return rows.join(broadcast(lookup), "market")
        return salted_join(rows, lookup, ["market"], salt)

    rank_columns = (
        col("price"),
        col("running_weight") - col("removed_below"),
        col("kept"),
    )
    q1, median, q3 = (ranked_quantile(*rank_columns, p) for p in _QUARTILES)
    converged, iteration, active_count = (
        active_markets.limit(0),
        0,
        active_markets.count(),
    )
    while active_count:
        iteration += 1
        fences = (
            join_on_market(ranked, active_markets)
            .groupBy("market", "kept", "rounds")
            .agg(
                median.alias("median"),
                _compute_fence(q1, median, q3, multiplier).alias("fence"),
            )
        )
        inliers = join_on_market(ranked, fences).filter(
            _is_within_fence(col("price"), col("fence"))
        )
        market_stats = materialize(compute_market_stats(inliers, iteration))
        converged = converged.unionByName(
            market_stats.filter(col("rounds") < iteration)
        )
        active_markets = market_stats.filter(col("rounds") == iteration)
        previous_count = active_count
        active_count = active_markets.count()
        if 0 < active_count < previous_count:
            ranked = materialize(
                join_on_market(ranked, active_markets.select("market"))
            )
    return converged.drop("removed_below")
