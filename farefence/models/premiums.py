"""Estimate each operator's price premium, controlling for market price levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, log

from farefence.analyses.trips import market_prices
from farefence.operators.skew import (
    SaltSpec,
    find_hot_keys,
    fits_broadcast,
    salted_join,
    with_group_totals,
)
from farefence.session import get_shuffle_partitions
from farefence.sources.workspace import materialize


def fit_premiums(featured: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each operator's ``price_factor``, where 1.1 means 10% above its markets.

    Log price is modelled as a market fixed effect plus an operator premium. Each iteration updates
    the market effects given the premiums, then the premiums given the market effects.
    """
    price_stats = materialize(
        market_prices(featured)
        .groupBy("market", "operator_name")
        .agg(count("*").alias("n"), F.sum(log("price")).alias("log_sum"))
    )
    operators = materialize(
        price_stats.groupBy("operator_name").agg(
            F.sum("n").alias("observations"), count("*").alias("markets")
        )
    )
    premiums = _run_alternating_updates(
        price_stats,
        operators.selectExpr("operator_name", "0d AS premium"),
        num_iterations,
    )
    factors = premiums.selectExpr("operator_name", "exp(premium) AS price_factor")
    return operators.join(factors, "operator_name")


def _run_alternating_updates(
    price_stats: DataFrame, premiums: DataFrame, num_iterations: int
) -> DataFrame:
    can_broadcast = fits_broadcast(premiums)
    operator_salt = (
        SaltSpec()
        if can_broadcast
        else SaltSpec(find_hot_keys(price_stats, ["operator_name"]), ["market"])
    )
    market_salt = SaltSpec(find_hot_keys(price_stats, ["market"]), ["operator_name"])
    if can_broadcast and not market_salt.hot:
        # Partition by market once to avoid reshuffling the price stats in every iteration.
        num_partitions = get_shuffle_partitions(price_stats.sparkSession)
        price_stats = (
            price_stats.repartition(num_partitions, "market")
            .sortWithinPartitions("market")
            .persist()
        )

    market_totals = {
        "net_sum": expr("sum(log_sum - n * premium)"),
        "market_n": F.sum("n"),
    }
    try:
        for _ in range(num_iterations):
            lookup = broadcast(premiums) if can_broadcast else premiums
            joined = salted_join(price_stats, lookup, ["operator_name"], operator_salt)
            premiums = materialize(
                with_group_totals(joined, ["market"], market_totals, market_salt)
                .groupBy("operator_name")
                .agg(expr("sum(log_sum - n * net_sum / market_n) / sum(n) AS premium"))
            )
        return premiums
    finally:
        price_stats.unpersist()
