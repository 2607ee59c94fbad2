"""Leave-one-out price benchmarks: each operator is compared with all the others.

In small markets, each listing is joined directly to its peers. That join would be quadratic in
skewed (hot-key) markets, so their quartiles are computed by subtraction instead: all prices in a
departure window are ranked once, and the ranks are then offset to exclude each operator's own
listings.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    isnull,
    lit,
    struct,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions.numeric import round_for_comparison
from farefence.operators.ordering import with_running_totals
from farefence.operators.quantiles import exact_quantiles, interpolate
from farefence.operators.skew import (
    NO_HOT_KEYS,
    SaltSpec,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from farefence.sources.workspace import materialize
from farefence.stages.flags import with_flags
from farefence.stages.markets import (
    SLOT_KEY,
    Markets,
    choose_window,
    count_listings_within,
)
from farefence.stages.peers import (
    PEER_QUARTILES,
    mean_peer_score,
    mean_score,
    score_totals,
    scored_offers,
)

# Approximate maximum fan-out (peers per listing) for a market to be joined directly.
_PEERS_PER_LISTING = 200

_WINDOW_KEY = (*SLOT_KEY, "window_used_mins")
_OPERATOR_SLOT = (*_WINDOW_KEY, "operator_name", "peer_count")


def flag_every_operator(
    featured: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Count each operator's listings inside and outside the market's price fence."""
    competitors = featured.withColumn("is_own", lit(False))
    markets = Markets.of(competitors, config, fan_out=_PEERS_PER_LISTING)
    regular, skewed = markets.crowded.split(markets.listings)
    slot_stats = _benchmark_by_join(Markets(regular, config, tasks=markets.tasks))
    if markets.crowded:
        skewed_stats = _benchmark_by_subtraction(replace(markets, listings=skewed))
        slot_stats = slot_stats.unionByName(skewed_stats)

    benchmarks = salted_join(
        markets.listings.withColumnsRenamed(
            {"price": "own_price", "bus_score": "own_bus_score"}
        ),
        slot_stats,
        [*SLOT_KEY, "operator_name"],
        SaltSpec(markets.crowded, ["listing_id"]),
        how="left",
    )
    return (
        with_flags(benchmarks, config)
        .groupBy("operator_name")
        .agg(
            count("*").alias("listings"),
            expr("count_if(final_flag = 'NO_DATA') AS no_data"),
            expr("count_if(final_flag = 'OK') AS in_range"),
            expr("count_if(final_flag = 'OVERPRICED') AS overpriced"),
            expr("count_if(final_flag = 'OVERPRICED_JUSTIFIED') AS quality_justified"),
            expr("count_if(final_flag = 'UNDERPRICED') AS underpriced"),
            expr("coalesce(sum(peer_count), 0) AS peer_pairs"),
            round_for_comparison(avg("price_deviation_pct")).alias("avg_deviation_pct"),
        )
    )


def _operator_slots(markets: Markets) -> DataFrame:
    """Return each operator's slots, with the window and peer count based on other operators."""
    config = markets.config
    windows = {
        "tight": config.departure_window_mins,
        "wide": config.departure_window_relaxed_mins,
    }

    def build_counts(prefix: str, *partition_by: str) -> dict[str, Column]:
        return {
            f"{prefix}_{name}": count_listings_within(
                col("weight"), minutes, "market", *partition_by
            )
            for name, minutes in windows.items()
        }

    slots = markets.offers(["operator_name"]).withColumns(
        build_counts("its", "operator_name")
    )
    if markets.crowded:
        # Aggregate to one row per market and minute, regardless of the number of operators.
        market_counts = (
            markets.offers([]).withColumns(build_counts("all")).drop("weight")
        )
        slots = slots.join(market_counts, list(SLOT_KEY))
    else:
        slots = slots.withColumns(build_counts("all"))
    peer_counts = [col(f"all_{name}") - col(f"its_{name}") for name in windows]
    return (
        slots.withColumns(choose_window(*peer_counts, config))
        .filter("peer_count > 0")
        .select(*_OPERATOR_SLOT)
    )


def _benchmark_by_join(markets: Markets) -> DataFrame:
    offers = scored_offers(markets, ["operator_name"]).withColumnRenamed(
        "operator_name", "rival"
    )
    return exact_quantiles(
        markets.within_window(_operator_slots(markets), offers).filter(
            "rival <> operator_name"
        ),
        _OPERATOR_SLOT,
        "price",
        PEER_QUARTILES,
        weight="weight",
        also=[mean_peer_score()],
        hot=NO_HOT_KEYS,
    )


def _rank_prices(offers: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return one row per group and price, with its dense rank and cumulative weight by price."""
    prices = materialize(
        offers.groupBy(*keys, "price").agg(F.sum("weight").alias("weight"))
    )
    increments = {"rung": lit(1), "weight": col("weight")}
    return with_running_totals(
        prices, keys, ["price"], increments, find_hot_keys(prices, keys)
    )


def _benchmark_by_subtraction(markets: Markets) -> DataFrame:
    slots = materialize(_operator_slots(markets))
    slot_windows = slots.select(*_WINDOW_KEY).distinct()
    window_offers = markets.within_window(slot_windows, markets.offers(["price"]))
    ranking = materialize(
        _rank_prices(window_offers, _WINDOW_KEY).selectExpr(
            *_WINDOW_KEY,
            "price",
            "running_rung AS rung",
            "running_weight - weight AS all_below",
            "running_weight AS all_up_to",
        )
    )
    operator_offers = markets.offers(["price", "operator_name"])
    operator_ranks = _rank_prices(
        markets.within_window(slots, operator_offers, same=["operator_name"]),
        _OPERATOR_SLOT,
    ).join(ranking, [*_WINDOW_KEY, "price"])

    # To map peer position p to the full ranking, add the number of the operator's cheaper listings,
    # i.e. those with at most p peers at or below their price.
    positions = {
        name: (col("peer_count") - 1) * p for name, p in PEER_QUARTILES.items()
    }
    cumulative_peers = col("all_up_to") - col("running_weight")
    target_ranks = [
        peer_rank
        + F.sum(when(cumulative_peers <= peer_rank, col("weight")).otherwise(0))
        for position in positions.values()
        for peer_rank in (floor(position), ceil(position))
    ]
    lookups = (
        operator_ranks.groupBy(*_OPERATOR_SLOT)
        .agg(array(*target_ranks).alias("wanted"))
        .selectExpr(*_OPERATOR_SLOT, "posexplode(wanted) AS (nth, place)")
    )
    price_at = [
        expr(f"max(if(nth = {index}, price, NULL))")
        for index in range(len(target_ranks))
    ]
    quartiles = (
        interpolate(price_at[2 * index], price_at[2 * index + 1], position).alias(name)
        for index, (name, position) in enumerate(positions.items())
    )
    return (
        _with_price_at_rank(lookups, ranking)
        .groupBy(*_OPERATOR_SLOT)
        .agg(*quartiles)
        .join(
            _leave_one_out_scores(markets, slot_windows),
            [*_WINDOW_KEY, "operator_name"],
        )
    )


def _leave_one_out_scores(markets: Markets, slot_windows: DataFrame) -> DataFrame:
    """Compute the mean bus score of all other operators, per departure window and operator.

    Subtracting a dominant sum from the total would cause catastrophic cancellation, so the largest
    operator sum is excluded from the total and added back for every other operator.
    """
    offers = markets.offers(["operator_name"], also=score_totals())
    sums = materialize(
        markets.within_window(slot_windows, offers)
        .groupBy(*_WINDOW_KEY, "operator_name")
        .agg(
            expr("coalesce(sum(score_sum), 0) AS its_sum"),
            F.sum("scored").alias("its_scored"),
        )
    )
    salt = SaltSpec(find_hot_keys(sums, _WINDOW_KEY), ["operator_name"])
    totals = {
        "largest": F.max(struct(F.abs("its_sum"), "operator_name", "its_sum")),
        "all_scored": F.sum("its_scored"),
    }
    sums = materialize(with_group_totals(sums, _WINDOW_KEY, totals, salt))
    is_largest = "operator_name <=> largest.operator_name"
    remaining_total = {"rest": expr(f"sum(if({is_largest}, 0, its_sum))")}
    peer_sum = expr(f"if({is_largest}, rest, rest - its_sum + largest.its_sum)")
    return with_group_totals(sums, _WINDOW_KEY, remaining_total, salt).select(
        *_WINDOW_KEY,
        "operator_name",
        mean_score(peer_sum, expr("all_scored - its_scored")),
    )


def _with_price_at_rank(lookups: DataFrame, ranking: DataFrame) -> DataFrame:
    """Look up the price at each ``place`` by counting the rank ranges starting at or before it."""
    range_starts = ranking.selectExpr(*_WINDOW_KEY, "all_below AS place")
    combined = materialize(range_starts.unionByName(lookups, allowMissingColumns=True))
    cumulative = with_running_totals(
        combined,
        _WINDOW_KEY,
        ["place", "nth", "operator_name"],
        {"starts": isnull("nth").cast("int")},
        find_hot_keys(combined, _WINDOW_KEY),
    )
    ranked_lookups = cumulative.filter("nth IS NOT NULL").withColumnRenamed(
        "running_starts", "rung"
    )
    return ranked_lookups.join(ranking, [*_WINDOW_KEY, "rung"])
