"""Peer matching diagnostics and competitor analysis, computed without generating listing pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    isnull,
    last,
    row_number,
    when,
)

from farefence.functions.features import RATING_BANDS, REVIEW_TIERS
from farefence.functions.numeric import ratio
from farefence.operators.ordering import with_running_totals
from farefence.operators.skew import SaltSpec, salted_join
from farefence.stages.markets import SLOT_KEY, Markets
from farefence.stages.peers import with_peer_counts

# Nullable pair table columns, mapped to their source listing columns.
_OWN_COLUMNS = {
    "own_listing_id": "listing_id",
    **{
        name: name for name in ("route_number", "doj", "date_of_extraction", "day_type")
    },
}
_PEER_COLUMNS = {
    "competitor_listing_id": "listing_id",
    "competitor_bus_score": "bus_score",
    "competitor_rating": "total_ratings",
    "competitor_operator": "operator_name",
    "operator_size": "operator_size",
}


def build_match_funnel(markets: Markets) -> DataFrame:
    """Count the pairs remaining after each matching step and the unmatched listings, per route."""
    config = markets.config
    strict_mins = config.departure_window_mins
    relaxed_mins = config.departure_window_relaxed_mins
    per_own_listing = {
        "candidate_pairs": "candidates",
        f"pairs_within_{strict_mins}": "within_tight",
        f"pairs_within_{relaxed_mins}": "within_wide",
        "peer_pairs": "peer_count",
        "relaxed_listings": f"int(within_tight < {config.min_peer_group})",
        "unmatched_listings": "int(peer_count = 0)",
    }
    totals = (
        expr(f"sum(own_listings * {n})").alias(name)
        for name, n in per_own_listing.items()
    )
    funnel_counts = markets.slots().groupBy("market.route_number").agg(*totals)
    listing_counts = markets.listings.groupBy("route_number").agg(
        expr("count_if(is_own) AS own_listings"),
        expr("count_if(NOT is_own) AS competitor_listings"),
    )
    return listing_counts.join(funnel_counts, "route_number", "left").fillna(0)


def explain_sparse_peer_groups(markets: Markets) -> DataFrame:
    """Return own listings that needed the relaxed departure window, with the match outcome."""
    config = markets.config
    outcome = (
        when(isnull("minute"), "no_departure_time")
        .when(col("candidates") == 0, "no_candidates")
        .when(col("within_wide") == 0, "none_in_window")
        .when(col("within_wide") < config.min_peer_group, "still_thin")
        .otherwise("rescued")
    )
    sparse = with_peer_counts(markets).filter(
        col("within_tight") < config.min_peer_group
    )
    return sparse.select(
        "listing_id",
        "route_number",
        "bus_category",
        "candidates",
        col("within_tight").alias(f"within_{config.departure_window_mins}"),
        col("within_wide").alias(f"within_{config.departure_window_relaxed_mins}"),
        outcome.alias("outcome"),
    )


def find_unmatched(markets: Markets) -> DataFrame:
    """Return own listings with no peers, whose fares therefore cannot be evaluated."""
    unmatched = with_peer_counts(markets).filter("peer_count = 0")
    return unmatched.selectExpr(
        "listing_id", "market.*", "departure_time", "price AS own_price"
    )


def count_pair_nulls(markets: Markets) -> DataFrame:
    """Compute ``null_rows`` and ``filled_rows`` per pair table column without building the table."""

    def count_nulls(columns: dict[str, str], side: str) -> list[Column]:
        return [
            expr(f"count_if({side} AND {c} IS NULL) AS {name}")
            for name, c in columns.items()
        ]

    slots = markets.slots(also=count_nulls(_OWN_COLUMNS, "is_own"))
    offers = markets.offers([], also=count_nulls(_PEER_COLUMNS, "NOT is_own"))
    totals = markets.within_window(slots, offers).selectExpr(
        "sum(own_listings * weight) AS pairs",
        *(f"sum({name} * weight) AS {name}" for name in _OWN_COLUMNS),
        *(f"sum(own_listings * {name}) AS {name}" for name in _PEER_COLUMNS),
    )
    counts = totals.unpivot("pairs", None, "column_name", "null_rows")
    return counts.withColumn("filled_rows", expr("pairs - null_rows"))


def _own_listings_by(column: str, values: Sequence[str]) -> Column:
    counts = ", ".join(
        f"'{value}', count_if(is_own AND {column} = '{value}')" for value in values
    )
    return expr(f"map({counts}) AS own_by_{column}")


def get_top_competitors(markets: Markets, limit: int = 5) -> DataFrame:
    """Return each route's most frequently matched competitors and how often they undercut us.

    Own and peer prices are unioned and sorted in descending order within each slot. The running
    count of own listings at a peer's row is then the number of listings that peer undercuts.
    """
    attributes = {"rating_band": RATING_BANDS, "review_tier": REVIEW_TIERS}
    slots = markets.slots(
        also=[_own_listings_by(*attribute) for attribute in attributes.items()]
    )
    offers = markets.offers(["operator_name", "price", *attributes])
    peer_prices = markets.within_window(slots, offers).selectExpr(
        *SLOT_KEY,
        "price",
        "0 AS ours",
        "operator_name AS competitor_operator",
        "weight",
        "own_listings",
        "own_by_rating_band[rating_band] + own_by_review_tier[review_tier] AS likenesses",
    )
    own_prices = markets.per_minute(markets.own, ["price"], count("*").alias("ours"))
    cumulative = with_running_totals(
        peer_prices.unionByName(own_prices, allowMissingColumns=True),
        SLOT_KEY,
        [-col("price"), "ours", "competitor_operator"],
        {"ours": col("ours")},
        markets.crowded,
    )
    per_slot = (
        cumulative.filter("ours = 0")
        .groupBy(*SLOT_KEY, "competitor_operator")
        .agg(
            F.max("own_listings").alias("faced"),
            expr("sum(weight * own_listings) AS pairs"),
            expr("sum(weight * running_ours) AS undercuts"),
            expr("sum(weight * likenesses) AS likenesses"),
        )
    )
    per_route = per_slot.groupBy("market.route_number", "competitor_operator").agg(
        F.sum("faced").alias("listings_faced"),
        F.sum("pairs").alias("pairs"),
        (F.sum("undercuts") / F.sum("pairs")).alias("undercut_share"),
        (F.sum("likenesses") / F.sum("pairs")).alias("avg_soft_score"),
    )
    # Spark also applies the row_number limit before the shuffle, so large routes don't cause skew.
    rank_window = Window.partitionBy("route_number").orderBy(
        desc("listings_faced"), desc("pairs"), "competitor_operator"
    )
    return per_route.select(
        "route_number",
        "competitor_operator",
        row_number().over(rank_window).alias("competitor_rank"),
        "listings_faced",
        "pairs",
        "undercut_share",
        "avg_soft_score",
    ).filter(col("competitor_rank") <= limit)


def compute_market_position(markets: Markets) -> DataFrame:
    """Return each own listing's market price percentile and nearest competitor by departure."""
    positions = salted_join(
        markets.onto_own(_nearest_competitors(markets)),
        _price_positions(markets),
        ["market", "price"],
        SaltSpec(markets.many_own, ["listing_id"]),
        how="left",
    )
    return positions.selectExpr(
        "listing_id",
        "candidates",
        "cheaper_candidates",
        "price_percentile",
        "nearest.listing_id AS nearest_listing_id",
        "int(nearest.gap) AS nearest_gap_mins",
        "nearest.price AS nearest_price",
    )


def _price_positions(markets: Markets) -> DataFrame:
    prices = (
        markets.laid_out(markets.listings.filter("price IS NOT NULL"))
        .groupBy("market", "price")
        .agg(expr("count_if(NOT is_own) AS rivals"), expr("bool_or(is_own) AS ours"))
    )
    tied_count = col("rivals")
    total_count = col("total_rivals")
    cheaper_count = col("running_rivals") - tied_count
    cumulative = with_running_totals(
        prices, ["market"], ["price"], {"rivals": tied_count}, markets.crowded
    )
    return cumulative.filter("ours").select(
        "market",
        "price",
        total_count.alias("candidates"),
        cheaper_count.alias("cheaper_candidates"),
        ratio(cheaper_count + tied_count / 2, total_count).alias("price_percentile"),
    )


def _nearest_competitors(markets: Markets) -> DataFrame:
    departures = markets.per_minute(
        markets.listings.filter("minute IS NOT NULL AND price IS NOT NULL"),
        [],
        expr("min(if(is_own, NULL, struct(price, listing_id, minute))) AS cheapest"),
        expr("bool_or(is_own) AS ours"),
    )

    def get_last_competitor(order: Column) -> Column:
        window = Window.partitionBy("market").orderBy(order)
        return last("cheapest", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def build_gap_expr(side: str) -> str:
        fields = f"abs({side}.minute - minute) AS gap, {side}.price, {side}.listing_id"
        return f"if({side} IS NULL, NULL, struct({fields}))"

    neighbours = {
        "earlier": get_last_competitor(asc("minute")),
        "later": get_last_competitor(desc("minute")),
    }
    nearest = (
        f"least({build_gap_expr('earlier')}, {build_gap_expr('later')}) AS nearest"
    )
    return (
        departures.withColumns(neighbours).filter("ours").selectExpr(*SLOT_KEY, nearest)
    )
