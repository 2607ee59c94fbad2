"""Stage 3: find the peers of every own listing and benchmark it against them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from farefence.config import PricingConfig
from farefence.functions import flags
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.relational import alias_columns
from farefence.operators.skew import SaltSpec
from farefence.stages.markets import SLOT_KEY, Markets

CONTEXT_COLUMNS = ("available_seats", "days_to_departure", "dtd_bucket")
PEER_QUARTILES = {
    "peer_q1_price": 0.25,
    "peer_median_price": 0.5,
    "peer_q3_price": 0.75,
}

_OWN_LISTING_COLUMNS = (
    "listing_id",
    "route_number",
    "doj",
    "date_of_extraction",
    "day_type",
    "bus_category",
    "departure_time",
    "price AS own_price",
    "bus_score AS own_bus_score",
    "total_ratings AS own_rating",
    "occupancy_pct",
    "srp_rank_num",
)
_BENCHMARK_EXPRS = (
    "coalesce(peer_count, 0) AS peer_count",
    "peer_median_price",
    "peer_q1_price",
    "peer_q3_price",
    "peer_min_price",
    "peer_max_price",
    "peer_avg_bus_score",
    "window_used_mins",
)
PAIR_COLUMNS = (
    "own_listing_id",
    "competitor_listing_id",
    "route_number",
    "doj",
    "date_of_extraction",
    "day_type",
    "bus_category",
    "own_departure",
    "competitor_departure",
    "departure_gap_mins",
    "window_used_mins",
    "competitor_price",
    "competitor_bus_score",
    "competitor_rating",
    "competitor_operator",
    "operator_size",
    "same_rating_band",
    "same_review_tier",
    "soft_score",
    "peer_group_size",
    "confidence",
)


class NoCandidatesError(RuntimeError):
    """Raised when no own listing shares a market with a competitor."""


def require_candidates(markets: Markets) -> None:
    """Raise if there are no peer candidates, which usually means a misspelt operator name."""
    if markets.slots().filter("candidates > 0").isEmpty():
        raise NoCandidatesError(
            f"No listing of {markets.config.our_operator!r} shares a market with a competitor"
        )


def _confidence(count_col: str, config: PricingConfig) -> Column:
    return flags.confidence(
        col(count_col), config.high_confidence_peers, config.min_peer_group
    )


def score_totals() -> list[Column]:
    """Return aggregate expressions for the sum and count of bus scores."""
    return [expr("sum(bus_score) AS score_sum"), expr("count(bus_score) AS scored")]


def scored_offers(markets: Markets, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate competitor offers by price and ``group_cols``, with their ``score_totals``."""
    return markets.offers(["price", *group_cols], also=score_totals())


def mean_score(total: Column, count: Column) -> Column:
    """Return the mean peer score, rounded to remove floating-point noise from summation order."""
    return F.round(try_divide(total, count), 12).alias("peer_avg_bus_score")


def mean_peer_score() -> Column:
    """Return an aggregate expression for the ``mean_score`` of scored offers."""
    return mean_score(F.sum("score_sum"), F.sum("scored"))


def benchmark_listings(
    markets: Markets,
    passthrough_cols: Sequence[str] = (),
    *,
    own_columns: Sequence[str] = (),
    peer_columns: Sequence[str] = (),
    peer_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per own listing with its peer price quartiles, mean score and confidence.

    ``passthrough_cols`` lists extra own listing columns to keep. ``peer_measures`` are extra
    aggregates over the peers, which may reference ``own_columns``, ``peer_columns`` and ``weight``.
    """
    config = markets.config
    measures = peer_measures or {}
    slot_key = [*SLOT_KEY, *own_columns]
    slot_stats = exact_quantiles(
        markets.within_window(
            markets.slots(own_columns), scored_offers(markets, peer_columns)
        ),
        [*slot_key, "window_used_mins", "peer_count"],
        "price",
        {"peer_min_price": 0.0, **PEER_QUARTILES, "peer_max_price": 1.0},
        weight="weight",
        also=[mean_peer_score(), *alias_columns(measures)],
        hot=markets.many_competitors,
    )
    context_cols = CONTEXT_COLUMNS if config.carry_context else ()
    return (
        markets.onto_own(slot_stats, slot_key)
        .selectExpr(
            *_OWN_LISTING_COLUMNS,
            *context_cols,
            *passthrough_cols,
            *_BENCHMARK_EXPRS,
            *measures,
        )
        .withColumn("confidence", _confidence("peer_count", config))
    )


def with_peer_counts(markets: Markets) -> DataFrame:
    """Return own listings with their slot's counts and departure window."""
    # A struct makes the join null-safe, so unparseable departure times still match their slot.
    departure = struct("minute")
    keyed_markets = replace(
        markets, listings=markets.listings.withColumn("departure", departure)
    )
    slots = markets.slots().withColumn("departure", departure).drop("minute")
    return keyed_markets.onto_own(slots, ["market", "departure"]).drop("departure")


def select_own_pair_side(markets: Markets) -> DataFrame:
    """Select the own listing side of the peer join, including each listing's peer group size."""
    return with_peer_counts(markets).selectExpr(
        *SLOT_KEY,
        "listing_id AS own_listing_id",
        "day_type",
        "departure_time AS own_departure",
        "rating_band AS own_rating_band",
        "review_tier AS own_review_tier",
        "window_used_mins",
        "peer_count AS peer_group_size",
    )


def pair_with_peers(markets: Markets, own_df: DataFrame | None = None) -> DataFrame:
    """Return one row per (own listing, peer) pair. The listings must have ``operator_size``.

    Pass a subset of ``select_own_pair_side`` as ``own_df`` to pair only those rows.
    """
    own_df = select_own_pair_side(markets) if own_df is None else own_df
    competitor_df = markets.competitors.selectExpr(
        *SLOT_KEY,
        "listing_id AS competitor_listing_id",
        "departure_time AS competitor_departure",
        "price AS competitor_price",
        "bus_score AS competitor_bus_score",
        "total_ratings AS competitor_rating",
        "operator_name AS competitor_operator",
        "operator_size",
        "rating_band",
        "review_tier",
    )
    same_band = col("own_rating_band") == col("rating_band")
    same_tier = col("own_review_tier") == col("review_tier")
    return (
        markets.within_window(
            own_df, competitor_df, SaltSpec(markets.many_own, ["own_listing_id"])
        )
        .select("*", "market.*")
        .withColumns(
            {
                "departure_gap_mins": col("gap").cast("int"),
                "same_rating_band": same_band,
                "same_review_tier": same_tier,
                "soft_score": flags.soft_score(same_band, same_tier),
                "confidence": _confidence("peer_group_size", markets.config),
            }
        )
        .selectExpr(*PAIR_COLUMNS)
    )
