"""Stage 5: decide what is pressing, what it is worth and in which order to work."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import urgency
from farefence.operators.ordering import Order, with_global_row_number
from farefence.operators.relational import select_existing
from farefence.schema import MARKET_KEY
from farefence.stages.features import with_row_features
from farefence.stages.flags import with_flags
from farefence.stages.markets import Markets
from farefence.stages.peers import benchmark_listings

# The final table: column and type.
FINAL_FIELDS = {
    "listing_id": "bigint",
    "priority_rank": "bigint",
    "route_number": "string",
    "doj": "timestamp",
    "date_of_extraction": "timestamp",
    "day_type": "string",
    "bus_category": "string",
    "departure_time": "string",
    "own_price": "double",
    "own_bus_score": "double",
    "own_rating": "double",
    "occupancy_pct": "double",
    "srp_rank_num": "double",
    "peer_count": "bigint",
    "peer_median_price": "double",
    "peer_q1_price": "double",
    "peer_q3_price": "double",
    "peer_min_price": "double",
    "peer_max_price": "double",
    "peer_avg_bus_score": "double",
    "window_used_mins": "int",
    "confidence": "string",
    "iqr_lower_bound": "double",
    "iqr_upper_bound": "double",
    "price_deviation_abs": "double",
    "price_deviation_pct": "double",
    "stage1_flag": "string",
    "quality_adjustment": "string",
    "score_diff": "double",
    "final_flag": "string",
    "urgency_label": "string",
    "urgency_score": "int",
    "urgency_action": "string",
    "revenue_impact_est": "double",
    "days_to_departure": "int",
    "dtd_bucket": "string",
}

# The executive summary: metric and its aggregate over scored listings.
SUMMARY_METRICS = {
    "total_listings": "count(listing_id)",
    "urgent": "count_if(urgency_label = 'URGENT')",
    "high_priority": "count_if(urgency_label = 'HIGH')",
    "opportunity": "count_if(urgency_label = 'OPPORTUNITY')",
    "monitor": "count_if(urgency_label = 'MONITOR')",
    "investigate": "count_if(urgency_label = 'INVESTIGATE')",
    "investigate_early": "count_if(urgency_label = 'INVESTIGATE_EARLY')",
    "optimal": "count_if(urgency_label = 'OPTIMAL')",
    "overpriced": "count_if(final_flag = 'OVERPRICED')",
    "underpriced": "count_if(final_flag = 'UNDERPRICED')",
    "quality_justified": "count_if(final_flag = 'OVERPRICED_JUSTIFIED')",
    "avg_price_deviation_pct": "bround(avg(price_deviation_pct), 2)",
    "total_revenue_impact": "coalesce(sum(revenue_impact_est), 0)",
    "high_confidence": "count_if(confidence = 'High')",
    "low_confidence": "count_if(confidence = 'Low')",
}
SUMMARY_FIELDS = {
    name: "bigint" if aggregate.startswith("count") else "double"
    for name, aggregate in SUMMARY_METRICS.items()
}


@functools.cache
def _build_scoring_steps(
    config: PricingConfig, knows_seats: bool, knows_lead_time: bool
) -> tuple[dict[str, Column], ...]:
    flag = col("final_flag")
    label = col("urgency_label")
    seats = col("available_seats") if knows_seats else lit(1)
    lead_time = col("days_to_departure") if knows_lead_time else lit(None)
    return (
        {
            "urgency_label": urgency.urgency_label(
                flag, col("occupancy_pct"), lead_time, config
            )
        },
        {
            "urgency_score": urgency.urgency_score(label),
            "urgency_action": urgency.urgency_action(label),
            "revenue_impact_est": urgency.revenue_impact(
                flag, col("price_deviation_abs"), seats
            ),
        },
    )


def with_urgency(flagged: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Add the urgency label, score and advice, and the revenue at stake.

    Without ``available_seats`` the revenue is per seat, and without ``days_to_departure`` no
    listing counts as too early to tell.
    """
    columns = flagged.columns
    steps = _build_scoring_steps(
        config, "available_seats" in columns, "days_to_departure" in columns
    )
    return functools.reduce(DataFrame.withColumns, steps, flagged)


def score_markets(markets: Markets, carry: Sequence[str] = ()) -> DataFrame:
    """Benchmark, flag and score the own listings of ``markets``, without ranking them."""
    benchmarks = benchmark_listings(markets, carry)
    return with_urgency(with_flags(benchmarks, markets.config), markets.config)


def score_listings(
    validated: DataFrame,
    config: PricingConfig = DEFAULTS,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Take a stored table of validated listings through features, peers, flags and urgency.

    With ``scope``, say ``["drop_id"]``, peers must also agree in those columns, which prices many
    independent inputs in one plan. ``carry`` names further listing columns to pass on. The table's
    ``size``, if known, saves counting it.
    """
    featured = with_row_features(validated, config)
    markets = Markets.of(featured, config, [*scope, *MARKET_KEY], size=size)
    return score_markets(markets, [*scope, *carry])


def priority_order() -> Order:
    """Most urgent first, then most revenue at stake, then first scraped."""
    return [-col("urgency_score"), -col("revenue_impact_est"), "listing_id"]


def rank_by_priority(scored: DataFrame) -> DataFrame:
    """The final table in rank order, from scored listings that are cheap to read again."""
    return select_existing(
        with_global_row_number(scored, priority_order(), "priority_rank"), FINAL_FIELDS
    )


def summary_metrics(*names: str) -> list[Column]:
    """The named aggregates of the executive summary, or all of them."""
    return [
        expr(f"{SUMMARY_METRICS[name]} AS {name}") for name in names or SUMMARY_METRICS
    ]
