"""Reports for the pricing team: headline metrics, work lists and supporting detail."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    xxhash64,
)

from farefence.functions.flags import ACTIONABLE_FLAGS
from farefence.functions.numeric import round_for_comparison
from farefence.functions.urgency import report_order
from farefence.operators.ordering import (
    get_top_n,
    with_global_row_number,
    with_running_totals,
)
from farefence.operators.profiling import count_values
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.skew import SaltSpec, find_hot_keys, salted_join
from farefence.sources.workspace import materialize
from farefence.stages.markets import SLOT_KEY, Markets
from farefence.stages.peers import select_own_pair_side, pair_with_peers
from farefence.stages.urgency import priority_order, score_markets, summary_metrics

PEER_DETAIL_ROWS = 5000

# Columns of the main report table, mapped to their display titles.
REPORT_TITLES = {
    "route_number": "Route",
    "doj": "Journey date",
    "day_type": "Day type",
    "bus_category": "Coach category",
    "departure_time": "Departure",
    "own_price": "Our price",
    "peer_median_price": "Peer median",
    "peer_q1_price": "Peer lower quartile",
    "peer_q3_price": "Peer upper quartile",
    "iqr_lower_bound": "Lower bound",
    "iqr_upper_bound": "Upper bound",
    "price_deviation_abs": "Deviation",
    "deviation_fraction": "Relative deviation",
    "stage1_flag": "Price flag",
    "quality_adjustment": "Quality adjustment",
    "final_flag": "Final flag",
    "urgency_label": "Urgency",
    "urgency_action": "Advice",
    "confidence": "Confidence",
    "peer_count": "Peers",
    "window_used_mins": "Window in minutes",
    "own_bus_score": "Our bus score",
    "peer_avg_bus_score": "Peer bus score",
    "score_diff": "Score difference",
    "occupancy_pct": "Occupancy",
    "srp_rank_num": "Search rank",
    "revenue_impact_est": "Revenue at stake",
}

_PEER_DETAIL = (
    "own_listing_id",
    "competitor_listing_id",
    "sample_position",
    "route_number",
    "doj",
    "bus_category",
    "own_departure",
    "competitor_departure",
    "departure_gap_mins",
    "competitor_price",
    "competitor_bus_score",
    "competitor_operator",
    "operator_size",
    "same_rating_band",
    "same_review_tier",
    "soft_score",
    "peer_group_size",
    "confidence",
    "window_used_mins",
)
_HEADLINE_METRICS = (
    "total_listings",
    "urgent",
    "monitor",
    "opportunity",
    "investigate",
    "total_revenue_impact",
    "avg_price_deviation_pct",
)


def filter_actionable(scored: DataFrame) -> DataFrame:
    """Return listings priced outside the IQR bounds, including those justified by quality."""
    return scored.filter(col("final_flag").isin(*ACTIONABLE_FLAGS))


def compute_headline_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the report's key metrics and our overall price position."""
    stance = "decode(signum(avg_price_deviation_pct), -1, 'cheaper', 1, 'dearer', 0, 'level')"
    return scored.agg(
        *summary_metrics(*_HEADLINE_METRICS),
        count_distinct("route_number").alias("routes"),
        count_distinct("doj").alias("journey_dates"),
        count_distinct("date_of_extraction").alias("snapshots"),
    ).withColumn("market_stance", expr(stance))


def count_labels(scored: DataFrame, legend: DataFrame) -> DataFrame:
    """Count listings per flag and urgency label and join the legend. Unused labels count as 0."""
    labels = {"flag": col("final_flag"), "urgency": col("urgency_label")}
    counts = materialize(
        count_values(scored, labels).toDF("label_kind", "label_name", "listings")
    )
    total = counts.filter("label_kind = 'flag'").select(F.sum("listings")).scalar()
    return (
        legend.join(counts, ["label_kind", "label_name"], "full")
        .fillna(0, ["listings"])
        .withColumn("listing_share", col("listings") / total)
    )


def build_report_table(scored: DataFrame) -> DataFrame:
    """Build the main report table from materialized scored listings, ranked by urgency."""
    order = [
        report_order(col("urgency_label")),
        -col("revenue_impact_est"),
        "listing_id",
    ]
    return (
        with_global_row_number(scored, order, "report_position")
        .withColumn("deviation_fraction", col("price_deviation_pct") / 100)
        .selectExpr("listing_id", "report_position", *REPORT_TITLES)
    )


def get_detail_pairs(pairs: DataFrame, limit: int = PEER_DETAIL_ROWS) -> DataFrame:
    """Return the first ``limit`` pairs for the detail page, by own listing and departure gap."""
    order = ["own_listing_id", "departure_gap_mins", "competitor_listing_id"]
    return get_top_n(pairs, order, limit, "sample_position").selectExpr(*_PEER_DETAIL)


def build_detail_pairs_from_markets(
    markets: Markets, limit: int = PEER_DETAIL_ROWS
) -> DataFrame:
    """Compute ``get_detail_pairs``, generating pairs only for the listings on the detail page."""
    matched = select_own_pair_side(markets).filter("peer_group_size > 0")
    candidates = materialize(matched.orderBy("own_listing_id").limit(limit))
    group_sizes = sorted(
        candidates.select("own_listing_id", "peer_group_size").collect()
    )
    running_counts = itertools.accumulate(size for _, size in group_sizes)
    selected = candidates.orderBy("own_listing_id").limit(
        1 + sum(n < limit for n in running_counts)
    )
    return get_detail_pairs(pair_with_peers(markets, selected), limit)


def build_work_lists(scored: DataFrame) -> DataFrame:
    """Rank each route's mispriced listings by priority, with a running total of revenue impact."""
    columns = ("final_flag", "urgency_label", "urgency_score", "revenue_impact_est")
    actionable = materialize(
        filter_actionable(scored).select(
            "listing_id", "route_number", "confidence", *columns
        )
    )
    amounts = {"listings": lit(1), "impact": col("revenue_impact_est")}
    keys = ["route_number"]
    ranked = with_running_totals(
        actionable, keys, priority_order(), amounts, find_hot_keys(actionable, keys)
    )
    return ranked.selectExpr(
        "listing_id",
        "route_number",
        "running_listings AS route_rank",
        *columns,
        "running_impact",
        "confidence = 'Low' AS needs_verification",
    )


def score_routes(scored: DataFrame) -> DataFrame:
    """Rank routes by revenue impact, with their flag rates and median price deviation."""
    columns = ("final_flag", "urgency_label", "price_deviation_pct", "occupancy_pct")
    routes = exact_quantiles(
        materialize(scored.select("route_number", "revenue_impact_est", *columns)),
        ["route_number"],
        "price_deviation_pct",
        {"median_deviation_pct": 0.5},
        also=[
            count("*").alias("listings"),
            expr("count_if(final_flag <> 'NO_DATA') AS judged"),
            *summary_metrics(
                "overpriced", "quality_justified", "underpriced", "urgent"
            ),
            avg("occupancy_pct").alias("avg_occupancy"),
            F.sum("revenue_impact_est").alias("revenue_impact"),
        ],
    )
    order = [-col("revenue_impact"), "route_number"]
    return with_global_row_number(materialize(routes), order, "impact_rank").selectExpr(
        "route_number",
        "impact_rank",
        "listings",
        "judged",
        "overpriced",
        "quality_justified",
        "underpriced",
        "urgent",
        "try_divide(overpriced + quality_justified + underpriced, judged) AS flagged_share",
        "median_deviation_pct",
        "avg_occupancy",
        "revenue_impact",
    )


def diagnose_slow_sellers(markets: Markets) -> DataFrame:
    """Check underpriced, low-occupancy listings for poor search rank, quality or timing."""
    config = markets.config
    occupancy_aggs = [
        expr("sum(occupancy_pct) AS sold"),
        expr("count(occupancy_pct) AS known"),
    ]
    peer_stats = exact_quantiles(
        markets.within_window(
            markets.slots(), markets.offers(["srp_rank_num"], also=occupancy_aggs)
        ),
        SLOT_KEY,
        "srp_rank_num",
        {"peer_median_rank": 0.5},
        weight="weight",
        also=[
            round_for_comparison(expr("try_divide(sum(sold), sum(known))")).alias(
                "peer_avg_occupancy"
            )
        ],
        hot=markets.many_competitors,
    )
    slow_sellers = score_markets(markets, carry=SLOT_KEY).filter(
        "urgency_label = 'INVESTIGATE'"
    )
    return salted_join(
        slow_sellers, peer_stats, SLOT_KEY, SaltSpec(markets.many_own, ["listing_id"])
    ).select(
        "listing_id",
        "srp_rank_num",
        "peer_median_rank",
        "score_diff",
        "occupancy_pct",
        "peer_avg_occupancy",
        (col("srp_rank_num") > col("peer_median_rank")).alias("poor_rank"),
        (col("score_diff") < -config.quality_score_threshold).alias("poor_quality"),
        (col("peer_avg_occupancy") < config.occupancy_low).alias("weak_timing"),
    )


def sample_for_verification(
    scored: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample low-confidence flagged listings, stratified by route and flag, with sampling weights.

    Rows are selected by a hash of the seed and listing ID, so the sample does not depend on
    partitioning or row order.
    """
    stratum_key = ["route_number", "final_flag"]
    columns = ["listing_id", *stratum_key, "own_price", "peer_count"]
    eligible = materialize(
        filter_actionable(scored).filter("confidence = 'Low'").select(*columns)
    )
    sizes = eligible.groupBy(*stratum_key).agg(count("*").alias("stratum_size"))
    # Spark also applies the row_number limit before the shuffle, so large strata don't cause skew.
    window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "listing_id"), "listing_id"
    )
    sampled = eligible.withColumn("lot", row_number().over(window)).filter(
        col("lot") <= per_stratum
    )
    weight = f"stratum_size / least(stratum_size, {per_stratum}) AS sample_weight"
    return sampled.join(sizes, stratum_key).selectExpr(*columns, "stratum_size", weight)
