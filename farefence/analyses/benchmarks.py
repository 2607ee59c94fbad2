"""Alternative peer selection and weighting strategies for benchmarking own prices."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    expr,
    least,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import features, flags
from farefence.functions.numeric import COMPARISON_DECIMALS, round_for_comparison, ratio
from farefence.operators.ordering import with_running_totals
from farefence.operators.quantiles import exact_quantiles, ranked_quantile
from farefence.operators.range_medians import range_medians
from farefence.operators.skew import find_hot_keys
from farefence.schema import SNAPSHOT
from farefence.sources.workspace import materialize
from farefence.stages.flags import with_flags
from farefence.stages.markets import SLOT_KEY, Markets
from farefence.stages.peers import benchmark_listings

MINUTES_PER_DAY = 1440
_SIMILARITY_COLUMNS = ("rating_band", "review_tier")
# Approximate maximum fan-out (offers per own rating) for a market to be joined directly.
_OFFERS_PER_RATING = 200
_RESULT_COLUMNS = ("window_used_mins", "peer_median_price", "confidence", "final_flag")


def compare_fences(
    benchmarks: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compare flags from the quartile-anchored (Tukey) fence and the median-anchored fence."""
    by_median = with_flags(benchmarks, replace(config, fence_anchor="median"))
    by_quartiles = with_flags(
        by_median.withColumnRenamed("final_flag", "median_fence_flag"),
        replace(config, fence_anchor="quartiles"),
    )
    return by_quartiles.selectExpr(
        "listing_id",
        "iqr_lower_bound AS lower_bound",
        "iqr_upper_bound AS upper_bound",
        "stage1_flag",
        "final_flag",
        "median_fence_flag",
        "final_flag <> median_fence_flag AS flag_differs",
    )


def _group_peers_by_similarity(markets: Markets) -> DataFrame:
    """Join each (slot, rating band, review tier) to in-window offers and score their similarity."""
    offers = markets.offers(["price", *_SIMILARITY_COLUMNS]).withColumnsRenamed(
        {"rating_band": "peer_band", "review_tier": "peer_tier"}
    )
    score = flags.soft_score(
        expr("rating_band = peer_band"), expr("review_tier = peer_tier")
    )
    return markets.within_window(
        markets.slots(by=_SIMILARITY_COLUMNS), offers
    ).withColumn("score", score)


def filter_by_similarity(markets: Markets) -> DataFrame:
    """Evaluate each soft score as a minimum similarity threshold for each own listing.

    Returns the peer count at that score, plus the peer count and median price at or above it.
    """
    group_keys = [*SLOT_KEY, *_SIMILARITY_COLUMNS, "soft_score"]
    slot_stats = exact_quantiles(
        _group_peers_by_similarity(markets).selectExpr(
            "*", "explode(sequence(0, score)) AS soft_score"
        ),
        group_keys,
        "price",
        {"kept_median_price": 0.5},
        weight="weight",
        also=[
            expr("sum(if(score = soft_score, weight, 0)) AS peers"),
            F.sum("weight").alias("kept_peers"),
        ],
        hot=markets.many_competitors,
    )
    score_levels = markets.own.withColumn("soft_score", explode(lit([0, 1, 2])))
    return (
        replace(markets, listings=score_levels)
        .onto_own(slot_stats, group_keys)
        .select("listing_id", "soft_score", "peers", "kept_peers", "kept_median_price")
        .fillna(0, ["peers", "kept_peers"])
    )


def weight_by_similarity(markets: Markets) -> DataFrame:
    """Compute benchmarks weighting peers by 1 plus their rating band and review tier matches."""
    slot_key = [*SLOT_KEY, *_SIMILARITY_COLUMNS]
    score = col("score")
    prices = _group_peers_by_similarity(markets).select(
        *slot_key,
        "price",
        (col("weight") * (1 + score)).alias("weight"),
        when(score == 2, col("weight")).otherwise(0).alias("close"),
    )
    weights = {"weight": col("weight"), "close": col("close")}
    if markets.crowded:
        # Pre-aggregating by price needs a hash table of the pairs; only worth it before a shuffle.
        prices = prices.groupBy(*slot_key, "price").agg(
            *(F.sum(name).alias(name) for name in weights)
        )
    cumulative = with_running_totals(
        prices, slot_key, ["price"], weights, markets.many_competitors
    )
    close_ranks = col("running_close"), col("total_close")
    slot_stats = cumulative.groupBy(*slot_key).agg(
        F.sum("weight").alias("total_weight"),
        expr("sum(weight * price) / sum(weight) AS weighted_mean_price"),
        expr(
            "min(if(2 * running_weight >= total_weight, price, NULL)) AS weighted_median_price"
        ),
        F.sum("close").alias("close_peers"),
        ranked_quantile(col("price"), *close_ranks, 0.5).alias("close_median_price"),
    )
    return markets.onto_own(slot_stats, slot_key).selectExpr(
        "listing_id",
        "coalesce(total_weight, 0) AS total_weight",
        "weighted_mean_price",
        "weighted_median_price",
        "coalesce(close_peers, 0) AS close_peers",
        "close_median_price",
    )


def restrict_to_similar_ratings(markets: Markets) -> DataFrame:
    """Benchmark each own listing against peers within ``rating_band_width`` stars of its rating.

    Each distinct own rating in a slot is joined to the slot's offers. That join would be quadratic
    in markets with many distinct ratings, so those use range median queries instead.
    """
    # Wrap the rating in a struct to make the join key null-safe.
    listings = markets.listings.withColumn("own", struct("total_ratings"))
    markets, slot_key = replace(markets, listings=listings), [*SLOT_KEY, "own"]
    hot_keys = find_hot_keys(
        markets.own.select(*slot_key).distinct(), ["market"], _OFFERS_PER_RATING
    )
    regular, skewed = (
        replace(markets, listings=subset) for subset in hot_keys.split(listings)
    )
    slot_stats = _similar_medians_by_join(regular)
    if hot_keys:
        slot_stats = slot_stats.unionByName(_similar_medians_by_search(skewed))
    median = col("similar_median_price")
    return markets.onto_own(slot_stats, slot_key).select(
        "listing_id",
        col("price").alias("own_price"),
        expr("coalesce(peer_count, 0) AS peer_count"),
        expr("coalesce(similar_peers, 0) AS similar_peers"),
        median,
        round_for_comparison(ratio(100 * (col("price") - median), median)).alias(
            "similar_deviation_pct"
        ),
    )


def _similar_medians_by_join(markets: Markets) -> DataFrame:
    rating_diff = round_for_comparison(expr("abs(own.total_ratings - total_ratings)"))
    peers = markets.within_window(
        markets.slots(by=["own"]), markets.offers(["price", "total_ratings"])
    ).withColumn(
        "price", when(rating_diff <= markets.config.rating_band_width, col("price"))
    )
    return exact_quantiles(
        peers,
        [*SLOT_KEY, "own", "peer_count"],
        "price",
        {"similar_median_price": 0.5},
        weight="weight",
        also=[expr("sum(if(price IS NULL, 0, weight)) AS similar_peers")],
        hot=markets.many_competitors,
    )


def _similar_medians_by_search(markets: Markets) -> DataFrame:
    group_key = struct(*SLOT_KEY).alias("group")
    slots = materialize(markets.slots())
    offers = markets.offers(["price", "total_ratings"]).filter(
        "total_ratings IS NOT NULL"
    )
    points = (
        markets.within_window(slots, offers)
        .groupBy(
            group_key, col("total_ratings").alias("x"), col("price").alias("value")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    ratings = materialize(
        markets.onto_own(slots).select(group_key, "own", "peer_count").distinct()
    )
    # Largest rating difference that still rounds to the band width.
    tolerance = markets.config.rating_band_width + 0.5 * 10**-COMPARISON_DECIMALS
    rating = col("own.total_ratings")
    ranges = ratings.filter(rating.isNotNull()).select(
        "group",
        "own",
        (rating - tolerance).alias("low"),
        (rating + tolerance).alias("high"),
    )
    medians = range_medians(points, ranges.withColumnRenamed("own", "name"))
    medians = medians.toDF("group", "own", "similar_peers", "similar_median_price")
    return ratings.join(medians, ["group", "own"], "left").selectExpr(
        "group.*", "* EXCEPT (group)"
    )


def flag_lowest_fares(
    featured: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Flag listings based on their lowest available fare, including discounts."""
    config = replace(config, price_column="entry_price")
    entry_price = expr(
        "if(discounted_min_price > 0, discounted_min_price, fare_min_price)"
    )
    markets = Markets.of(featured.withColumn("entry_price", entry_price), config)
    return with_flags(benchmark_listings(markets), config).selectExpr(
        "listing_id",
        "own_price AS entry_price",
        "peer_count",
        "window_used_mins",
        "peer_median_price",
        "price_deviation_pct",
        "final_flag",
    )


def match_across_midnight(
    featured: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Flag listings using absolute departure times, so 23:30 can match 00:30 on the next day."""
    timestamped = featured.withColumn(
        "day", unix_date(to_date("doj")).cast("bigint")
    ).withColumn("departs_at", col("day") * MINUTES_PER_DAY + col("departure_mins"))
    markets = Markets.of(
        timestamped.withColumn("peer_day", col("day")),
        config,
        key=("route_number", SNAPSHOT, "bus_category"),
        minute="departs_at",
    )
    benchmarks = benchmark_listings(
        replace(markets, banded=True),
        own_columns=["day"],
        peer_columns=["peer_day"],
        peer_measures={"other_date_peers": expr("sum(if(peer_day = day, 0, weight))")},
    )
    return with_flags(benchmarks, config).selectExpr(
        "listing_id",
        "peer_count",
        "coalesce(other_date_peers, 0) AS other_date_peers",
        *_RESULT_COLUMNS,
    )


def match_nearby_dates(
    featured: DataFrame, config: PricingConfig = DEFAULTS, days: int = 3
) -> DataFrame:
    """Flag listings against competitors with the same day type up to ``days`` journey days away.

    Competitor rows are replicated to the markets of nearby dates, which keeps the join an
    equi-join.
    """
    day_offsets = when(col("is_own"), lit([0])).otherwise(
        lit(list(range(-days, days + 1)))
    )
    replicated = (
        featured.withColumn("shift", explode(day_offsets))
        .withColumn("market_date", date_add("doj", "shift"))
        .filter(
            features.day_type(col("market_date"), config.weekend_days)
            == col("day_type")
        )
    )
    markets = Markets.of(
        replicated, config, ("route_number", "market_date", SNAPSHOT, "bus_category")
    )
    date_count_sql = " + ".join(
        f"max(bigint(shift = {shift}))" for shift in range(-days, days + 1)
    )
    benchmarks = benchmark_listings(
        markets,
        peer_columns=["shift"],
        peer_measures={"peer_dates": expr(date_count_sql)},
    )
    return with_flags(benchmarks, config).selectExpr(
        "listing_id",
        "peer_count",
        "coalesce(peer_dates, 0) AS peer_dates",
        *_RESULT_COLUMNS,
    )


def expand_peer_windows(markets: Markets, step_mins: int = 60) -> DataFrame:
    """Widen each window in ``step_mins`` increments until it has enough peers or spans the day.

    The width is computed directly from the gap to the farthest required peer, without iterating.
    """
    config = markets.config
    base_window = config.departure_window_mins
    min_peers = max(config.min_peer_group, 1)
    max_steps = max(-((base_window - MINUTES_PER_DAY) // step_mins), 0)
    extra_mins = col("reach") - base_window
    steps = when(extra_mins <= 0, 0).otherwise(ceil(extra_mins / step_mins))
    slots = _gap_to_kth_nearest(markets, min_peers).select(
        *SLOT_KEY,
        (base_window + step_mins * least(steps, lit(max_steps))).alias(
            "window_used_mins"
        ),
    )
    slot_stats = exact_quantiles(
        markets.within_window(slots, markets.offers(["price"])),
        [*SLOT_KEY, "window_used_mins"],
        "price",
        {"peer_median_price": 0.5},
        weight="weight",
        also=[F.sum("weight").alias("peer_count")],
        hot=markets.many_competitors,
    )
    window_mins = coalesce("window_used_mins", lit(base_window + step_mins * max_steps))
    peer_count = coalesce("peer_count", lit(0))
    return markets.onto_own(slot_stats).select(
        "listing_id",
        window_mins.cast("int").alias("window_mins"),
        ((window_mins - base_window) / step_mins).cast("int").alias("widenings"),
        (peer_count >= min_peers).alias("enough_peers"),
        peer_count.alias("peer_count"),
        "peer_median_price",
    )


def _gap_to_kth_nearest(markets: Markets, k: int) -> DataFrame:
    """Return each slot's time gap to its ``k``-th nearest competitor, or null if there are fewer.

    Only the ``k`` preceding and ``k`` following competitors in departure order need to be checked.
    """
    minutes = markets.per_minute(
        markets.listings.filter("minute IS NOT NULL AND (is_own OR price IS NOT NULL)"),
        [],
        expr("array_repeat(true, int(bool_or(is_own))) AS ours"),
        expr(f"array_repeat(false, int(least(count_if(NOT is_own), {k}))) AS theirs"),
    )
    timetable = minutes.select(
        *SLOT_KEY, explode(concat("ours", "theirs")).alias("is_slot")
    )
    market_window = Window.partitionBy("market").orderBy("minute", "is_slot")
    peer_minutes = [
        expr(f"{window_fn}(if(is_slot, NULL, minute), {offset}) IGNORE NULLS").over(
            market_window
        )
        for window_fn in ("lag", "lead")
        for offset in range(1, k + 1)
    ]
    gaps = array_sort(
        array(*(F.abs(peer_minute - col("minute")) for peer_minute in peer_minutes))
    )
    return timetable.withColumn("reach", gaps[k - 1]).filter("is_slot")
