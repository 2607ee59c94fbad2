"""Scalability tests for skewed markets with too many pairs (a billion or more) to materialize."""

import pytest
from pyspark.sql.functions import expr, lit

from farefence.analyses.benchmarks import restrict_to_similar_ratings
from farefence.analyses.every_operator import flag_every_operator
from farefence.analyses.matching import count_pair_nulls, get_top_competitors
from farefence.catalog import JOBS
from farefence.definitions import sql_definitions
from farefence.models.trimming import trim_markets
from farefence.operators import skew
from farefence.stages.features import with_row_features
from farefence.stages.markets import Markets
from farefence.stages.peers import benchmark_listings
from tests.builders import BULK_LISTING_COUNT as SIZE
from tests.builders import make_bulk_listings, history, make_listing, ours
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def two_large_sides(spark) -> Markets:
    own_df = make_bulk_listings(spark, weighted_average_price="double(n)")
    competitor_df = make_bulk_listings(
        spark, weighted_average_price="double(n)", operator_name="'Rival'"
    )
    return Markets.of(own_df.unionByName(competitor_df))


def test_benchmarks_scale_to_large_market(two_large_sides):
    benchmarks_df = benchmark_listings(two_large_sides)
    counts_df = benchmarks_df.groupBy(
        "peer_count", "peer_q1_price", "peer_median_price"
    ).count()
    assert counts_df.collect() == [(SIZE, 12_501, 25_001, SIZE)]


def test_undercut_share_scales_to_large_market(two_large_sides):
    (competitor,) = get_top_competitors(two_large_sides).collect()
    assert competitor.pairs == SIZE**2
    assert competitor.undercut_share == pytest.approx((SIZE - 1) / 2 / SIZE, rel=1e-12)


def test_operator_flags_scale_to_many_operators(spark):
    listings_df = make_bulk_listings(
        spark, operator_name="string(n)", weighted_average_price="if(n = 1, 9d, 5d)"
    )
    operators_df = flag_every_operator(listings_df)
    counts_df = operators_df.groupBy(
        "overpriced", "peer_pairs", "avg_deviation_pct"
    ).count()
    assert sorted(counts_df.collect()) == [
        (0, SIZE - 1, 0, SIZE - 1),
        (1, SIZE - 1, 80, 1),
    ]


def test_similar_rating_benchmark_with_distinct_ratings_and_prices(spark):
    columns = {"weighted_average_price": "double(-n)", "total_ratings": "n / 10000"}
    listings_df = make_bulk_listings(spark, **columns).unionByName(
        make_bulk_listings(spark, **columns, operator_name="'Rival'")
    )
    result_df = restrict_to_similar_ratings(Markets.of(listings_df))
    lower_bound = "greatest(-own_price - 5000, 1)"
    upper_bound = f"least(-own_price + 5000, {SIZE})"
    matches_expected = (
        f"peer_count = {SIZE} AND similar_peers = {upper_bound} - {lower_bound} + 1"
        f" AND similar_median_price = -({upper_bound} + {lower_bound}) / 2"
    )
    assert result_df.groupBy(expr(matches_expected)).count().collect() == [(True, SIZE)]


def test_pair_null_counts_scale_to_large_market(spark):
    competitor_df = make_bulk_listings(
        spark, operator_name="'Rival'", bus_score="if(n <= 7, NULL, 4d)"
    )
    listings_df = (
        make_bulk_listings(spark)
        .unionByName(competitor_df)
        .withColumn("operator_size", lit("Large"))
    )
    null_counts_df = count_pair_nulls(Markets.of(listings_df)).filter("null_rows > 0")
    assert null_counts_df.collect() == [
        (SIZE**2, "competitor_bus_score", 7 * SIZE, (SIZE - 7) * SIZE)
    ]


def test_trimming_converges_independently_per_market(spark):
    competitor_columns = {"operator_name": "'Rival'"}
    num_rows = 3 * SIZE
    constant_price_df = make_bulk_listings(
        spark, num_rows, **competitor_columns, route_number="'flat'"
    )
    with_outlier_df = make_bulk_listings(
        spark,
        num_rows,
        **competitor_columns,
        weighted_average_price="if(n = 1, 9d, 5d)",
    )
    trimmed_df = trim_markets(constant_price_df.unionByName(with_outlier_df)).select(
        "rounds", "kept", "max_price"
    )
    assert sorted(trimmed_df.collect()) == [(0, num_rows, 700), (1, num_rows - 1, 5)]


def test_peer_scores_match_with_and_without_skew_handling(either):
    rows = [
        ours(price=900, bus_score=4.3),
        ours(price=900, bus_score=4.31),
        ours(price=700, bus_score=1e18),
        *(make_listing("Rival", bus_score=score) for score in (3.9, 4.0, 4.1, None)),
    ]
    operators_df = flag_every_operator(with_row_features(history(either, rows)))
    flags_df = operators_df.select(
        "operator_name", "in_range", "overpriced", "quality_justified"
    )
    assert sorted(flags_df.collect()) == [("Ownline", 1, 1, 1), ("Rival", 0, 0, 0)]


@pytest.mark.parametrize(
    "name", ["build_peer_groups", "summarize_peers", "price_changes"]
)
def test_job_matches_sql_with_hot_key_lookup_table(
    splitting, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "INLINE_KEYS", 0 if name == "price_changes" else 1)
    expected = run_sql(sql_definitions()[name], odd_dir)
    assert_same_rows(
        collect_rows(JOBS[name](splitting, odd_dir)), collect_rows(expected)
    )
