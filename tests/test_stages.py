"""Tests for the pricing rules on synthetic listings, focusing on boundary conditions."""

from dataclasses import replace

import pytest

from farefence.config import DEFAULTS
from farefence.sources.literals import create_literal_df
from farefence.sources.tables import listing_history
from farefence.sources.workspace import materialize
from farefence.stages import ingest, peers
from farefence.stages.features import (
    compute_operator_sizes,
    with_features,
    with_row_features,
)
from farefence.stages.flags import with_flags
from farefence.stages.markets import Markets
from farefence.stages.urgency import score_listings, with_urgency
from tests.builders import (
    day,
    make_df,
    history,
    make_listing,
    ours,
    rivals,
    make_raw_listing,
)
from tests.comparing import index_by_key, collect_rows


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_deduplication_ignores_invalid_rows(spark):
    rows = [
        make_raw_listing(ours(), weighted_average_price="NA"),
        make_raw_listing(ours(), doj="20/03/2025"),
        make_raw_listing(ours(price=1), drop_id=2),
        make_raw_listing(ours(), doj="tomorrow", weighted_average_price=None),
        make_raw_listing(ours("21:00:00")),
        make_raw_listing(ours(), date_of_extraction=None),
        make_raw_listing(ours(), date_of_extraction="never"),
    ]
    raw_df = make_df(spark, "raw_listings", rows)
    assert index_by_key(ingest.validate_listings(raw_df)).keys() == {2, 5, 6}
    assert sorted(
        values(ingest.find_rejected(raw_df), "listing_id", "reason", "kept_listing_id")
    ) == [
        (1, "missing_price", None),
        (3, "duplicate", 2),
        (4, "bad_doj", None),
        (7, "duplicate", 6),
    ]


def test_derives_features_for_typical_listing(spark):
    listing = ours(
        "14:30:00",
        doj=day(21),
        date_of_extraction=day(18, 23),
        total_seats=50,
        available_seats=12,
        srp_rank="8/124",
        fare_list="650-750-850",
        discounted_prices="600-700",
        number_of_reviews=287,
    )
    expected = {
        "row_id": 0,
        "is_own": True,
        "day_type": "Weekend",
        "departure_mins": 870,
        "bus_category": "AC_Sleeper",
        "occupancy_pct": 0.76,
        "srp_rank_num": 8,
        "srp_total_listings": 124,
        "fare_min_price": 650,
        "discounted_min_price": 600,
        "discount_amount": 50,
        "rating_band": "B",
        "review_tier": "Tier2",
        "op_listing_count": 1,
        "operator_size": "Large",
        "days_to_departure": 3,
        "dtd_bucket": "0-7 days",
    }
    assert collect_rows(with_features(history(spark, [listing])).select(*expected)) == [
        expected
    ]


def test_lead_time_buckets_are_right_inclusive(spark):
    expected = {
        -999: None,
        -998: "Past",
        0: "Past",
        1: "0-7 days",
        7: "0-7 days",
        8: "8-14 days",
    }
    expected |= {30: "15-30 days", 60: "31-60 days", 999: "60+ days", 1000: None}
    listings_df = history(spark, (ours(doj=day(10 + days)) for days in expected))
    assert (
        dict(values(with_row_features(listings_df), "days_to_departure", "dtd_bucket"))
        == expected
    )


def test_missing_optional_columns_fall_back_to_defaults(spark):
    dropped_cols = [
        "is_seater",
        "total_ratings",
        "number_of_reviews",
        "fare_list",
        "bus_score",
    ]
    listings_df = history(spark, [ours(price=900), *rivals(700)]).drop(*dropped_cols)
    features_df = with_row_features(listings_df)
    assert not set(dropped_cols) & set(features_df.columns)
    assert values(
        features_df, "bus_category", "rating_band", "review_tier", "fare_min_price"
    )[0] == (("AC_Semi_Sleeper", "Unknown", "Tier3", None))
    assert values(score_listings(listings_df), "quality_adjustment") == [
        ("Score_Unavailable",)
    ]


def test_operator_size_thresholds_interpolate_between_counts(spark):
    listings_df = history(spark, (make_listing(name) for name in "abbcccddddeeeee"))
    sizes_df = compute_operator_sizes(listings_df).orderBy("operator_name")
    assert [row.operator_size for row in sizes_df.collect()] == [
        "Small",
        *["Medium"] * 3,
        "Large",
    ]
    assert set(values(sizes_df, "small_threshold", "large_threshold")) == {(1.8, 4.2)}


def test_departure_window_widens_once_if_too_few_peers(spark):
    def make_market_rows(route, *departures):
        competitors = (
            make_listing("Rival", time, route_number=route) for time in departures
        )
        return [ours("12:00", route_number=route), *competitors]

    rows = [
        *make_market_rows("enough", "10:30", "13:30", "12:00", "13:31"),
        *make_market_rows("widened", "10:30", "13:30", "14:30", "14:31", "TBA"),
        *make_market_rows("in vain", "12:00"),
        *make_market_rows("alone", "14:31"),
        ours("23:30", route_number="midnight"),
        make_listing("Rival", "00:30", route_number="midnight"),
    ]
    scores = index_by_key(score_listings(history(spark, rows)), "route_number")
    assert {
        route: (r["peer_count"], r["window_used_mins"]) for route, r in scores.items()
    } == {
        "enough": (3, 90),
        "widened": (3, 150),
        "in vain": (1, 150),
        "alone": (0, None),
        "midnight": (0, None),
    }


def test_snapshot_join_uses_full_timestamp_and_is_null_safe(spark):
    rows = [
        ours(date_of_extraction=None),
        ours(),
        *rivals(680, 710, 750, date_of_extraction=None),
        *rivals(1, date_of_extraction=day(10, 5)),
    ]
    scored_df = score_listings(history(spark, rows)).orderBy("listing_id")
    assert values(
        scored_df, "peer_q1_price", "peer_median_price", "peer_q3_price", "confidence"
    ) == [
        (695, 710, 730, "Medium"),
        (None, None, None, "Low"),
    ]


def test_duplicate_listings_do_not_fan_out_peer_join(splitting):
    markets = Markets.of(
        with_row_features(history(splitting, [ours(), *rivals(1, 2)] * 200))
    )
    joined_df = markets.within_window(markets.slots(), markets.offers(["price"]))
    assert markets.many_own and markets.many_competitors
    assert (
        values(joined_df, "own_listings", "weight", "peer_count")
        == [(200, 200, 400)] * 2
    )


def test_scores_are_independent_of_row_order(spark, sample_dir):
    listings_df = listing_history(spark, sample_dir)
    shuffled_df = materialize(
        listings_df.repartition(7, "srp_rank").sortWithinPartitions("bus_score")
    )
    assert index_by_key(score_listings(shuffled_df)) == index_by_key(
        score_listings(listings_df)
    )


def test_require_candidates_raises_without_comparable_listings(spark):
    def make_markets(*rows):
        return Markets.of(with_row_features(history(spark, rows)))

    peers.require_candidates(make_markets(ours("TBA"), *rivals(700)))
    with pytest.raises(peers.NoCandidatesError):
        peers.require_candidates(make_markets(ours(), *rivals(700, route_number="8")))


def test_flags_at_iqr_fence_boundaries(spark):
    # The IQR bounds are 640 and 760, and the mean peer bus score is 4.0.
    expected = {
        (760.0, 4.0, 5): ("N/A", "OK"),
        (640.0 - 1e-11, 4.0, 5): ("N/A", "OK"),
        (761.0, 4.3, 5): ("Not_Justified", "OVERPRICED"),
        (830.0, 4.4, 5): ("Quality_Justified", "OVERPRICED_JUSTIFIED"),
        (830.0, None, 5): ("Score_Unavailable", "OVERPRICED"),
        (639.0, 3.7, 5): ("Not_Justified", "UNDERPRICED"),
        (639.0, 3.6, 5): ("Quality_Consistent", "UNDERPRICED"),
        (None, 4.0, 5): ("N/A", "NO_DATA"),
        (830.0, 4.0, 0): ("N/A", "NO_PEERS"),
    }
    own_df = create_literal_df(
        spark, expected, "own_price double, own_bus_score double, peer_count int"
    )
    benchmarks_df = own_df.selectExpr(
        "*",
        "680d AS peer_q1_price",
        "700d AS peer_median_price",
        "720d AS peer_q3_price",
        "4d AS peer_avg_bus_score",
    )
    flags_df = with_flags(benchmarks_df)
    assert values(flags_df, "quality_adjustment", "final_flag") == [*expected.values()]
    quartile_flags_df = with_flags(
        benchmarks_df, replace(DEFAULTS, fence_anchor="quartiles")
    )
    assert set(values(quartile_flags_df, "iqr_lower_bound", "iqr_upper_bound")) == {
        (620, 780)
    }


def test_urgency_decision_table(spark):
    expected = {
        ("NO_DATA", 0.1, 5): ("SKIP", 0),
        ("NO_PEERS", 0.1, 5): ("SKIP", 0),
        ("OVERPRICED", 0.49, 5): ("URGENT", 4),
        ("OVERPRICED", 0.5, 5): ("HIGH", 3),
        ("OVERPRICED", 0.75, 5): ("HIGH", 3),
        ("OVERPRICED", None, 5): ("HIGH", 3),
        ("OVERPRICED", 0.76, 5): ("MONITOR", 2),
        ("OVERPRICED_JUSTIFIED", 0.1, 5): ("MONITOR", 2),
        ("UNDERPRICED", 0.76, 5): ("OPPORTUNITY", 4),
        ("UNDERPRICED", 0.75, 5): ("REVIEW", 2),
        ("UNDERPRICED", None, 5): ("REVIEW", 2),
        ("UNDERPRICED", 0.49, 30): ("INVESTIGATE", 1),
        ("UNDERPRICED", 0.49, None): ("INVESTIGATE", 1),
        ("UNDERPRICED", 0.49, 31): ("INVESTIGATE_EARLY", 1),
        ("OK", 0.86, 5): ("CONSIDER_RAISE", 1),
        ("OK", 0.85, 5): ("OPTIMAL", 0),
        ("OK", None, 5): ("OPTIMAL", 0),
        ("?", 0.1, 5): ("UNKNOWN", 0),
    }
    schema = "final_flag string, occupancy_pct double, days_to_departure int"
    flags_df = create_literal_df(spark, expected, schema).selectExpr(
        "*", "1d AS price_deviation_abs"
    )
    assert values(with_urgency(flags_df), "urgency_label", "urgency_score") == [
        *expected.values()
    ]
    no_lead_time_df = with_urgency(flags_df.drop("days_to_departure"))
    assert no_lead_time_df.filter("urgency_label = 'INVESTIGATE_EARLY'").isEmpty()


def test_revenue_impact_rounds_half_to_even_and_falls_back_to_per_seat(spark):
    flags_df = create_literal_df(
        spark,
        [
            ("OVERPRICED", 0.5, 5),
            ("UNDERPRICED", -0.7, 5),
            ("OVERPRICED", 2.5, -3),
            ("OK", 9.0, 5),
        ],
        "final_flag string, price_deviation_abs double, available_seats bigint",
    ).selectExpr("*", "0.6d AS occupancy_pct")
    assert values(with_urgency(flags_df), "revenue_impact_est") == [
        (2,),
        (4,),
        (-8,),
        (0,),
    ]
    per_seat_df = with_urgency(flags_df.drop("available_seats"))
    assert values(per_seat_df, "revenue_impact_est") == [(0,), (1,), (2,), (0,)]
