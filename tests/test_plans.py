"""Tests for physical plan properties that determine job performance on large tables."""

import pytest

from farefence.analyses.matching import get_top_competitors
from farefence.analyses.reports import sample_for_verification
from farefence.config import DEFAULTS
from farefence.plans import archive
from farefence.sources import tables
from farefence.stages.features import with_features
from farefence.stages.ingest import validate_listings
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast off, to mimic large tables, and full scan metadata."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", 5000)
    return no_broadcast_session


def test_scoring_prunes_columns_and_does_not_shuffle_pairs(session, sample_dir):
    plan = get_physical_plan(archive.scored(session, sample_dir, DEFAULTS))
    assert "seat_prices" not in plan and "fare_list" not in plan
    assert "EqualNullSafe(operator_name,Ownline)" in plan
    # One exchange each for the timetable, offers, own listings and per-slot results.
    assert plan.count("Exchange") == 4


def test_only_skewed_markets_are_salted(session, splitting, odd_dir):
    def get_peer_join_plan(spark):
        markets = archive.markets(spark, odd_dir, DEFAULTS)
        return get_physical_plan(
            markets.within_window(markets.slots(), markets.offers(["price"]))
        )

    assert "_right_piece" in get_peer_join_plan(
        splitting
    ) and "_right_piece" not in get_peer_join_plan(session)


def test_ingestion_deduplicates_map_side_before_single_shuffle(session, sample_dir):
    plan = get_physical_plan(
        validate_listings(tables.raw_listings(session, sample_dir))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan.split("Exchange")[1]


def test_row_numbering_avoids_single_partition(session, sample_dir):
    features_df = with_features(tables.listing_history(session, sample_dir))
    assert "SinglePartition" not in get_physical_plan(features_df)


def test_window_group_limits_apply_before_shuffle(session, sample_dir):
    top_competitors_df = get_top_competitors(
        archive.markets(session, sample_dir, DEFAULTS)
    )
    sample_df = sample_for_verification(archive.scored(session, sample_dir, DEFAULTS))
    assert "row_number(), 5, Partial" in get_physical_plan(top_competitors_df)
    assert "row_number(), 10, Partial" in get_physical_plan(sample_df)
