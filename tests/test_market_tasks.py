"""Test that many small markets are partitioned so they do not exhaust task memory."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from farefence.analyses import benchmarks, every_operator
from farefence.stages.markets import Markets
from tests.builders import make_bulk_listings
from tests.comparing import get_physical_plan
from tests.recording import create_session_with_task_rows, count_shuffles


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_task_rows(spark, 8000)


def make_small_markets(spark: SparkSession, size: int) -> DataFrame:
    """Build routes with one own listing and three competitor listings priced 100, 100 and 200."""
    return make_bulk_listings(
        spark,
        size,
        route_number="string((n - 1) DIV 4)",
        operator_name="if(n % 4 = 0, 'Ownline', 'Rival')",
        weighted_average_price="if(n % 4 = 3, 200d, 100d)",
    )


def get_fixed_partition_counts(df: DataFrame) -> set[int]:
    """Return the partition counts of market-keyed shuffles that AQE cannot coalesce."""
    shuffle_pattern = r"hashpartitioning\(market#\d+, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


@pytest.mark.parametrize("size, needed", [(32_000, 13), (64_000, 26)])
def test_nearby_dates_partition_count_scales_with_input(session, size, needed):
    # Thursday competitor listings are replicated to four weekdays, so each route has 13 rows.
    result_df = benchmarks.match_nearby_dates(make_small_markets(session, size))
    assert get_fixed_partition_counts(result_df) == {
        max(needed, session.sparkContext.defaultParallelism)
    }
    counts_df = result_df.groupBy(
        "peer_count", "peer_dates", "peer_median_price"
    ).count()
    assert counts_df.collect() == [(3, 1, 100, size // 4)]


def test_weighted_medians_avoid_hash_aggregate_on_pairs(session):
    result_df = benchmarks.weight_by_similarity(
        Markets.of(make_small_markets(session, 16_000))
    )
    assert not re.search(
        r"HashAggregate\(keys=\[[^\]]*review_tier#\d+, price#",
        get_physical_plan(result_df),
    )
    assert get_fixed_partition_counts(result_df)
    distinct_df = result_df.drop("listing_id").distinct()
    assert distinct_df.collect() == [(9, pytest.approx(400 / 3), 100, 3, 100)]


def test_operator_pairing_reuses_market_partitioning(session):
    result_df = every_operator.flag_every_operator(make_small_markets(session, 16_000))
    assert get_fixed_partition_counts(result_df) == {
        max(20, session.sparkContext.defaultParallelism)
    }
    # One shuffle each for slots, offers, listings, per-slot results and per-operator totals.
    assert count_shuffles(get_physical_plan(result_df)) == 5
    pair_counts_df = result_df.select("operator_name", "listings", "peer_pairs")
    assert sorted(pair_counts_df.collect()) == [
        ("Ownline", 4000, 12_000),
        ("Rival", 12_000, 12_000),
    ]
