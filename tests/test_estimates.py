"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from farefence.analyses.reports import sample_for_verification
from farefence.definitions import sql_definitions
from farefence.plans import benchmarks, history, reports
from farefence.schema import TRIP_KEY
from tests.comparing import index_by_key, collect_rows, run_sql


@pytest.fixture(scope="module", params=["large_sample_dir", "odd_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return (
        data_dir,
        run_sql(sql_definitions()["featured_listings"], data_dir).to_pandas(),
    )


def assert_ranks_are_close(estimates_df, groups, probabilities):
    rows = collect_rows(estimates_df)
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group(tuple(row[key] for key in groups.keys))
        assert row["listings"] == len(values)
        for column, probability in probabilities.items():
            assert (values < row[column]).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values <= row[column]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_price_quartiles_within_rank_error(spark, data):
    data_dir, listings_pdf = data
    assert_ranks_are_close(
        history.approx_route_price_quartiles(spark, data_dir),
        listings_pdf.query("not is_own")
        .groupby(["route_number", "bus_category", "day_type"])
        .price,
        {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75},
    )


def test_occupancy_thresholds_within_rank_error(spark, data):
    data_dir, listings_pdf = data
    non_null_pdf = listings_pdf.dropna(subset=["occupancy_pct", "dtd_bucket"])
    quarter = non_null_pdf.date_of_extraction.dt.to_period("Q").dt.start_time.dt.date
    assert_ranks_are_close(
        benchmarks.recalibrate_occupancy_thresholds(spark, data_dir),
        non_null_pdf.assign(quarter_start=quarter)
        .groupby(["quarter_start", "dtd_bucket"])
        .occupancy_pct,
        {
            "occupancy_low": 0.25,
            "occupancy_high": 0.75,
            "occupancy_consider_raise": 0.9,
        },
    )


def test_distinct_counts_within_relative_error(spark, data):
    data_dir, listings_pdf = data
    dated_pdf = listings_pdf.dropna(subset="date_of_extraction")
    months = dated_pdf.groupby(dated_pdf.date_of_extraction.dt.strftime("%Y-%m"))
    periods = dict([("all", dated_pdf), *months])
    estimates = index_by_key(
        history.approx_distinct_profile(spark, data_dir), "period_name"
    )
    assert estimates.keys() == periods.keys()
    metric_columns = {
        "operators": ["operator_name"],
        "routes": ["route_number"],
        "trips": list(TRIP_KEY),
    }
    for period, period_pdf in periods.items():
        assert estimates[period]["listings"] == len(period_pdf)
        for metric, columns in metric_columns.items():
            assert estimates[period][metric] == pytest.approx(
                period_pdf.groupby(columns).ngroups, rel=0.03
            )


def test_distinct_counts_are_zero_for_empty_input(spark, empty_dir):
    assert history.approx_distinct_profile(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]


def test_frequent_operators_within_error_bounds(spark, data):
    data_dir, listings_pdf = data
    shares = listings_pdf.groupby("bus_category").operator_name.value_counts(
        normalize=True
    )
    frequent_operators = history.approx_frequent_operators(spark, data_dir).collect()
    estimated_shares = {
        (category, name): estimate / total
        for category, name, total, estimate in frequent_operators
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= estimated_shares.keys()
        <= set(shares[shares >= 0.005].index)
    )
    assert estimated_shares == pytest.approx(
        shares[list(estimated_shares)].to_dict(), abs=0.001
    )


def test_verification_sample_covers_every_stratum(spark, sample_dir):
    scored_rows = collect_rows(run_sql(sql_definitions()["score_urgency"], sample_dir))
    strata = {
        row["listing_id"]: (row["route_number"], row["final_flag"])
        for row in scored_rows
        if row["confidence"] == "Low" and "PRICED" in row["final_flag"]
    }
    sample = index_by_key(reports.verification_sample(spark, sample_dir))
    expected_counts = {
        stratum: min(size, 10) for stratum, size in Counter(strata.values()).items()
    }
    assert Counter(strata[listing_id] for listing_id in sample) == expected_counts
    assert sum(row["sample_weight"] for row in sample.values()) == pytest.approx(
        len(strata)
    )


def test_verification_sample_depends_on_seed_not_partitioning(spark):
    def sample_ids(partitions, seed):
        scored_df = spark.range(500, numPartitions=partitions).selectExpr(
            "id AS listing_id",
            "'7' AS route_number",
            "'OVERPRICED' AS final_flag",
            "'Low' AS confidence",
            "700d AS own_price",
            "1 AS peer_count",
        )
        return index_by_key(sample_for_verification(scored_df, seed=seed)).keys()

    assert (
        sample_ids(partitions=1, seed=1)
        == sample_ids(partitions=7, seed=1)
        != sample_ids(partitions=1, seed=2)
    )
