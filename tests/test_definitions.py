"""Check each job's output against its reference SQL definition, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farefence.catalog import JOBS
from farefence.definitions import sql_definitions
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql

SQL_DEFINITIONS = sql_definitions()

# SQL definitions that omit a job's free-form columns.
PARTIAL_SQL_DEFINITIONS = {
    "ingestion_log": "drop_check_counts",
    "feature_null_profile": "feature_null_counts",
    "diagnose_pricing_run": "run_findings",
}
JOBS_WITH_SQL = [
    name for name in JOBS if PARTIAL_SQL_DEFINITIONS.get(name, name) in SQL_DEFINITIONS
]

# Together, these jobs cover every hot-key code path.
SPLIT_JOBS = [
    "derive_features",
    "build_peer_groups",
    "rejected_listings",
    "peer_detail_sample",
    "actionable_worklist",
    "investigate_diagnosis",
    "thin_peer_listings",
    "closest_competitors",
    "soft_weighted_benchmark",
    "similar_rating_benchmark",
    "dashboard_peer_filter",
    "peer_table_null_audit",
    "overnight_peers",
    "widen_until_enough_peers",
    "all_operator_flags",
    "market_price_position",
    "snapshot_churn",
    "competitor_price_reactions",
    "weekday_price_pattern",
    "operator_strategy_profile",
    "price_validity_intervals",
    "stream_peer_pairs",
]

CASES = [
    *((name, "odd_dir", "splitting") for name in SPLIT_JOBS),
    *(
        (name, data_fixture, "spark")
        for data_fixture in ("sample_dir", "odd_dir", "empty_dir")
        for name in JOBS_WITH_SQL
    ),
]

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(rows: DataFrame) -> None:
    plan = get_physical_plan(rows)
    assert not [node for node in UNSCALABLE_STEPS if node in plan]


def get_checked_writer(rows: DataFrame) -> DataFrameWriter:
    """Check the plan and return a writer, since a job does most of its work in its writes."""
    assert_scalable(rows)
    return DataFrameWriter(rows)


def assert_job_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(
        SQL_DEFINITIONS[PARTIAL_SQL_DEFINITIONS.get(name, name)], data_dir
    )
    if name in PARTIAL_SQL_DEFINITIONS:
        result_df = result_df.select(*expected.column_names)
    assert_scalable(result_df)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), collect_rows(expected))


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, because one small job leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    df_class = type(request.getfixturevalue("spark").range(0))
    with mock.patch.object(df_class, "write", property(get_checked_writer)):
        for name, data_fixture, session_fixture in (
            item.callspec.params["case"] for item in selected
        ):
            spark, data_dir = request.getfixturevalue(
                session_fixture
            ), request.getfixturevalue(data_fixture)
            futures[name, data_fixture, session_fixture] = pool.submit(
                assert_job_matches_sql, spark, name, data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(checks, case):
    checks[case].result()
