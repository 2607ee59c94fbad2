"""Tests for the output tables and warnings that individual jobs produce alongside their results."""

from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farefence.analyses import ingestion
from farefence.analyses.calibration import compare_scenarios
from farefence.config import PricingConfig
from farefence.operators import profiling
from farefence.plans import audits, pricing
from farefence.plans.run import StageError
from farefence.schema import LISTING_COLUMNS, STAGE_INPUTS
from farefence.stages.features import FEATURE_COLUMNS
from farefence.stages.peers import NoCandidatesError
from tests.builders import make_df, history, ours, make_raw_listing, write_tables
from tests.comparing import get_physical_plan


def test_constant_column_detection_checks_all_rows_and_skips_protected_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "_SCREENED_ROWS", 2)
    rows = [
        make_raw_listing(ours()),
        make_raw_listing(ours(), is_ac="1", bus_type=None),
        make_raw_listing(ours(), route_number="7 ", is_sleeper="NA"),
        make_raw_listing(ours(price=1), doj="never"),
    ]
    raw_df = make_df(spark, "raw_listings", rows).withColumn("odd.`name", lit("x"))
    constant_cols = {*LISTING_COLUMNS, "odd.`name"} - {"route_number", "is_sleeper"}
    profile = ingestion.profile_raw(raw_df)
    assert set(profile.constant) == constant_cols and profile.partly_null == [
        "bus_type"
    ]
    assert profile.rows == {"loaded": 4, "bad_doj": 1, "missing_price": 0}
    assert set(
        ingestion.profile_raw(raw_df, STAGE_INPUTS).constant
    ) == constant_cols - set(STAGE_INPUTS)


def test_constant_columns_are_returned_without_join_and_not_written(
    spark, tmp_path, folder
):
    rows = [
        make_raw_listing(ours("1:00"), dp_count="3", bp_count="2"),
        make_raw_listing(ours(), dp_count="3"),
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    result_df = pricing.ingest_listings(spark, data_dir, output_dir=folder.path)
    assert sorted(result_df.select("listing_id", "dp_count", "bp_count").collect()) == [
        (1, 3, 2),
        (2, 3, None),
    ]
    assert "Join" not in get_physical_plan(result_df)
    assert not {"dp_count", "bp_count"} & set(folder.read_table("validated").columns)


def test_simulated_recovery_propagates_real_failure(spark, odd_dir, monkeypatch):
    fail_once = mock.Mock(side_effect=[OSError("disk full")])
    monkeypatch.setattr(
        pricing, "STAGES", [pricing.STAGES[0]._replace(publish=fail_once)]
    )
    with pytest.raises(StageError, match="validated"):
        pricing.resume_pricing_run(spark, odd_dir)


def test_input_is_written_without_constant_columns(spark, sample_dir, folder):
    audits.constant_columns(spark, sample_dir, folder.path)
    stored_df = folder.read_table("informative_listings")
    assert stored_df.count() == 15_893, "only the rows whose journey date parses"
    assert "promo_tag" not in stored_df.columns and "scrape_remark" in stored_df.columns


def test_quarantine_preserves_all_raw_columns(spark, odd_dir, folder):
    rejected_df = audits.rejected_listings(spark, odd_dir, folder.path)
    stored_df = folder.read_table("rejected_listings")
    assert {*LISTING_COLUMNS, "reason"} <= set(stored_df.columns)
    assert stored_df.count() == rejected_df.count() > 0


def test_derive_features_handles_missing_archive_columns(
    spark, odd_dir, folder, tmp_path
):
    partial_table = pq.read_table(f"{odd_dir}/listing_history.parquet").drop(
        ["is_ac", "total_ratings"]
    )
    pq.write_table(partial_table, tmp_path / "listing_history.parquet")
    features_df = pricing.derive_features(spark, str(tmp_path), output_dir=folder.path)
    assert set(folder.read_table("featured").columns) == {
        *partial_table.column_names,
        *FEATURE_COLUMNS,
    }
    assert features_df.where(
        "rating_band <> 'Unknown' OR bus_category LIKE 'Non_AC%'"
    ).isEmpty()


def test_final_output_is_sorted_by_rank_across_part_files(spark, sample_dir, folder):
    final_df = pricing.score_urgency(spark, sample_dir, output_dir=folder.path)
    expected_ranks = list(range(1, final_df.count() + 1))
    for extension, reader in (("parquet", pd.read_parquet), ("csv", pd.read_csv)):
        part_files = sorted(
            Path(folder.path_of(f"final_output.{extension}")).glob("part-*")
        )
        assert [
            rank for path in part_files for rank in reader(path).priority_rank
        ] == expected_ranks


def test_no_pair_table_is_written_if_required_candidates_are_missing(
    spark, odd_dir, folder
):
    config = PricingConfig(our_operator="Own line", require_candidates=True)
    with pytest.raises(NoCandidatesError):
        pricing.build_peer_groups(spark, odd_dir, config, folder.path)
    assert not Path(folder.path).exists()


def test_warns_if_scenario_operator_has_no_listings(spark, caplog):
    scenarios = {
        "right": PricingConfig(),
        "misspelt": PricingConfig(our_operator="Own line"),
    }
    compare_scenarios(history(spark, [ours()]), scenarios)
    assert caplog.messages == ["Threshold set 'misspelt': 'Own line' has no listings"]
