"""Tests that the folder watcher avoids redundant scans, regardless of file contents."""

from pathlib import Path
from unittest import mock

import pytest

from farefence.sources.outputs import OutputFolder
from farefence.stages import urgency
from farefence.streaming.drop_folder import DropFolder
from tests.builders import csv_text, ours, rivals, make_raw_listing
from tests.recording import capture_write_plans


def watch(session, tmp_path: Path, rows: list[dict]) -> DropFolder:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1__a.csv").write_text(csv_text(rows))
    watcher = DropFolder(str(input_dir), OutputFolder(session, str(tmp_path / "out")))
    watcher.catch_up()
    return watcher


def test_counts_listings_on_write_and_stores_own_listings_separately(spark, tmp_path):
    null_fields = {"date_of_extraction": None, "route_number": None}
    rows = [
        make_raw_listing(row, **null_fields)
        for row in (ours(price=900), *rivals(700, 700))
    ]
    original_score_listings = urgency.score_listings
    operators_per_file = []

    def score_listings_spy(validated_df, *args, **kwargs):
        for file in validated_df.inputFiles():
            operators_per_file.append(
                {r.operator_name for r in spark.read.parquet(file).collect()}
            )
        return original_score_listings(validated_df, *args, **kwargs)

    with (
        mock.patch.object(
            type(spark.range(0)), "count", side_effect=AssertionError("counted")
        ),
        mock.patch.object(urgency, "score_listings", score_listings_spy),
    ):
        watcher = watch(spark, tmp_path, rows * 2)
    assert [names for names in operators_per_file if "Ownline" in names] == [
        {"Ownline"}
    ]
    final_df = watcher.final.read().select("listing_id", "peer_count", "final_flag")
    assert final_df.collect() == [(1, 2, "OVERPRICED")]


def test_materializes_batch_accounts_once_without_reparsing_dates(spark, tmp_path):
    # These invalid and whitespace-padded values are synthetic test data.
    overrides = [{}, {}, {"doj": " 20-03-2025\t"}, {"doj": None}, {"doj": "soon"}]
    overrides += [{"weighted_average_price": raw_price} for raw_price in (None, "inf")]
    with capture_write_plans("raw_rows") as plans:
        watcher = watch(
            spark, tmp_path, [make_raw_listing(ours(), **cols) for cols in overrides]
        )
    accounts = watcher.accounts.read().collect()
    assert accounts == [(1, "a.csv", "no_peers", 7, 2, 2, 2, 1, 1, 0, 0, 0)]
    assert "Union" in plans[0] and "regexp_replace" not in plans[0]
    # Expect two writes: one scratch table and the published accounts table.
    assert len(plans) == 2


@pytest.mark.parametrize("rows, outcome", [(0, "empty"), (2, "all_rejected")])
def test_records_outcome_for_batch_with_no_valid_rows(spark, tmp_path, rows, outcome):
    watcher = watch(spark, tmp_path, [make_raw_listing(ours(), doj=None)] * rows)
    assert watcher.accounts.read().collect() == [
        (1, "a.csv", outcome, rows, rows, *[0] * 7)
    ]
    assert watcher.final.read().collect() == []
