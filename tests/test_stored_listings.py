"""Tests that jobs writing full listing rows shuffle once per table and keep task sizes bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from farefence.analyses.file_accounts import count_rows
from farefence.config import DEFAULTS
from farefence.operators import ordering
from farefence.plans import maintenance, pricing
from farefence.schema import PRICE
from farefence.session import unsorted_writes
from farefence.sources import outputs
from farefence.stages.ingest import validate_listings
from farefence.streaming.drop_folder import DropFolder
from farefence.streaming.listings import stream_first_listings
from tests.builders import (
    csv_text,
    day,
    make_df,
    make_listing,
    ours,
    make_raw_listing,
    write_tables,
)
from tests.comparing import index_by_key, get_physical_plan
from tests.recording import (
    create_session_with_task_rows,
    count_shuffles,
    capture_write_plans,
)

NUM_KEYS = 600
ROWS_PER_TASK = 100
FIRST_IDS = set(range(1, NUM_KEYS + 1))
LISTINGS = [
    make_listing("Rival" if n % 2 else "Ownline", route_number=str(n // 2))
    for n in range(NUM_KEYS)
]


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_task_rows(spark, ROWS_PER_TASK)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write one drop ending in duplicate keys at a different price; archive half of its keys."""
    duplicates = [{**row, PRICE: 1.0} for row in LISTINGS[::10]]
    return write_tables(
        tmp_path_factory.mktemp("routes"),
        raw_listings=map(make_raw_listing, [*LISTINGS, *duplicates]),
        listing_history=LISTINGS[: NUM_KEYS // 2],
        drop_notices=[{"drop_id": 1, "file_name": "a.csv", "arrived_at": day(1)}],
    )


@pytest.mark.parametrize("copies, shuffled", [(0, 1), (5000, 2)])
def test_deduplication_bounds_partition_key_ranges_regardless_of_skew(
    session, copies, shuffled
):
    df = session.range(2000 + copies).selectExpr(
        "id", "if(id < 1999, id % 1000, NULL) AS key"
    )
    deduplicated_df = ordering.deduplicate_by_key_range(df, ["key"], "id")
    assert count_shuffles(get_physical_plan(deduplicated_df)) == shuffled
    assert dict(deduplicated_df.collect()) == {
        **{n: n for n in range(1000)},
        1999: None,
    }
    spans_df = deduplicated_df.groupBy(spark_partition_id()).agg(
        expr("max(key) - min(key) AS span")
    )
    assert max(row.span or 0 for row in spans_df.collect()) < 2 * ROWS_PER_TASK


def test_stream_first_listings_shuffles_and_writes_each_table_once_per_batch(
    session, data_dir
):
    with capture_write_plans("seat_prices") as plans:
        deduplicated_df = stream_first_listings(session, data_dir)
    # After the backfill, each batch writes to the quarantine and validated tables.
    assert [count_shuffles(plan) for plan in plans[1:]] == [1, 1] * 3
    assert index_by_key(deduplicated_df).keys() == FIRST_IDS


def test_affected_date_partitions_are_rewritten_with_one_shuffle(session, data_dir):
    with capture_write_plans("fare_list") as plans:
        flags_df = maintenance.refresh_touched_snapshots(session, data_dir)
    assert [count_shuffles(plan) for plan in plans] == [0, 1]
    counts_df = flags_df.groupBy("peer_count", "peer_median_price").count()
    assert counts_df.collect() == [(1, 700, NUM_KEYS // 2)]


def test_drop_folder_file_is_shuffled_once_before_pricing(session, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1__a.csv").write_text(csv_text(map(make_raw_listing, LISTINGS * 2)))
    watcher = DropFolder(
        str(inbox), outputs.OutputFolder(session, str(tmp_path / "out"))
    )
    with capture_write_plans("fare_list") as plans:
        watcher.catch_up()
    assert [count_shuffles(plan) for plan in plans] == [0, 1]
    assert watcher.final.read().count() == NUM_KEYS // 2


def test_per_file_row_counts_do_not_shuffle_listing_keys(spark, folder):
    overrides = [{}, {}, {"operator_name": "Rival"}, {"doj": None}, {PRICE: None}]
    raw_df = make_df(
        spark,
        "raw_listings",
        (make_raw_listing(ours(), **fields) for fields in overrides),
    )
    validated_df = folder.write_table(
        "validated", validate_listings(raw_df, scope=["drop_id"])
    )
    scored_df = validated_df.filter("listing_id = 1").selectExpr(
        "drop_id", "'OK' AS final_flag"
    )
    counts_df = count_rows(raw_df, validated_df, scored_df, DEFAULTS)
    assert count_shuffles(get_physical_plan(counts_df)) == 1
    assert counts_df.collect() == [(1, 5, 1, 1, 1, 2, 1, 0, 0, 1)]


def test_upsert_shuffles_once_per_step(session, data_dir):
    with capture_write_plans("seat_prices") as plans:
        merged_df = maintenance.upsert_listing_history(session, data_dir)
    assert [count_shuffles(plan) for plan in plans] == [1, 1, 1]
    action_counts = dict(merged_df.groupBy("merge_action").count().collect())
    assert action_counts == {"unchanged": NUM_KEYS // 2, "inserted": NUM_KEYS // 2}


@pytest.mark.parametrize(
    "fitting, ending", [(NUM_KEYS // 4, ".csv"), (NUM_KEYS // 4 - 1, ".gz")]
)
def test_pairs_csv_is_compressed_above_row_limit(
    folder, data_dir, monkeypatch, fitting, ending
):
    monkeypatch.setattr(outputs, "SPREADSHEET_ROWS", fitting)
    pricing.build_peer_groups(folder.spark, data_dir, output_dir=folder.path)
    part_files = list(Path(folder.path_of("peer_groups.csv")).glob("part-*"))
    assert {path.suffix for path in part_files} == {ending}
    assert folder.read_csv("peer_groups").count() == NUM_KEYS // 4


def test_diagnose_pricing_run_does_not_sort_listings_before_shuffle(session, data_dir):
    with capture_write_plans("fare_list") as plans:
        findings_df = pricing.diagnose_pricing_run(session, data_dir)
    _, pre_shuffle_plan = plans[0].split("Exchange ")
    assert "Sort" not in pre_shuffle_plan
    counts = dict(
        findings_df.filter("detail = ''").select("check_name", "row_count").collect()
    )
    assert counts["own_listings"] == counts["peer_pairs"] == NUM_KEYS // 2


def test_resumed_run_reuses_compressed_pairs(folder, data_dir, monkeypatch):
    monkeypatch.setattr(outputs, "SPREADSHEET_ROWS", 10)
    tables_df = pricing.resume_pricing_run(
        folder.spark, data_dir, output_dir=folder.path
    )
    assert ("peer_groups", NUM_KEYS // 2, 1) in tables_df.collect()
    part_files = Path(folder.path_of("peer_groups.csv")).glob("part-*")
    assert {path.suffix for path in part_files} == {".gz"}
    assert folder.read_csv("peer_groups").count() == NUM_KEYS // 2


def test_replace_resent_drops_avoids_single_task_sort(session, data_dir, tmp_path):
    with capture_write_plans("seat_prices") as plans:
        stored_df = maintenance.replace_resent_drops(session, data_dir, str(tmp_path))
    assert (
        count_shuffles(plans[0]) == 1 and "Sort" not in plans[0].split(" Exchange ")[1]
    )
    files = (tmp_path / "validated").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2 * ROWS_PER_TASK
    assert index_by_key(stored_df).keys() == FIRST_IDS


@pytest.mark.parametrize("arranged", [False, True])
def test_append_sorts_by_partition_while_unsorted_writes_is_active(folder, arranged):
    table = folder.partitioned("numbers", "id bigint", col("id") % 3)
    with unsorted_writes(folder.spark), capture_write_plans("id") as plans:
        table.append(folder.spark.range(30), arranged=arranged)
    assert "Sort [partition#" in plans[0]
    assert index_by_key(table.read(), "id").keys() == set(range(30))
