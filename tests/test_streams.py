"""Tests for exactly-once recovery when a stream fails between the writes of its second batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farefence.cli import main
from farefence.definitions import sql_definitions
from farefence.schema import LISTING_COLUMNS
from farefence.sources.outputs import OutputFolder
from farefence.streaming.alerts import UrgentAlerts
from farefence.streaming.drop_folder import DropFolder
from farefence.streaming.listings import (
    DeduplicatedListings,
    LatestPrices,
    RouteDayStats,
)
from farefence.streaming.peers import PeerPairs
from tests.builders import (
    csv_text,
    day,
    history,
    assign_listing_ids,
    make_edge_case_tables,
    ours,
    rivals,
    make_raw_listing,
    write_file,
)
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    list_scratch_tables,
)
from tests.stopping import fail_before_commit

# SQL definition name -> (stream class, result table, last table written in each batch).
STREAMS = {
    "stream_first_listings": (DeduplicatedListings, "validated", "validated"),
    "stream_latest_prices": (LatestPrices, "prices", "prices"),
    "stream_route_day_stats": (RouteDayStats, "stats", "stats"),
    "stream_peer_pairs": (PeerPairs, "pairs", "pairs"),
    "stream_urgent_alerts": (UrgentAlerts, "alerts", "last_labels"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_resumes_after_failure_without_data_loss_or_duplicates(
    name, folder, tmp_path, odd_dir
):
    stream_cls, result_table, last_written_table = STREAMS[name]
    source = "raw_listings" if stream_cls is DeduplicatedListings else "listing_history"
    rows = assign_listing_ids(make_edge_case_tables()[source])
    inbox = tmp_path / "inbox"
    arrival_col, cutoff = (
        ("loaded_at", day(12)) if stream_cls is UrgentAlerts else ("listing_id", 300)
    )
    first_batch = [row for row in rows if row[arrival_col] < cutoff]

    write_file(inbox / "1.parquet", source, first_batch)
    stream = stream_cls(folder)
    stream.catch_up(str(inbox))
    write_file(
        inbox / "2.parquet", source, (row for row in rows if row not in first_batch)
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        with fail_before_commit(getattr(stream, last_written_table)):
            stream.catch_up(str(inbox))

    # This attempt writes all tables, then fails before Spark commits the batch to the checkpoint.
    class FailAfterBatchStream(stream_cls):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise OSError("connection lost")

    with pytest.raises(StreamingQueryException, match="connection lost"):
        FailAfterBatchStream(folder).catch_up(str(inbox))

    restarted_stream = stream_cls(folder)
    restarted_stream.catch_up(str(inbox))
    expected = run_sql(sql_definitions()[name], odd_dir)
    actual_df = (
        getattr(restarted_stream, result_table).read().select(*expected.column_names)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected))
    if stream_cls is DeduplicatedListings:
        rejected_rows = collect_rows(
            run_sql(sql_definitions()["rejected_listings"], odd_dir)
        )
        invalid_ids = {
            row["listing_id"] for row in rejected_rows if row["reason"] != "duplicate"
        }
        assert index_by_key(restarted_stream.quarantine.read()).keys() == invalid_ids


def test_backfill_resumes_after_failure(spark, folder):
    history_df = history(
        spark, (ours(price=n, date_of_extraction=day(n)) for n in range(1, 7))
    )
    stream = LatestPrices(folder)
    with pytest.raises(StreamingQueryException), fail_before_commit(stream.prices):
        stream.backfill(history_df, "listing_id")
    LatestPrices(folder).backfill(history_df, "listing_id")
    latest_df = folder.read_table("latest_prices").select(
        "weighted_average_price", "sightings"
    )
    assert latest_df.collect() == [(6, 6)]


@pytest.mark.parametrize(
    "batches", [1, None], ids=["all loads at once", "load by load"]
)
def test_alerts_on_label_change_and_ignores_stale_rows(spark, folder, batches):
    def make_load(load_day, snapshot_day, price):
        timestamps = {
            "loaded_at": day(load_day),
            "date_of_extraction": day(snapshot_day),
        }
        return [
            ours(price=price, available_seats=39, **timestamps),
            *rivals(700, **timestamps),
        ]

    loads = [
        make_load(11, 2, 900),
        make_load(12, 3, 900),
        make_load(13, 1, 700),
        make_load(14, 4, 900),
    ]
    loads += [make_load(15, 5, 700), make_load(16, 6, 900)]
    stream = UrgentAlerts(folder)
    stream.backfill(history(spark, sum(loads, [])), "loaded_at", batches)
    alerts = index_by_key(stream.alerts.read(), "loaded_at")
    assert {loaded_at: row["previous_label"] for loaded_at, row in alerts.items()} == {
        day(11): None,
        day(16): "OPTIMAL",
    }
    assert len(list(Path(folder.path, "alerts", "journal").glob("*.json"))) == (
        batches or 6
    )


def test_batch_rewrites_only_affected_partitions_and_drops_scratch_tables(
    spark, folder, tmp_path
):
    stream = LatestPrices(folder)
    inbox = tmp_path / "inbox"
    scratch_before = list_scratch_tables(spark)
    write_file(
        inbox / "1.parquet",
        "listing_history",
        [ours(), ours("8:00"), ours(doj=day(21))],
    )
    stream.catch_up(str(inbox))
    folders_before = stream.prices.folders
    write_file(
        inbox / "2.parquet",
        "listing_history",
        [ours(price=5, date_of_extraction=day(12))],
    )
    stream.catch_up(str(inbox))

    changed_partitions = [
        key
        for key, names in stream.prices.folders.items()
        if names != folders_before[key]
    ]
    rewritten_df = stream.prices.read(changed_partitions).select(
        "weighted_average_price", "sightings"
    )
    assert sorted(rewritten_df.collect()) == [(5, 2), (700, 1)]
    assert list_scratch_tables(spark) == scratch_before


def test_row_counts_reconcile_for_wide_multiline_and_invalid_files(folder, tmp_path):
    multiline_row = make_raw_listing(ours(price=900), bus_type="Sleeper\n(2+1)")
    edge_cases = [
        make_raw_listing(ours("TBA", doj=day(1))),
        make_raw_listing(ours(), weighted_average_price="x"),
        multiline_row,
    ]
    files = {
        "1__wide.csv": csv_text(
            [multiline_row, *map(make_raw_listing, rivals(700)), *edge_cases],
            [*map(str, range(168)), *LISTING_COLUMNS],
        ),
        "2__undated.csv": csv_text([make_raw_listing(ours(), doj="soon")]),
        "3__header.csv": csv_text([]),
        "4__narrow.csv": csv_text([multiline_row], LISTING_COLUMNS[1:]),
    }
    (tmp_path / "inbox").mkdir()
    for name, text in files.items():
        Path(tmp_path, "inbox", name).write_text(text)
    watcher = DropFolder(str(tmp_path / "inbox"), folder)
    watcher.catch_up()

    assert (
        index_by_key(watcher.final.read(), "own_price")[900]["final_flag"]
        == "OVERPRICED"
    )
    assert sorted(watcher.accounts.read().collect()) == [
        (1, "wide.csv", "completed", 5, 0, 1, 1, 3, 2, 1, 1, 1),
        (2, "undated.csv", "all_rejected", 1, 1, *[0] * 7),
        (3, "header.csv", "empty", *[0] * 9),
        (4, "narrow.csv", "refused", *[0] * 9),
    ]
    warnings_df = folder.read_csv("ingestion_log").filter(
        "level = 'WARN' AND drop_id > 1"
    )
    assert sorted(warnings_df.select("drop_id", "message").collect()) == [
        (2, "1 rows dropped for an unreadable journey date"),
        (2, "Outcome: all_rejected"),
        (3, "Outcome: empty"),
        (4, "Refused for lack of Route Number"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_each_drop_is_priced_separately_and_emits_one_notice(
    spark, tmp_path, multi_line
):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 600)
    folder = OutputFolder(small_split_session, str(tmp_path / "out"))
    listings = [
        make_raw_listing(row)
        for row in (ours(price=900), ours("21:10", 2000), *rivals(700, 700))
    ]
    inbox = tmp_path / "inbox"

    def write_to_inbox(files: dict[str, str]) -> None:
        for name, text in files.items():
            Path(inbox, name).parent.mkdir(parents=True, exist_ok=True)
            Path(inbox, name).write_text(text)

    write_to_inbox(
        {
            "1__whole.csv": "\N{BYTE ORDER MARK}" + csv_text([*listings, listings[0]]),
            "2__in parts.csv/a.csv": csv_text(listings[:1], LISTING_COLUMNS[::-1]),
            "2__in parts.csv/b.csv": csv_text(listings[2:]),
            "3__narrow.csv": csv_text(listings, LISTING_COLUMNS[1:]),
            "4__others.csv": csv_text(listings[2:]),
            "5__blank.csv": "",
        }
    )
    watcher = DropFolder(str(inbox), folder, multi_line=multi_line)
    with pytest.raises(StreamingQueryException), fail_before_commit(watcher.notices):
        watcher.catch_up()
    write_to_inbox(
        {
            "alone.csv": csv_text(listings[:1]),
            "1__announced again.csv": csv_text(listings[:1]),
        }
    )
    watcher = DropFolder(str(inbox), folder, multi_line=multi_line)
    watcher.catch_up()

    final_df = watcher.final.read().select(
        "file_name", "priority_rank", "own_price", "urgency_label"
    )
    assert sorted(final_df.collect()) == [
        ("alone.csv", 1, 900, "SKIP"),
        ("in parts.csv", 1, 900, "HIGH"),
        ("whole.csv", 1, 2000, "HIGH"),
        ("whole.csv", 2, 900, "HIGH"),
    ]
    summaries_df = watcher.summaries.read().select("file_name", "total_listings")
    assert sorted(summaries_df.collect()) == [
        ("alone.csv", 1),
        ("in parts.csv", 1),
        ("others.csv", 0),
        ("whole.csv", 2),
    ]
    notices = index_by_key(watcher.notices.read(), "drop_id")
    assert len(notices) == 6 and notices[3]["missing_columns"] == ["Route Number"]
    assert {
        drop_id for drop_id, row in notices.items() if row["outcome"] == "refused"
    } == {3, 5}
    assert index_by_key(watcher.accounts.read(), "drop_id").keys() == notices.keys()
    assert (
        folder.read_csv("ingestion_log").filter("message LIKE '%rows read'").count()
        == 4
    )
    assert main(["export", folder.path, "completion_notices"]) == 0
    exported_notices = index_by_key(folder.read_csv("completion_notices"), "drop_id")
    assert exported_notices["3"]["missing_columns"] == "Route Number"
    assert [path.name for path in inbox.iterdir()] == ["_archive"]
    assert len(list(inbox.glob("_archive/*/*"))) == 7
