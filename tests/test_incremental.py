"""Test incremental table updates, including recovery from partial failures."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from farefence.incremental.deliveries import DeliveredFiles
from farefence.incremental.price_history import PriceHistory
from farefence.incremental.published_flags import PublishedFlags
from farefence.incremental.retained_history import RetainedHistory
from farefence.schema import PRICE
from farefence.sources.literals import create_literal_df
from farefence.sources.workspace import get_shared_folder
from tests.builders import day, make_df, history, ours, rivals, make_raw_listing
from tests.comparing import index_by_key, collect_rows
from tests.stopping import Stopped, fail_before_commit

SCHEMA = "part string, value int"


def test_partition_overwrite_delete_and_append(spark, folder):
    def create_df(*rows):
        return create_literal_df(spark, rows, SCHEMA)

    table = folder.partitioned("table", SCHEMA, col("part"))
    assert table.read().collect() == []
    table.append(create_df(("a", 1), ("b", 2), ("c", 3)), position=0)
    original_folders = table.folders["c"]
    table.replace(create_df(("a", 4)), ["b"], position=1)
    table.append(create_df(("a", 5)), position=2)
    table.append(create_df(("a", 5)), position=2)

    reopened = folder.partitioned("table", SCHEMA, col("part"))
    assert sorted(reopened.read().collect()) == [("a", 4), ("a", 5), ("c", 3)]
    assert reopened.read(["c", "absent"]).collect() == [("c", 3)]
    assert reopened.folders["c"] == original_folders


def test_failed_and_conflicting_writes_leave_table_unchanged(spark, folder):
    df = create_literal_df(spark, [("a", 1)], SCHEMA)
    table, stale_table = (
        folder.partitioned("table", SCHEMA, col("part")) for _ in range(2)
    )
    table.append(df)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", expr("int(raise_error('broken'))"))
        )
    with pytest.raises(FileExistsError):
        stale_table.append(df)
    assert folder.read_table("table").collect() == [("a", 1)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"


def test_late_competitor_reprices_only_affected_day(spark, folder):
    rows = [
        make_raw_listing(ours(price=900)),
        make_raw_listing(ours(date_of_extraction=None)),
        make_raw_listing(rivals(700)[0], drop_id=2),
        make_raw_listing(ours(price=1), drop_id=2),
    ]
    raw_df = make_df(spark, "raw_listings", rows)
    published = PublishedFlags(folder)
    published.apply(raw_df.filter("drop_id = 1"))
    original_folders = published.flags.folders["undated"]
    with pytest.raises(Stopped), fail_before_commit(published.flags):
        published.apply(raw_df)

    restarted = PublishedFlags(folder)
    restarted.apply(raw_df)
    flags_df = restarted.flags.read().select(
        "listing_id", "last_drop_id", "peer_count", "final_flag"
    )
    assert sorted(flags_df.collect()) == [(1, 2, 1, "OVERPRICED"), (2, 1, 0, "NO_DATA")]
    assert restarted.flags.folders["undated"] == original_folders


def test_keeps_latest_file_delivery_regardless_of_processing_order(spark, folder):
    raw_df = make_df(
        spark,
        "raw_listings",
        (make_raw_listing(ours(), drop_id) for drop_id in (1, 2, 3)),
    )
    files = DeliveredFiles(folder)

    def apply_deliveries(**drop_ids):
        notices = (
            {"drop_id": n, "file_name": f, "arrived_at": day(n)}
            for f, n in drop_ids.items()
        )
        files.apply(raw_df, make_df(spark, "drop_notices", notices))

    def read_deliveries():
        return sorted(
            files.read().select("file_name", "drop_id", "deliveries").collect()
        )

    apply_deliveries(a=3, b=2)
    original_folders = files.listings.folders
    apply_deliveries(a=1)
    assert files.listings.folders == original_folders
    with pytest.raises(Stopped), fail_before_commit(files.listings):
        apply_deliveries(b=4)
    assert read_deliveries() == [("a", 3, 2), ("b", 2, 1)]
    apply_deliveries(b=4)
    assert read_deliveries() == [("a", 3, 2)]


def test_merge_upserts_full_rows_and_skips_unaffected_partitions(spark, folder):
    undated = {"date_of_extraction": None, "bus_score": None}
    target_rows = [
        ours("1", **undated),
        ours("2"),
        ours("3"),
        ours("4", date_of_extraction=day(1)),
    ]
    source_df = history(
        spark, [ours("1", **undated), ours("2", bus_score=None), ours("5")]
    )
    retained = RetainedHistory(folder)
    retained.start_from(history(spark, [*target_rows, ours("3", price=1)]))
    original_folders = retained.table.folders["2025-03-01"]
    with pytest.raises(Stopped), fail_before_commit(retained.table):
        retained.merge(source_df)

    restarted = RetainedHistory(folder)
    restarted.merge(source_df)
    merged = index_by_key(restarted.table.read(), "departure_time")
    actions = [merged[time]["merge_action"] for time in "12345"]
    assert actions == ["unchanged", "updated", "retained", "retained", "inserted"]
    assert merged["2"]["bus_score"] is None and merged["3"][PRICE] == 700
    assert restarted.table.folders["2025-03-01"] == original_folders


def test_late_row_splits_price_interval(spark, folder):
    def make_observation(extraction_day, price, load_day=11):
        timestamps = {
            "date_of_extraction": day(extraction_day),
            "loaded_at": day(load_day),
        }
        return ours(price=price, listing_id=extraction_day, **timestamps)

    initial_df = history(
        spark,
        [
            make_observation(1, 700),
            make_observation(2, 700),
            make_observation(5, 700),
            ours(doj=day(21)),
        ],
    )
    prices = PriceHistory(folder)
    late_df = history(
        spark, [make_observation(3, 900, 12), make_observation(6, 700, 12)]
    )
    prices.merge(initial_df)
    original_folders = prices.intervals.folders
    with pytest.raises(Stopped), fail_before_commit(prices.intervals):
        prices.merge(late_df)
    prices.merge(initial_df.union(late_df))
    prices.merge(late_df)

    assert prices.sightings.read().count() == 6
    changed_partitions = [
        partition
        for partition, names in prices.intervals.folders.items()
        if names != original_folders[partition]
    ]
    assert [partition[:10] for partition in changed_partitions] == ["2025-03-20"]
    intervals = collect_rows(
        prices.intervals.read(changed_partitions).orderBy("valid_from")
    )
    assert [
        (row["valid_from"], row["valid_to"], row["observations"]) for row in intervals
    ] == [
        (day(1), day(3), 2),
        (day(3), day(5), 1),
        (day(5), None, 2),
    ]
