"""Test that late-arriving rows reprice only their markets and match a full-day recompute."""

from dataclasses import replace
from unittest import mock

from farefence.config import DEFAULTS
from farefence.incremental import published_flags
from farefence.incremental.published_flags import PublishedFlags
from farefence.sources.outputs import OutputFolder
from farefence.stages.urgency import score_listings
from tests.builders import day, make_df, make_listing, ours, make_raw_listing

DAY = "2025-03-10"


def drop(drop_id: int, *rows: tuple[int | None, dict]) -> list[dict]:
    return [
        make_raw_listing(row, drop_id, listing_id=listing_id)
        for listing_id, row in rows
    ]


def ingest_drops(published: PublishedFlags, spark, *drops: list[dict]) -> list[tuple]:
    published.apply(make_df(spark, "raw_listings", sum(drops, [])))
    return sorted(
        published.flags.read()["listing_id", "last_drop_id", "peer_count"].collect()
    )


def test_late_row_is_appended_and_reprices_only_affected_market(spark, folder):
    initial_drop = drop(1, *((n, ours(route_number=str(n))) for n in range(20)))
    late_drop = drop(2, (20, make_listing("Rival")), (21, ours(price=1)))
    published = PublishedFlags(folder)
    scored_counts = []

    def score_listings_spy(listings, config):
        scored_counts.append(listings.count())
        return score_listings(listings, config)

    with mock.patch.object(published_flags, "score_listings", score_listings_spy):
        flags = ingest_drops(published, spark, initial_drop, late_drop)
    assert flags == [(n, 2, int(n == 7)) for n in range(20)]
    assert scored_counts == [20, 2]
    paths = [
        folder.path_of(f"validated/{name}") for name in published.validated.folders[DAY]
    ]
    assert [spark.read.parquet(path).count() for path in paths] == [20, 1]


def test_late_rows_with_lower_duplicate_or_null_ids_and_null_keys(either, tmp_path):
    null_keys = {"date_of_extraction": None, "route_number": None}
    superseded, redelivered = ({"date_of_extraction": day(n)} for n in (1, 2))
    initial_drop = drop(
        1,
        (10, ours(**null_keys)),
        (20, ours(**superseded)),
        (21, make_listing("Rival", **superseded)),
        (30, ours(**redelivered)),
        (40, ours()),
        (40, ours(route_number="8")),
    )
    late_drop = drop(
        2,
        (50, make_listing("Rival", **null_keys)),
        (51, ours(is_ac=False, **null_keys)),
        # Deduplication keeps the lower ID, which moves this competitor to another market.
        (1, make_listing("Rival", is_ac=False, **superseded)),
        (30, ours(**redelivered)),
        (52, make_listing("Rival")),
        (52, make_listing("Rival")),
        (None, make_listing("Rival", route_number="8")),
    )
    published = PublishedFlags(OutputFolder(either, str(tmp_path)))
    flags = ingest_drops(published, either, initial_drop, late_drop)
    assert flags == [(10, 2, 1), (20, 2, 0), (30, 2, 0), (40, 2, 0), (40, 2, 1)]
    validated_ids = sorted(
        row.listing_id for row in published.validated.read().collect()
    )
    assert validated_ids == [1, 10, 20, 30, 40, 40, 50, 52]


def test_config_change_reprices_entire_affected_day(spark, folder):
    ingest_drops(
        PublishedFlags(folder), spark, drop(1, (1, ours()), (2, make_listing("Rival")))
    )
    reconfigured = PublishedFlags(folder, replace(DEFAULTS, our_operator="Rival"))
    assert ingest_drops(reconfigured, spark, drop(2, (3, ours(route_number="8")))) == [
        (2, 2, 1)
    ]


def test_compacts_day_partition_above_folder_limit(spark, folder, monkeypatch):
    monkeypatch.setattr(published_flags, "MAX_DAY_FOLDERS", 2)
    published = PublishedFlags(folder)
    drops = (drop(n, (n, ours(route_number=str(n)))) for n in (1, 2, 3))
    assert ingest_drops(published, spark, *drops) == [(1, 3, 0), (2, 3, 0), (3, 3, 0)]
    assert len(published.validated.folders[DAY]) == 1
