"""Test that output tables are compressed and written from input splits that fit in memory."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from farefence.plans import maintenance, pricing
from farefence.plans.run import STAGES
from farefence.sources import outputs
from farefence.sources.outputs import OutputFolder
from tests.builders import day, make_listing, make_raw_listing, write_tables

SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = str(16 * 1024 * 1024)
NUM_ROUTES = 60
OWN_LISTING_TABLES = ("peer_summary", "flags", "final_output")
LISTINGS = [
    make_listing(operator, route_number=str(route))
    for route in range(NUM_ROUTES)
    for operator in ("Ownline", "Rival")
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a single file drop in which ``bp_count`` is constant except for one null."""
    return write_tables(
        tmp_path_factory.mktemp("routes"),
        raw_listings=(
            make_raw_listing(row, bp_count="2" if n else None)
            for n, row in enumerate(LISTINGS)
        ),
        listing_history=LISTINGS[:NUM_ROUTES],
        drop_notices=[{"drop_id": 1, "file_name": "a.csv", "arrived_at": day(1)}],
    )


@pytest.fixture
def split_sizes(monkeypatch) -> list[str]:
    """Record the configured split size at each write of full listings, pairs or benchmarks."""
    sizes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **options) -> None:
        if {"fare_list", "confidence"} & set(writer._df.columns):
            sizes.append(writer._spark.conf.get(SPLIT_SIZE_CONFIG_KEY))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sizes


def list_part_files(folder: OutputFolder, name: str) -> list[Path]:
    return sorted(Path(folder.path_of(name)).glob("part-*"))


def get_compression_codecs(folder: OutputFolder, table: str) -> set[str]:
    footers = map(pq.read_metadata, list_part_files(folder, f"{table}.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@pytest.mark.parametrize(
    "job, writes",
    [
        (pricing.resume_pricing_run, 6),
        (pricing.ingest_listings, 2),
        (maintenance.upsert_listing_history, 3),
        (maintenance.replace_resent_drops, 2),
    ],
)
def test_listing_writes_use_small_input_splits(
    spark, data_dir, split_sizes, job, writes
):
    job(spark, data_dir)
    assert split_sizes == [SMALL_SPLIT_BYTES] * writes
    assert spark.conf.get(SPLIT_SIZE_CONFIG_KEY, None) is None


def test_preserves_user_configured_split_size_and_codec(spark, tmp_path, split_sizes):
    session = spark.newSession()
    session.conf.set(SPLIT_SIZE_CONFIG_KEY, "1g")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    folder = OutputFolder(session, str(tmp_path))
    folder.write_table("fares", session.range(3).toDF("fare_list"))
    assert split_sizes == ["1g"] and session.conf.get(SPLIT_SIZE_CONFIG_KEY) == "1g"
    assert get_compression_codecs(folder, "fares") == {"SNAPPY"}


@pytest.mark.parametrize(
    "fitting, ending", [(NUM_ROUTES, ".csv"), (NUM_ROUTES - 1, ".gz")]
)
def test_resumed_run_compresses_output_tables(
    folder, data_dir, monkeypatch, fitting, ending
):
    monkeypatch.setattr(outputs, "SPREADSHEET_ROWS", fitting)
    pricing.resume_pricing_run(folder.spark, data_dir, output_dir=folder.path)
    for table in OWN_LISTING_TABLES:
        assert {part.suffix for part in list_part_files(folder, f"{table}.csv")} == {
            ending
        }
        assert folder.read_csv(table).count() == NUM_ROUTES
    output_parts = map(pd.read_csv, list_part_files(folder, "final_output.csv"))
    assert [rank for part in output_parts for rank in part.priority_rank] == list(
        range(1, NUM_ROUTES + 1)
    )
    assert [get_compression_codecs(folder, stage.table) for stage in STAGES] == [
        {"ZSTD"}
    ] * len(STAGES)
