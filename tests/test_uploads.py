"""Tests for manually uploaded CSV files, using Python's csv module as the reference parser."""

import csv
import io

import pytest

from farefence.definitions import sql_definitions
from farefence.plans.uploads import (
    check_csv_headers,
    ingest_csv_folder,
    ingest_csv_uploads,
)
from farefence.schema import LISTING_COLUMNS, LISTING_KEY, LISTING_TITLES, PRICE
from tests.builders import csv_text, day, ours, rivals, make_raw_listing, write_tables
from tests.comparing import assert_same_rows, index_by_key, collect_rows, run_sql

LISTING_HEADERS = set(LISTING_TITLES.values())

# The malformed data in these files is synthetic.
EDGE_CASE_ROW = make_raw_listing(
    ours(), bus_type='Sleeper, "2+1"\r\n\nlong', seat_prices='"' * 30_000
)
ROWS = [EDGE_CASE_ROW, *map(make_raw_listing, rivals(600, 800))]
MALFORMED_LINES = "\n\nshort\n" + "long," * 40 + "\n"
MIXED_CSV = (
    csv_text([*ROWS, EDGE_CASE_ROW, make_raw_listing(ours("1:00"), doj="xx")])
    + MALFORMED_LINES
)
CSV_FILE_CONTENTS = [
    MIXED_CSV,
    "\N{BYTE ORDER MARK}"
    + csv_text(ROWS, lineterminator="\r\n", quoting=csv.QUOTE_ALL).rstrip(),
    "\n" + csv_text(ROWS, [*reversed(LISTING_COLUMNS), "Note", "DOJ", "Note", ""]),
    csv_text(ROWS, LISTING_COLUMNS[1:]),
    csv_text(ROWS).lower(),
    csv_text([]) + '""\n \n',
    "",
    None,
]


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, tmp_path, sample_dir):
    uploads = (
        {
            "upload_id": upload_id,
            "file_name": "a.csv",
            "uploaded_at": day(1),
            "csv_text": text,
        }
        for upload_id, text in enumerate(CSV_FILE_CONTENTS)
    )
    return (
        write_tables(tmp_path, csv_uploads=uploads)
        if request.param == "awkward"
        else sample_dir
    )


def read_uploads(data_dir):
    for upload in collect_rows(run_sql("FROM csv_uploads", data_dir)):
        text = (upload["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        yield upload, header, records


def test_header_check_matches_reference_parser(spark, data_dir):
    expected = [
        {
            "upload_id": upload["upload_id"],
            "file_name": upload["file_name"],
            "accepted": LISTING_HEADERS <= set(header),
            "missing_columns": sorted(LISTING_HEADERS - set(header)),
            "extra_columns": sorted(set(header) - LISTING_HEADERS),
            "record_count": len(records),
            "malformed_records": sum(len(record) != len(header) for record in records),
        }
        for upload, header, records in read_uploads(data_dir)
    ]
    assert_same_rows(collect_rows(check_csv_headers(spark, data_dir)), expected)


def test_ingestion_matches_reference_parser(spark, data_dir, tmp_path):
    raw_rows = [
        {"drop_id": upload["upload_id"], "listing_id": record_no}
        | {name: record[header.index(title)] for name, title in LISTING_TITLES.items()}
        for upload, header, records in read_uploads(data_dir)
        for record_no, record in enumerate(records, start=1)
        if LISTING_HEADERS <= set(header) and len(record) == len(header)
    ]
    raw_dir = write_tables(tmp_path / "raw", raw_listings=raw_rows)
    typed_rows = collect_rows(
        run_sql(sql_definitions()["coerce_listing_types"], raw_dir)
    )
    expected_by_key = {}
    for row in sorted(typed_rows, key=lambda row: row["listing_id"]):
        row["upload_id"], row["record_no"] = row.pop("drop_id"), row.pop("listing_id")
        if row["doj"] is not None and row[PRICE] is not None:
            expected_by_key.setdefault(
                tuple(row[name] for name in ("upload_id", *LISTING_KEY)), row
            )
    assert expected_by_key
    assert_same_rows(
        collect_rows(ingest_csv_uploads(spark, data_dir)), expected_by_key.values()
    )


def test_folder_ingestion_loads_valid_records_and_quarantines_rejects(
    spark, tmp_path, folder
):
    files = {
        "mixed.csv": MIXED_CSV,
        "narrow.csv": CSV_FILE_CONTENTS[3],
        "torn.csv": '"never closed,\n',
    }
    files |= {
        "empty.csv": "",
        "_hidden.csv": "",
        "deep/B.CSV": csv_text([make_raw_listing(ours("3:00"))]),
    }
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    loaded_df = ingest_csv_folder(spark, str(tmp_path / "in"), folder.path)

    assert loaded_df.filter("departure_time = '3:00'").count() == 1
    valid_records = index_by_key(
        loaded_df.filter("departure_time <> '3:00'"), "record_no"
    )
    assert (
        valid_records.keys() == {1, 2, 3}
        and valid_records[1]["bus_type"] == EDGE_CASE_ROW["bus_type"]
    )
    rejected_files = index_by_key(folder.read_table("refused_files"), "file_name")
    assert rejected_files.keys() == {"narrow.csv", "torn.csv", "empty.csv"}
    assert rejected_files["empty.csv"]["missing_columns"] == sorted(LISTING_HEADERS)
    assert rejected_files["narrow.csv"]["missing_columns"] == ["Route Number"]
    rejection_reasons = dict(
        folder.read_table("dropped_records").select("record_no", "reason").collect()
    )
    assert rejection_reasons == {
        4: "duplicate",
        5: "bad_doj",
        6: "malformed",
        7: "malformed",
    }
