"""Test data builders. All operators, fares and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from farefence.schema import (
    LISTING_COLUMNS,
    LISTING_TITLES,
    LISTING_TYPES,
    PRICE,
    SNAPSHOT,
    listing_ddl,
)
from farefence.sources.literals import create_literal_df
from farefence.sources.tables import LEGEND_SCHEMA
from farefence.sources.workspace import materialize
from farefence.stages.features import with_row_features

BULK_LISTING_COUNT = 50_001
RAW_SCHEMA = ", ".join(
    [
        "listing_id bigint",
        "drop_id bigint",
        *(f"{name} string" for name in LISTING_COLUMNS),
    ]
)
SCHEMAS = {
    "raw_listings": RAW_SCHEMA,
    "listing_history": f"listing_id bigint, {listing_ddl()}, loaded_at timestamp",
    "csv_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "price_reviews": "review_id bigint, listing_id bigint, reviewed_at timestamp, verdict string",
    "fare_trials": (
        "lot_id bigint, listing_id bigint, change_pct int, fare double, seats_offered bigint,"
        " seats_sold bigint"
    ),
    "drop_notices": "drop_id bigint, file_name string, arrived_at timestamp",
    "report_labels": LEGEND_SCHEMA,
    "pricing_configs": (
        "config_name string, our_operator string, weekend_days array<int>,"
        " departure_window_mins int, departure_window_relaxed_mins int, min_peer_group int,"
        " iqr_multiplier double, quality_score_threshold double, occupancy_low double,"
        " occupancy_high double, occupancy_consider_raise double"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}
_DEFAULTS_BY_TYPE = {
    "string": "",
    "boolean": False,
    "bigint": 0,
    "double": None,
    "timestamp": None,
}


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a datetime in March 2025 (the 3rd is a Monday); out-of-range days roll into other months."""
    return datetime(2025, 3, 1, hour) + timedelta(days=day_of_month - 1)


def make_listing(
    operator: str, departure: str = "21:00", price: float = 700, **overrides
) -> dict:
    """Build a typed listing. All listings share one market unless changed by ``overrides``."""
    return {
        **{
            name: _DEFAULTS_BY_TYPE[data_type]
            for name, data_type in LISTING_TYPES.items()
        },
        "route_number": "7",
        "doj": day(20),
        SNAPSHOT: day(10),
        "operator_name": operator,
        "departure_time": departure,
        "bus_type": "Sleeper",
        "is_ac": True,
        "is_sleeper": True,
        PRICE: float(price),
        "available_seats": 20,
        "total_seats": 40,
        "bus_score": 4.0,
        "total_ratings": 4.2,
        "loaded_at": day(11),
        **overrides,
    }


def ours(departure: str = "21:00", price: float = 700, **overrides) -> dict:
    return make_listing("Ownline", departure, price, **overrides)


def rivals(*prices: float, departure: str = "21:00", **overrides) -> list[dict]:
    return [
        make_listing(f"Rival {n}", departure, price, **overrides)
        for n, price in enumerate(prices)
    ]


def make_raw_listing(typed: dict, drop_id: int = 1, **cells) -> dict:
    """Convert a typed listing to a raw row of strings, overriding the fields in ``cells``."""
    raw_values = {
        name: None if typed[name] is None else str(typed[name])
        for name in LISTING_COLUMNS
    }
    return {"drop_id": drop_id, **raw_values, **cells}


def assign_listing_ids(rows: Iterable[dict]) -> list[dict]:
    """Default each missing ``listing_id`` to the row's 1-based position."""
    return [
        {"listing_id": listing_id, **row}
        for listing_id, row in enumerate(rows, start=1)
    ]


def _parse_schema_fields(table: str) -> list[list[str]]:
    return [field.split() for field in SCHEMAS[table].split(",")]


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    values = [
        [row.get(name) for name, _ in _parse_schema_fields(table)]
        for row in assign_listing_ids(rows)
    ]
    return create_literal_df(spark, values, SCHEMAS[table])


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "listing_history", rows)


def make_bulk_listings(
    spark: SparkSession, size: int = BULK_LISTING_COUNT, **column_exprs: str
) -> DataFrame:
    """Build ``size`` copies of one own listing, with row features.

    ``column_exprs`` sets columns from SQL expressions, which can reference the copy number ``n``.
    """
    copies = history(spark, [ours()]).withColumn(
        "n", expr(f"explode(sequence(1, {size}))")
    )
    listing_id = xxhash64("n", "operator_name", "route_number")
    listings = copies.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return with_row_features(materialize(listings.withColumn("listing_id", listing_id)))


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in _parse_schema_fields(table)
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(assign_listing_ids(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet; tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)


def csv_text(
    rows: Iterable[dict], columns: Sequence[str] = LISTING_COLUMNS, **dialect
) -> str:
    """Serialize raw rows to CSV, with the column titles as the header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(LISTING_TITLES.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_edge_case_listings(count: int = 600, seed: int = 1) -> list[dict]:
    """Build listings with many ties, duplicates, nulls and invalid values; a third share one market."""
    choice = random.Random(seed).choice
    departure_times = [
        "00:20",
        "19:30",
        "21:00",
        "21:00:00",
        "22:30",
        "23:30",
        "24:10",
        "7:5",
        "TBA",
        "",
    ]
    rows = []
    for i in range(count):
        market = {
            "route_number": choice(["7", "8", ""]),
            "doj": choice([day(20), day(21), day(21, 6), day(23), day(60), day(4000)]),
            SNAPSHOT: choice([day(-20), day(1), day(10), day(10, 17), day(22), None]),
            "is_seater": choice([False, False, True]),
        }
        rows.append(
            make_listing(
                choice(
                    [
                        "Ownline",
                        "Ownline",
                        "ownline",
                        "Alder",
                        "Birch",
                        "Cedar",
                        "\xc9lan",
                        "",
                    ]
                ),
                choice(departure_times),
                choice([-5, 0, 600, 640, 640, 700, 700, 700.1, 810, 7000, 500 + i]),
                fare_list=choice(["690-730", "-720", "abc-5", "", "900 - 610"]),
                discounted_prices=choice(["", "", "650", "800-990", "x"]),
                srp_rank=choice(["4/61", "12/", "30/31", ""]),
                available_seats=choice([-3, 0, 4, 10, 20, 35, 50]),
                total_seats=choice([0, 40, 40, 40]),
                bus_score=choice([None, 3.5, 3.7, 4.0, 4.3, 4.9]),
                total_ratings=choice([None, 3.5, 4.0, 4.1, 4.5, 4.6]),
                number_of_reviews=choice([0, 50, 51, 500]),
                loaded_at=choice([day(2), day(11), day(13), day(30)]),
                **(market if i % 3 else {}),
            )
        )
    hot_trip_rows = (
        ours(
            "06:00",
            choice([500, 500, 900]),
            date_of_extraction=day(-9) + timedelta(minutes=n),
        )
        for n in range(count // 8)
    )
    return assign_listing_ids([*rows, *hot_trip_rows])


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case input tables, using ``make_edge_case_listings`` for history and raw listings."""
    choice = random.Random(2).choice
    listings = make_edge_case_listings()
    corruptions = [
        *[{}] * 8,
        {"doj": "31/02/2025"},
        {"doj": "\t20/03/2025\xa0"},
        {"doj": None, PRICE: None},
        {PRICE: "1,200"},
        {SNAPSHOT: "03-10-2025", "is_ac": "yes"},
        {"operator_name": " N/A ", "total_seats": "4e1"},
    ]
    notices = [
        (1, "a.csv", 1),
        (2, "b c+%41.csv", 3),
        (2, "b c+%41.csv", 3),
        (3, "a.csv", 2),
    ]
    return {
        "listing_history": listings,
        "raw_listings": [
            make_raw_listing(row, choice([1, 2, 3]), **choice(corruptions))
            for row in listings
        ],
        "drop_notices": [
            {"drop_id": drop_id, "file_name": name, "arrived_at": day(arrival_day)}
            for drop_id, name, arrival_day in [*notices, (4, "empty.csv", 4)]
        ],
        "price_reviews": [
            {
                "review_id": review_id,
                "listing_id": choice([None, *range(1, 200)]),
                "reviewed_at": choice([day(25), day(26)]),
                "verdict": choice(["too_high", "fair", "too_low", "Fair", None]),
            }
            for review_id in range(300)
        ],
        "fare_trials": [
            {
                "lot_id": lot_id,
                "listing_id": choice([None, *range(1, 60)]),
                "change_pct": choice([None, -30, 0, 0, 15]),
                "fare": choice(
                    [None, 0, float("nan"), float("inf"), *range(500, 900, 25)]
                ),
                "seats_offered": choice([0, 4, 4, 5, 6]),
                "seats_sold": choice([None, -1, *range(6)]),
            }
            for lot_id in range(600)
        ]
        * 2,
        "pricing_configs": [
            {"config_name": "standard"},
            {"config_name": "nobody", "our_operator": "Own line", "weekend_days": []},
            {
                "config_name": "backward",
                "departure_window_mins": 200,
                "min_peer_group": 9,
            },
            {
                "config_name": "negative",
                "departure_window_mins": -1,
                "iqr_multiplier": -0.5,
            },
            {
                "config_name": "blank",
                "our_operator": "",
                "min_peer_group": 0,
                "occupancy_low": 0.9,
            },
        ],
        "report_labels": [
            {"label_name": "OK", "label_kind": "flag", "meaning": "Inside the fence"},
            {"label_name": "NO_PEERS", "label_kind": "flag"},
            {
                "label_name": "URGENT",
                "label_kind": "other",
                "meaning": "Of no known kind",
            },
        ],
    }
