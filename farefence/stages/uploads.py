"""Ingest manually uploaded CSV files, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    size,
)

from farefence.functions import csv_text
from farefence.operators.relational import deduplicate
from farefence.schema import LISTING_COLUMNS, LISTING_KEY, LISTING_TITLES
from farefence.session import get_shuffle_partitions
from farefence.stages.ingest import coerce_types, defect

RECORD_KEY = ("upload_id", "record_no")


def check_headers(uploads: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, its missing and extra columns and an ``accepted`` flag."""
    header = col("header")
    expected_cols = LISTING_TITLES.values()
    return (
        uploads.withColumn("header", csv_text.first_record(col("csv_text")))
        .withColumn("header", coalesce(csv_text.split_fields(header), array()))
        .withColumn(
            "missing_columns", csv_text.missing_header_columns(header, expected_cols)
        )
        .withColumn(
            "extra_columns", csv_text.extra_header_columns(header, expected_cols)
        )
        .withColumn("accepted", size("missing_columns") == 0)
    )


def _split_into_fields(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per data record with its ``fields``, flagging field count mismatches.

    Records are repartitioned before field splitting, so a large file does not cause a straggler.
    """
    records = posexplode(csv_text.split_records(col("csv_text"))).alias(
        "line", "record"
    )
    return (
        files.withColumn("width", size("header"))
        .select("upload_id", "width", *passthrough_cols, records)
        .filter("line > 0")
        .repartition(get_shuffle_partitions(files.sparkSession), "upload_id", "line")
        .withColumn("fields", csv_text.split_fields(col("record")))
        .withColumn("malformed", size("fields") != col("width"))
    )


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's header validation result and its total and malformed record counts."""
    files = check_headers(uploads)
    counts = (
        _split_into_fields(files)
        .groupBy("upload_id")
        .agg(
            count("*").alias("record_count"),
            count_if("malformed").alias("malformed_records"),
        )
    )
    output_cols = (
        "upload_id",
        "file_name",
        "accepted",
        "missing_columns",
        "extra_columns",
    )
    return files.select(*output_cols).join(counts, "upload_id", "left").fillna(0)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse accepted files into typed records, with a rejection ``reason`` for invalid ones."""
    positions = csv_text.header_positions(col("header"), LISTING_TITLES.values())
    accepted = (
        check_headers(uploads).filter("accepted").withColumn("positions", positions)
    )
    records = _split_into_fields(accepted, "file_name", "positions")
    raw = records.selectExpr(
        "upload_id",
        "bigint(line) AS record_no",
        *(
            f"get(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(LISTING_COLUMNS)
        ),
        "file_name",
        "record",
        "if(malformed, 'malformed', NULL) AS reason",
    )
    return coerce_types(raw).withColumn("reason", coalesce("reason", defect()))


def deduplicate_valid_records(parsed: DataFrame) -> DataFrame:
    """Keep the first valid record for each listing key within each file."""
    valid = parsed.filter("reason IS NULL").drop("file_name", "record", "reason")
    return deduplicate(valid, ["upload_id", *LISTING_KEY], "record_no")


def dropped_records(parsed: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the records not in ``deduplicated``, with their raw text and rejection reason."""
    return parsed.join(deduplicated, list(RECORD_KEY), "left_anti").selectExpr(
        *RECORD_KEY, "file_name", "coalesce(reason, 'duplicate') AS reason", "record"
    )
