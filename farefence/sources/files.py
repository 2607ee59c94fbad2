"""Read scraped listings from files."""

import csv
import itertools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from farefence.functions.csv_text import BYTE_ORDER_MARK
from farefence.operators.ordering import with_running_totals
from farefence.operators.skew import find_hot_keys, join_lookup
from farefence.schema import LISTING_COLUMNS, LISTING_TITLES
from farefence.session import configure_session
from farefence.sources.filesystem import FileSystem
from farefence.sources.literals import create_literal_df
from farefence.sources.outputs import CSV_DIALECT
from farefence.sources.workspace import materialize, new_scratch_path

_FILE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_block": "_metadata.file_block_start",
}
_UPLOAD_SCHEMA = "path string, file_name string, uploaded_at timestamp, csv_text string"
_FILE_NAME_BATCH_SIZE = 100_000


def read_scrape(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read listings as strings from a CSV or Parquet file, or a folder of files with one schema.

    The format defaults to the path's extension. Columns may use schema names or CSV header titles.
    Disabling ``multi_line`` makes CSV files splittable, but is safe only if no field has a newline.
    """
    configure_session(spark)
    if (file_format or path.rstrip("/").rpartition(".")[2]).lower() == "csv":
        reader = spark.read.options(**CSV_DIALECT)
        raw_df = reader.csv(path, enforceSchema=False, multiLine=multi_line)
    else:
        raw_df = spark.read.parquet(path)
    raw_df = raw_df.withColumnsRenamed(
        {title: name for name, title in LISTING_TITLES.items()}
    )
    columns_to_cast = [
        name
        for name, dtype in raw_df.dtypes
        if name in LISTING_COLUMNS and dtype != "string"
    ]
    return raw_df.withColumns(
        {name: col(name).cast("string") for name in columns_to_cast}
    )


def with_listing_ids(raw_df: DataFrame) -> DataFrame:
    """Add a sequential ``listing_id`` if missing, so file order breaks ties between duplicates."""
    if "listing_id" in raw_df.columns:
        return raw_df
    indexed_df = with_file_position(raw_df).withColumn(
        "listing_id", monotonically_increasing_id()
    )
    return number_in_file_order(materialize(indexed_df), "listing_id").drop(
        *_FILE_POSITION_COLUMNS
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's source path (``_file``) and block start offset (``_block``) to a file scan."""
    return df.withColumns(
        {name: col(source) for name, source in _FILE_POSITION_COLUMNS.items()}
    )


def number_in_file_order(df: DataFrame, id_column: str) -> DataFrame:
    """Renumber the materialized output of ``with_file_position`` from 1, in file order.

    ``id_column`` numbers the rows in read order. Each block is read sequentially, so its rows
    are already ordered and only the blocks need sorting.
    """
    blocks_df = materialize(
        df.groupBy(*_FILE_POSITION_COLUMNS).agg(
            lit("all").alias("scope"),
            count("*").alias("rows"),
            F.max(id_column).alias("last_read"),
        )
    )
    hot_keys = find_hot_keys(blocks_df, ["scope"])
    totals_df = with_running_totals(
        blocks_df,
        ["scope"],
        list(_FILE_POSITION_COLUMNS),
        {"rows": col("rows")},
        hot_keys,
    )
    offsets_df = materialize(
        totals_df.selectExpr(
            *_FILE_POSITION_COLUMNS, "running_rows - last_read AS _shift"
        )
    )
    joined_df = join_lookup(
        df, offsets_df, list(_FILE_POSITION_COLUMNS), spread_by=[id_column]
    )
    return joined_df.withColumn(id_column, col(id_column) + col("_shift")).drop(
        "_shift"
    )


def read_header(fs: FileSystem, path: str) -> list[str]:
    """Read only the header record of a CSV file. Return an empty list if the file is blank."""
    with fs.lines(path) as lines:
        records = csv.reader(
            line.removeprefix(BYTE_ORDER_MARK) + "\n" for line in lines
        )
        try:
            return next(filter(None, records), [])
        except csv.Error:
            # An unclosed quote produces one oversized field, which matches no expected column.
            return [""]


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of small ``.csv`` files (case-insensitive) into the ``csv_uploads`` schema."""
    configure_session(spark)
    reader = spark.read.options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    files_df = reader.text(folder, wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS uploaded_at",
        "value AS csv_text",
    )
    all_files_df = files_df.unionByName(_list_empty_csv_files(spark, folder))
    return all_files_df.selectExpr("xxhash64(path) AS upload_id", "* EXCEPT (path)")


def _list_empty_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row for each zero-byte CSV file, since Spark's readers skip them."""
    empty_files = (
        (path, path.rpartition("/")[2], datetime.fromtimestamp(modified_at, UTC), "")
        for path, modified_at in FileSystem(spark, folder).empty_files(folder)
        if path.lower().endswith(".csv")
    )
    batch_paths = []
    for batch in iter(
        lambda: list(itertools.islice(empty_files, _FILE_NAME_BATCH_SIZE)), []
    ):
        batch_paths.append(new_scratch_path(spark))
        create_literal_df(spark, batch, _UPLOAD_SCHEMA).write.parquet(batch_paths[-1])
    return spark.read.schema(_UPLOAD_SCHEMA).parquet(*batch_paths)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of files under ``path`` without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"concat_ws('-', count(*), {digest_expr})").first()[0]
