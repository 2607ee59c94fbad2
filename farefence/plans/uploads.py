"""Jobs that validate and ingest manually uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from farefence.sources import tables
from farefence.sources.files import read_upload_folder
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages import uploads


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the required columns before ingestion."""
    return uploads.inspect_uploads(tables.csv_uploads(spark, data_dir))


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded files into one validated table, quarantining invalid files and records."""
    folder = OutputFolder.for_job(spark, "uploads", output_dir)
    return publish_uploads(tables.csv_uploads(spark, data_dir), folder)


def ingest_csv_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Ingest a folder of CSV files in the same way as ``ingest_csv_uploads``."""
    return publish_uploads(
        read_upload_folder(spark, csv_dir), OutputFolder(spark, output_dir)
    )


def publish_uploads(files_df: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write the valid listings, rejected files and dropped records; return the valid listings."""
    rejected_df = uploads.check_headers(files_df).filter("NOT accepted")
    folder.write_table(
        "refused_files", rejected_df.select("upload_id", "file_name", "missing_columns")
    )
    parsed_df = materialize(uploads.parse_uploads(files_df))
    valid_df = folder.write_table(
        "uploaded_listings", uploads.deduplicate_valid_records(parsed_df)
    )
    folder.write_table("dropped_records", uploads.dropped_records(parsed_df, valid_df))
    return valid_df
