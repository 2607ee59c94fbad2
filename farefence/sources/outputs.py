"""Read and write the tables in a job's output folder."""

from dataclasses import dataclass
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join

from farefence.session import configure_session, small_splits
from farefence.sources.partitioned import PartitionedTable
from farefence.sources.workspace import new_persistent_path

# RFC 4180 quoting. Whitespace and wall-clock times are preserved, and nulls are left empty.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
# Maximum number of rows that a spreadsheet can open.
SPREADSHEET_ROWS = 1_048_576
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named tables, stored as part files under ``<name>.parquet`` or ``<name>.csv``."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, output_dir: str | None) -> Self:
        """Return the folder at ``output_dir`` if given, otherwise a new one named after the job."""
        return cls(spark, output_dir or new_persistent_path(spark, job))

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back.

        Uses Zstandard compression unless the caller has set a codec for the session.
        """
        path = self.path_of(f"{name}.parquet")
        codec = self.spark.conf.get(_CODEC_SETTING, "zstd")
        with small_splits(rows.sparkSession):
            rows.write.mode("overwrite").parquet(path, compression=codec)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_csv(self, name: str, rows: DataFrame, gzip: bool = False) -> None:
        """Overwrite a CSV table. Sort order is preserved across the numbered part files."""
        array_columns = [
            column for column, dtype in rows.dtypes if dtype == "array<string>"
        ]
        flattened_df = rows.withColumns(
            {column: array_join(column, "; ") for column in array_columns}
        )
        writer = flattened_df.write.mode("overwrite").options(**CSV_DIALECT)
        writer.csv(self.path_of(f"{name}.csv"), compression="gzip" if gzip else None)

    def publish(
        self, name: str, rows: DataFrame, gzip_if_long: bool = False
    ) -> DataFrame:
        """Overwrite a table as both Parquet and CSV, computing it only once, and return it.

        ``gzip_if_long`` compresses the CSV files if the table exceeds the spreadsheet row limit.
        """
        stored_df = self.write_table(name, rows)
        self.write_csv(
            name, stored_df, gzip=gzip_if_long and stored_df.count() > SPREADSHEET_ROWS
        )
        return stored_df

    def publish_in_order(
        self, name: str, rows: DataFrame, gzip_if_long: bool = False
    ) -> DataFrame:
        """Like ``publish``, but cache sorted rows because a Parquet scan would lose their order."""
        with small_splits(rows.sparkSession):
            rows.persist(StorageLevel.DISK_ONLY)
            try:
                stored_df = self.write_table(name, rows)
                self.write_csv(
                    name,
                    rows,
                    gzip=gzip_if_long and stored_df.count() > SPREADSHEET_ROWS,
                )
                return stored_df
            finally:
                rows.unpersist()

    def partitioned(
        self, name: str, schema: str, by: Column | None = None
    ) -> PartitionedTable:
        """Open a partitioned table for incremental updates. A new table starts empty."""
        return PartitionedTable(self.spark, self.path_of(name), schema, by)

    def read_table(self, name: str) -> DataFrame:
        """Read the current rows of a plain Parquet or partitioned table."""
        configure_session(self.spark)
        if PartitionedTable.exists(self.spark, self.path_of(name)):
            return PartitionedTable(self.spark, self.path_of(name)).read()
        return self.spark.read.parquet(self.path_of(f"{name}.parquet"))

    def read_csv(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a CSV table. All columns are strings unless a schema is given."""
        reader = self.spark.read.options(**CSV_DIALECT)
        return reader.csv(
            self.path_of(f"{name}.csv"), schema, enforceSchema=False, multiLine=True
        )
