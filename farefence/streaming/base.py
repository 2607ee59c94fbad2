"""Base class for listing streams, providing a file source, checkpointing and backfill.

Micro-batches write through ``PartitionedTable`` with the batch ID as the position, so replaying a
batch after a restart is idempotent. Rows can arrive arbitrarily late, so there is no watermark,
and per-listing state is stored in tables rather than on executors.
"""

import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farefence.config import DEFAULTS, PricingConfig
from farefence.session import unsorted_writes
from farefence.sources.filesystem import FileSystem
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import scratch_scope

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class ListingStream(ABC):
    """A job that streams Parquet files from a directory and writes its tables to ``folder``."""

    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, folder: OutputFolder, config: PricingConfig = DEFAULTS) -> None:
        self.folder = folder
        self.config = config

    def transform(self, listings: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return listings

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one transformed micro-batch to the output tables."""

    def start(self, inbox: str, interval: str | None = None) -> StreamingQuery:
        """Stream ``inbox`` at a trigger ``interval`` such as ``"1 minute"``, or else until drained."""
        reader = self.folder.spark.readStream.schema(self.input_schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(inbox, recursiveFileLookup=True))
            .writeStream.foreachBatch(self._apply_and_tidy)
            .outputMode(self.output_mode)
            .trigger(**trigger)
            .start(checkpointLocation=self.folder.path_of("checkpoint"))
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.folder.spark):
            self.apply_batch(batch_df, batch_id)

    def catch_up(self, inbox: str) -> None:
        """Process the files added since the last run, then stop."""
        self.start(inbox).awaitTermination()

    def backfill(
        self, history_df: DataFrame, arrival: str, batches: int | None = 3
    ) -> None:
        """Replay historical rows through a new stream, in ascending order of the ``arrival`` column.

        Rows with the same ``arrival`` share a batch. If ``batches`` is None, ``arrival`` must be a
        timestamp, and each distinct value gets its own batch. Files are moved to ``inbox`` in the
        job's output folder, where live files can be added later. An interrupted backfill resumes.
        """
        fs = FileSystem(self.folder.spark, self.folder.path)
        pending_dir = self.folder.path_of("backfill")
        inbox = self.folder.path_of("inbox")
        if not fs.exists(pending_dir):
            staging_dir = self.folder.path_of(f"_backfill-{uuid.uuid4().hex}")
            batched = self._in_batches(history_df, arrival, batches)
            with unsorted_writes(batched.sparkSession):
                batched.write.partitionBy("batch").parquet(staging_dir)
            fs.move(staging_dir, pending_dir)
        if fs.exists(inbox):
            self.catch_up(inbox)
        for name in sorted(
            fs.names_in(pending_dir), key=lambda name: int(name.split("=")[1])
        ):
            fs.move(f"{pending_dir}/{name}", f"{inbox}/{name}")
            self.catch_up(inbox)

    def _in_batches(
        self, history_df: DataFrame, arrival: str, batches: int | None
    ) -> DataFrame:
        columns = StructType.fromDDL(self.input_schema).names
        if batches is None:
            return history_df.selectExpr(
                *columns, f"coalesce(unix_micros({arrival}), 0) AS batch"
            )
        quantiles = [n / batches for n in range(1, batches + 1)]
        boundaries = history_df.select(percentile_approx(arrival, quantiles)).scalar()
        batch_expr = f"size(filter(cuts, cut -> cut < {arrival})) AS batch"
        return history_df.withColumn("cuts", boundaries).selectExpr(
            *columns, batch_expr
        )
