"""Handle redelivered daily files, where a correction fully replaces the earlier delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, sha2, struct

from farefence.operators.skew import join_lookup
from farefence.schema import LISTING_COLUMNS, listing_ddl
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages.ingest import check_columns, validate_listings

_DELIVERY_SCHEMA = "drop_id bigint, file_name string, arrived_at timestamp"


def arrival_order() -> Column:
    """Return the sort key for a file's deliveries. The latest delivery has the highest key."""
    return struct("arrived_at", "drop_id")


class DeliveredFiles:
    """Validated rows from the latest delivery of each file, partitioned by file name."""

    def __init__(self, folder: OutputFolder) -> None:
        schema = f"listing_id bigint, drop_id bigint, file_name string, {listing_ddl()}"
        self.listings = folder.partitioned("validated", schema, sha2("file_name", 256))
        self.notices = folder.partitioned("deliveries", _DELIVERY_SCHEMA)

    def apply(self, raw: DataFrame, deliveries: DataFrame) -> None:
        """Ingest ``deliveries``, whose rows are in ``raw``. They may be applied in any order.

        A delivery is recorded only after its rows are written, so a failed call is safe to retry.
        """
        check_columns(raw)
        processed = self.notices.read()
        all_deliveries = processed.unionByName(deliveries).distinct()
        latest_drop_id = max_by("drop_id", arrival_order()).alias("drop_id")
        latest_deliveries = all_deliveries.groupBy("file_name").agg(latest_drop_id)
        pending = materialize(latest_deliveries.join(processed, "drop_id", "left_anti"))

        pending_rows = join_lookup(raw, pending, ["drop_id"], spread_by=["listing_id"])
        delivery_key = ["drop_id", "file_name"]
        validated = validate_listings(
            pending_rows, LISTING_COLUMNS, scope=delivery_key, arranged=True
        )
        self.listings.replace(
            validated, self.listings.partitions_of(pending), arranged=True
        )
        self.notices.replace(all_deliveries)

    def read(self) -> DataFrame:
        """Return the stored rows, with each file's delivery count in ``deliveries``."""
        counts = (
            self.notices.read().groupBy("file_name").agg(count("*").alias("deliveries"))
        )
        return join_lookup(
            self.listings.read(), counts, ["file_name"], ["listing_id"], "left"
        )
