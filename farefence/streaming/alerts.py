"""Alert the pricing team when an own trip's label changes to URGENT or OPPORTUNITY."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, max_by, struct

from farefence.analyses.trips import recency
from farefence.config import DEFAULTS, PricingConfig
from farefence.schema import SNAPSHOT, STAGE_INPUTS, listing_ddl
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import partition_by_month
from farefence.sources.workspace import materialize
from farefence.stages.urgency import score_listings
from farefence.streaming.base import ListingStream

ALERT_LABELS = ("URGENT", "OPPORTUNITY")

_OWN_TRIP_KEY = ("route_number", "doj", "departure_time", "bus_type")
_ALERT_SCHEMA = (
    "listing_id bigint, loaded_at timestamp, route_number string, doj timestamp,"
    " urgency_label string, previous_label string, revenue_impact_est double"
)


class UrgentAlerts(ListingStream):
    """Scores each load independently and alerts when a trip changes to one of ``ALERT_LABELS``.

    Loads must arrive complete and in order. A micro-batch with several loads, e.g. after downtime,
    produces the same alerts as processing them one at a time.
    """

    input_schema = (
        f"listing_id bigint, {listing_ddl(STAGE_INPUTS)}, loaded_at timestamp"
    )

    def __init__(self, folder: OutputFolder, config: PricingConfig = DEFAULTS) -> None:
        super().__init__(folder, config)
        labels_schema = (
            f"{listing_ddl([*_OWN_TRIP_KEY, SNAPSHOT])}, urgency_label string"
        )
        self.last_labels = folder.partitioned(
            "last_labels", labels_schema, partition_by_month("doj")
        )
        self.alerts = folder.partitioned("alerts", _ALERT_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_labels.has_applied(batch_id):
            return
        new_labels = materialize(self._latest_per_load(batch_df))
        stored_labels = self.last_labels.read(
            self.last_labels.partitions_of(new_labels)
        )

        # Each trip has one row per load. Its stored row has a null loaded_at, so it sorts first.
        trip_window = Window.partitionBy(*_OWN_TRIP_KEY).orderBy("loaded_at")
        max_prior_snapshot = F.max(SNAPSHOT).over(
            trip_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        fresh_labels = (
            new_labels.unionByName(stored_labels, allowMissingColumns=True)
            .withColumn("is_stale", col(SNAPSHOT) <= max_prior_snapshot)
            .filter("is_stale IS NOT TRUE")
        )
        alerts = (
            fresh_labels.withColumn(
                "previous_label", lag("urgency_label").over(trip_window)
            )
            .filter(col("urgency_label").isin(*ALERT_LABELS))
            .filter(
                "loaded_at IS NOT NULL AND urgency_label IS DISTINCT FROM previous_label"
            )
        )
        self.alerts.append(alerts, batch_id)

        latest_labels = fresh_labels.groupBy(*_OWN_TRIP_KEY).agg(
            F.max(SNAPSHOT).alias(SNAPSHOT),
            max_by("urgency_label", SNAPSHOT).alias("urgency_label"),
        )
        self.last_labels.replace(latest_labels, position=batch_id)

    def _latest_per_load(self, batch_df: DataFrame) -> DataFrame:
        with_snapshot = batch_df.filter(isnotnull(SNAPSHOT))
        scored = score_listings(
            with_snapshot, self.config, scope=["loaded_at"], carry=["bus_type"]
        )
        row = struct("listing_id", SNAPSHOT, "urgency_label", "revenue_impact_est")
        latest = scored.groupBy(*_OWN_TRIP_KEY, "loaded_at").agg(
            max_by(row, recency()).alias("row")
        )
        return latest.select(*_OWN_TRIP_KEY, "loaded_at", "row.*")


def stream_urgent_alerts(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the listing history one load per micro-batch, emitting each alert exactly once."""
    stream = UrgentAlerts(OutputFolder.for_job(spark, "alerts", output_dir), config)
    stream.backfill(
        tables.listing_history(spark, data_dir), arrival="loaded_at", batches=None
    )
    return stream.alerts.read()
