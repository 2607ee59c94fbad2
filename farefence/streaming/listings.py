"""Streaming jobs that validate listings, maintain the latest prices and monitor scrapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from farefence.analyses.trips import recency
from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.skew import broadcast_if_small
from farefence.schema import (
    LISTING_COLUMNS,
    LISTING_KEY,
    PRICE,
    SNAPSHOT,
    TRIP_KEY,
    listing_ddl,
)
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import (
    ROUTE_BUCKETS,
    partition_by_day,
    partition_by_journey,
    partition_by_month,
)
from farefence.sources.workspace import materialize
from farefence.stages.ingest import coerce_types, defect, validate_listings
from farefence.streaming.base import ListingStream

LATENESS_THRESHOLD = "48 HOURS"
_LINEAGE_SCHEMA = "listing_id bigint, drop_id bigint"


class DeduplicatedListings(ListingStream):
    """Validates and deduplicates scraped rows, which must arrive in ascending ``listing_id`` order."""

    input_schema = ", ".join(
        [_LINEAGE_SCHEMA, *(f"{name} string" for name in LISTING_COLUMNS)]
    )

    def __init__(self, folder: OutputFolder) -> None:
        super().__init__(folder)
        typed_schema = f"{_LINEAGE_SCHEMA}, {listing_ddl()}"
        self.validated = folder.partitioned(
            "validated", typed_schema, partition_by_day(SNAPSHOT)
        )
        self.quarantine = folder.partitioned(
            "quarantine", f"{self.input_schema}, reason string"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_df = coerce_types(batch_df.select(struct("*").alias("raw"), "doj", PRICE))
        invalid_df = typed_df.select("raw.*", defect().alias("reason")).filter(
            "reason IS NOT NULL"
        )
        self.quarantine.append(invalid_df, batch_id)

        partitions = self.validated.partitions_of(
            coerce_types(batch_df.select(SNAPSHOT))
        )
        deduplicated = validate_listings(
            batch_df, seen=self.validated.read(partitions), arranged=True
        )
        self.validated.append(deduplicated, batch_id, arranged=True)


class LatestPrices(ListingStream):
    """Upserts the latest observation of each trip, along with its total observation count."""

    input_schema = (
        f"{listing_ddl(TRIP_KEY)}, listing_id bigint,"
        f" {listing_ddl([SNAPSHOT, PRICE, 'available_seats'])}"
    )

    def __init__(
        self, folder: OutputFolder, route_buckets: int = ROUTE_BUCKETS
    ) -> None:
        super().__init__(folder)
        schema = f"{self.input_schema}, sightings bigint"
        self.prices = folder.partitioned(
            "latest_prices", schema, partition_by_journey(route_buckets)
        )

    def transform(self, listings: DataFrame) -> DataFrame:
        return listings.filter(isnotnull(SNAPSHOT)).withColumn("sightings", lit(1))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(self._per_trip(batch_df))
        existing = self.prices.read(self.prices.partitions_of(updates))
        updated_keys = broadcast_if_small(
            updates.select(struct(*TRIP_KEY).alias("trip"))
        )
        join_condition = struct(*TRIP_KEY) == col("trip")
        merged = self._per_trip(
            existing.join(updated_keys, join_condition, "left_semi").unionByName(
                updates
            )
        )
        unchanged = existing.join(updated_keys, join_condition, "left_anti")
        self.prices.replace(unchanged.unionByName(merged), position=batch_id)

    @staticmethod
    def _per_trip(df: DataFrame) -> DataFrame:
        latest = max_by(
            struct("listing_id", SNAPSHOT, PRICE, "available_seats"), recency()
        )
        by_trip = df.groupBy(*TRIP_KEY)
        merged = by_trip.agg(
            latest.alias("newest"), F.sum("sightings").alias("sightings")
        )
        return merged.select(*TRIP_KEY, "newest.*", "sightings")


class RouteDayStats(ListingStream):
    """Publishes volume, lateness and price metrics per route and extraction day.

    Running metrics are held in streaming aggregation state, one small entry per route and day.
    """

    input_schema = f"{listing_ddl(['route_number', 'operator_name', SNAPSHOT, PRICE])}, loaded_at timestamp"
    output_mode = "update"

    def __init__(self, folder: OutputFolder, config: PricingConfig = DEFAULTS) -> None:
        super().__init__(folder, config)
        schema = (
            "route_number string, extraction_day date, own_rows bigint, competitor_rows bigint,"
            " own_avg_price double, competitor_avg_price double, competitor_min_price double,"
            " competitor_max_price double, late_rows bigint"
        )
        self.stats = folder.partitioned(
            "route_day_stats", schema, partition_by_month("extraction_day")
        )

    def transform(self, listings: DataFrame) -> DataFrame:
        is_own = col("operator_name") == self.config.our_operator
        own_price = when(is_own, col(PRICE))
        competitor_price = when(~is_own, col(PRICE))
        return (
            listings.filter(isnotnull(SNAPSHOT))
            .groupBy("route_number", to_date(SNAPSHOT).alias("extraction_day"))
            .agg(
                count_if(is_own).alias("own_rows"),
                count_if(~is_own).alias("competitor_rows"),
                avg(own_price).alias("own_avg_price"),
                avg(competitor_price).alias("competitor_avg_price"),
                F.min(competitor_price).alias("competitor_min_price"),
                F.max(competitor_price).alias("competitor_max_price"),
                expr(
                    f"count_if(loaded_at > {SNAPSHOT} + INTERVAL {LATENESS_THRESHOLD}) AS late_rows"
                ),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consume the entire batch, even on replay, so that Spark commits the aggregation state.
        updates = materialize(batch_df)
        existing = self.stats.read(self.stats.partitions_of(updates))
        unchanged = existing.join(
            updates, ["route_number", "extraction_day"], "left_anti"
        )
        self.stats.replace(unchanged.unionByName(updates), position=batch_id)


def stream_first_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream and deduplicate the scraped rows, keeping the first occurrence of each listing."""
    stream = DeduplicatedListings(
        OutputFolder.for_job(spark, "first-listings", output_dir)
    )
    stream.backfill(tables.raw_listings(spark, data_dir), arrival="listing_id")
    return stream.validated.read().select("listing_id", "drop_id", *LISTING_KEY, PRICE)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the listing history into a table of the latest price per trip."""
    stream = LatestPrices(OutputFolder.for_job(spark, "latest-prices", output_dir))
    stream.backfill(tables.listing_history(spark, data_dir), arrival="listing_id")
    return stream.prices.read()


def stream_route_day_stats(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the listing history into scrape volume, lateness and price metrics per route and day."""
    stream = RouteDayStats(
        OutputFolder.for_job(spark, "route-day-stats", output_dir), config
    )
    stream.backfill(tables.listing_history(spark, data_dir), arrival="listing_id")
    return stream.stats.read()
