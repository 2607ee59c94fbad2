"""Incrementally join own and competitor listings, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.skew import SaltSpec
from farefence.schema import SNAPSHOT, STAGE_INPUTS, listing_ddl
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import partition_by_day
from farefence.stages.features import with_row_features
from farefence.stages.markets import SLOT_KEY, Markets
from farefence.streaming.base import ListingStream

_PAIR_SCHEMA = (
    "own_listing_id bigint, competitor_listing_id bigint, departure_gap_mins int,"
    " within_tight_window boolean, own_price double, competitor_price double"
)


class PeerPairs(ListingStream):
    """Appends each own/competitor listing pair within the relaxed departure window exactly once.

    A stream-stream join would keep every listing in state indefinitely and process each market in
    a single task. Instead, each batch is joined with the stored listings in the affected day
    partitions only.
    """

    input_schema = f"listing_id bigint, {listing_ddl(STAGE_INPUTS)}"

    def __init__(self, folder: OutputFolder, config: PricingConfig = DEFAULTS) -> None:
        super().__init__(folder, config)
        state_schema = (
            f"listing_id bigint, {listing_ddl(['route_number', 'doj', SNAPSHOT])},"
            f" bus_category string, is_own boolean, departure_mins int,"
            f" {config.price_column} double, batch_id bigint"
        )
        self.arrived = folder.partitioned(
            "arrived", state_schema, partition_by_day(SNAPSHOT)
        )
        self.pairs = folder.partitioned("peer_pairs", _PAIR_SCHEMA)

    def transform(self, listings: DataFrame) -> DataFrame:
        return with_row_features(listings, self.config).select(
            *self.arrived.columns[:-1]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrived.append(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)
        markets = Markets.of(
            self.arrived.read(self.arrived.partitions_of(batch_df)), self.config
        )
        is_new = col("batch_id") == batch_id
        new_own_pairs = self._pair(
            markets, markets.own.filter(is_new), markets.competitors
        )
        new_competitor_pairs = self._pair(
            markets, markets.own.filter(~is_new), markets.competitors.filter(is_new)
        )
        self.pairs.append(new_own_pairs.unionByName(new_competitor_pairs), batch_id)

    def _pair(
        self, markets: Markets, own: DataFrame, competitors: DataFrame
    ) -> DataFrame:
        window_expr = f"{self.config.departure_window_relaxed_mins} AS window_used_mins"
        pairs = markets.within_window(
            own.selectExpr(
                *SLOT_KEY,
                "listing_id AS own_listing_id",
                "price AS own_price",
                window_expr,
            ),
            competitors.selectExpr(
                *SLOT_KEY,
                "listing_id AS competitor_listing_id",
                "price AS competitor_price",
            ),
            SaltSpec(markets.many_own, ["own_listing_id"]),
        )
        within_tight_expr = (
            f"gap <= {self.config.departure_window_mins} AS within_tight_window"
        )
        return pairs.selectExpr(
            "*", "int(gap) AS departure_gap_mins", within_tight_expr
        )


def stream_peer_pairs(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the listing history, pairing own listings with candidate peers once both have arrived."""
    stream = PeerPairs(OutputFolder.for_job(spark, "peer-pairs", output_dir), config)
    stream.backfill(tables.listing_history(spark, data_dir), arrival="listing_id")
    return stream.pairs.read()
