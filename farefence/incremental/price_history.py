"""SCD Type 2 price history, with one row per interval in which a trip's price was unchanged.

A late-arriving row can split an existing interval, which requires the underlying observations.
These are stored alongside the intervals and used to recompute every trip affected by a load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farefence.analyses.trips import price_intervals
from farefence.operators.skew import SaltSpec, find_hot_keys, salted_join
from farefence.schema import LISTING_KEY, PRICE, TRIP_KEY, listing_ddl
from farefence.sources.outputs import OutputFolder
from farefence.sources.partitioned import ROUTE_BUCKETS, partition_by_journey
from farefence.sources.workspace import materialize, scratch_scope

_OBSERVATIONS_SCHEMA = f"listing_id bigint, {listing_ddl([*LISTING_KEY, PRICE])}"
_INTERVALS_SCHEMA = (
    f"listing_id bigint, {listing_ddl([*TRIP_KEY, PRICE])}, valid_from timestamp,"
    " valid_to timestamp, last_seen timestamp, observations bigint, is_current boolean"
)


class PriceHistory:
    """Price intervals and their observations, partitioned by journey day and route bucket."""

    def __init__(
        self, folder: OutputFolder, route_buckets: int = ROUTE_BUCKETS
    ) -> None:
        partition_expr = partition_by_journey(route_buckets)
        self.sightings = folder.partitioned(
            "sightings", _OBSERVATIONS_SCHEMA, partition_expr
        )
        self.intervals = folder.partitioned(
            "price_intervals", _INTERVALS_SCHEMA, partition_expr
        )

    def merge(self, loads: DataFrame) -> None:
        """Merge complete loads in ``loaded_at`` order. Listings may arrive arbitrarily late.

        Loads up to and including the last merged one are skipped, so replays are idempotent.
        """
        loads = loads.withColumn("load", expr("coalesce(unix_micros(loaded_at), 0)"))
        latest_load = loads.agg(F.max("load")).first()[0]
        if latest_load is None or self.intervals.has_applied(latest_load):
            return
        self.sightings.append(
            _filter_loads_after(loads, self.sightings.position), latest_load
        )
        with scratch_scope(loads.sparkSession):
            updated_intervals = self._renew(
                _filter_loads_after(loads, self.intervals.position)
            )
            self.intervals.replace(updated_intervals, position=latest_load)

    def _renew(self, loads: DataFrame) -> DataFrame:
        """Return the updated intervals for all partitions affected by ``loads``."""
        if not self.intervals.folders:
            return price_intervals(self.sightings.read())
        partitions = self.intervals.partitions_of(loads)
        observations = self.sightings.read(partitions)
        trips = loads.selectExpr(*TRIP_KEY, "true AS touched").distinct()
        salt = SaltSpec(find_hot_keys(observations, TRIP_KEY), ["listing_id"])
        recomputed = price_intervals(
            materialize(salted_join(observations, trips, TRIP_KEY, salt))
        )
        existing = salted_join(
            self.intervals.read(partitions), trips, TRIP_KEY, salt, how="left"
        )
        return (
            existing.filter("touched IS NULL").drop("touched").unionByName(recomputed)
        )


def _filter_loads_after(loads: DataFrame, position: int | None) -> DataFrame:
    return loads if position is None else loads.filter(col("load") > position)
