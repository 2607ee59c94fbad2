"""Match own departures with competitors that depart around the same time.

Own listings with the same market and departure minute have the same peers. That combination is a
*slot*, and peers are computed once per slot rather than per listing. A competitor can match at
most ``2 * window + 1`` departure minutes, so the work scales linearly with the number of
listings, even if a third of them share one market.

Markets are checked for skew first. If all are small, rows are partitioned by market and every step
reuses that shuffle. Otherwise each step pre-aggregates before shuffling, and skewed markets are
split by departure band and salted. In both cases the task count is based on the listing count.
Adaptive query execution would use the compressed size, which is a poor estimate of join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    SaltSpec,
    find_hot_keys_by_side,
    salted_join,
    compute_num_partitions,
)
from farefence.schema import MARKET_KEY
from farefence.stages.features import with_default_columns

SLOT_KEY = ("market", "minute")

# Estimated join fan-out: the number of slots a competitor matches in a busy market.
SLOTS_PER_COMPETITOR = 20


def count_listings_within(count: Column, minutes: int, *partition_cols: str) -> Column:
    """Sum a per-minute count over the departures that are at most ``minutes`` away."""
    if minutes < 0:
        return lit(0).cast("bigint")
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("minute")
        .rangeBetween(-minutes, minutes)
    )
    return when(isnotnull("minute"), F.sum(count).over(window)).otherwise(0)


def choose_window(
    tight_count: Column, wide_count: Column, config: PricingConfig
) -> dict[str, Column]:
    """Return ``window_used_mins`` and ``peer_count``, widening once if there are too few peers."""
    has_enough_peers = tight_count >= config.min_peer_group
    tight_mins = config.departure_window_mins
    wide_mins = config.departure_window_relaxed_mins
    return {
        "window_used_mins": when(has_enough_peers, tight_mins).otherwise(wide_mins),
        "peer_count": when(has_enough_peers, tight_count).otherwise(wide_count),
    }


@dataclass(frozen=True)
class Markets:
    """Listings with their features, plus ``market``, ``minute`` and ``price`` columns.

    ``market`` is a struct, so the join key still matches for listings with a null snapshot.
    ``many_own`` and ``many_competitors`` hold the hot market keys for each side of the join.
    ``banded`` splits all markets by departure band, which helps if they span much more than a day.
    ``tasks`` is the parallelism of the peer join; 1 means the join is small and Spark decides.
    """

    listings: DataFrame
    config: PricingConfig
    many_own: HotKeys = NO_HOT_KEYS
    many_competitors: HotKeys = NO_HOT_KEYS
    banded: bool = False
    tasks: int = 1

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        config: PricingConfig = DEFAULTS,
        key: Sequence[str] = MARKET_KEY,
        minute: str = "departure_mins",
        fan_out: int = SLOTS_PER_COMPETITOR,
        size: int | None = None,
    ) -> Self:
        """Group listings into markets by ``key``, using the ``minute`` column for departure gaps.

        Triggers a count of the listings unless their row count is passed as ``size``.
        """
        listings = with_default_columns(features_df).withColumns(
            {
                "market": struct(*key),
                "minute": col(minute).cast("bigint"),
                "price": col(config.price_column),
            }
        )
        own_hot_keys, competitor_hot_keys = find_hot_keys_by_side(
            listings, ["market"], col("is_own"), fan_out
        )
        size = listings.count() if size is None else size
        num_tasks = compute_num_partitions(
            listings.sparkSession, size * fan_out // SLOTS_PER_COMPETITOR
        )
        return cls(listings, config, own_hot_keys, competitor_hot_keys, tasks=num_tasks)

    @property
    def own(self) -> DataFrame:
        """Listings from our own operator."""
        return self.listings.filter("is_own")

    @property
    def competitors(self) -> DataFrame:
        """Competitor listings with a non-null price."""
        return self.listings.filter("NOT is_own AND price IS NOT NULL")

    @cached_property
    def crowded(self) -> HotKeys:
        """Market keys that are hot on either side of the join."""
        return self.many_own | self.many_competitors

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition by market, unless markets will be split by banding or salting."""
        if self.crowded or self.banded:
            return df
        if self.tasks == 1:
            return df.repartition("market")
        return df.repartition(self.tasks, "market")

    def per_minute(
        self, df: DataFrame, by: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate listings by market, departure minute and the columns in ``by``."""
        return self.laid_out(df).groupBy(*SLOT_KEY, *by).agg(*aggregates)

    def slots(self, by: Sequence[str] = (), also: Sequence[Column] = ()) -> DataFrame:
        """Return one row per slot with its departure window, counting peers without a join.

        The counts are ``own_listings``, ``candidates``, ``within_tight``, ``within_wide`` and
        ``peer_count``. ``by`` adds grouping columns from the own listings. ``also`` adds
        aggregates over both own and competitor listings departing in that minute.

        The window functions run over pre-aggregated counts, with one row per market and departure
        minute regardless of the number of listings.
        """
        eligible = self.listings.filter("is_own OR price IS NOT NULL")
        minute_counts = self.per_minute(
            eligible.withColumns({name: when(col("is_own"), col(name)) for name in by}),
            by,
            expr("count_if(is_own) AS own_listings"),
            expr("count_if(NOT is_own) AS departing"),
            *also,
        )
        departures = col("departing")
        config = self.config
        market_window = Window.partitionBy("market").orderBy("minute")
        market_window = market_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counts = {
            "candidates": F.sum(departures).over(market_window),
            "within_tight": count_listings_within(
                departures, config.departure_window_mins, "market"
            ),
            "within_wide": count_listings_within(
                departures, config.departure_window_relaxed_mins, "market"
            ),
        }
        return (
            minute_counts.withColumns(counts)
            .filter("own_listings > 0")
            .withColumns(choose_window(col("within_tight"), col("within_wide"), config))
            .drop("departing")
        )

    def offers(self, by: Sequence[str], also: Sequence[Column] = ()) -> DataFrame:
        """Aggregate competitors by market, minute and ``by``, with the row count as ``weight``."""
        return self.per_minute(self.competitors, by, expr("count(*) AS weight"), *also)

    def within_window(
        self,
        slots: DataFrame,
        offers: DataFrame,
        slot_salt: SaltSpec = SaltSpec(),
        same: Sequence[str] = (),
    ) -> DataFrame:
        """Range join slots to the offers within their ``window_used_mins``, adding the ``gap``.

        ``same`` lists additional equi-join keys.
        """
        salt_cols = [name for name in offers.columns if name not in SLOT_KEY]
        offers = offers.withColumnRenamed("minute", "peer_minute")
        if self.crowded or self.banded:
            minute = col("minute")
            window_mins = greatest("window_used_mins", lit(0))
            bands = sequence(
                self._band(minute - window_mins), self._band(minute + window_mins)
            )
            joined = salted_join(
                self._with_band(slots, explode(bands)),
                self._with_band(offers, self._band(col("peer_minute"))),
                ["market", "band", *same],
                slot_salt,
                SaltSpec(self.many_competitors, salt_cols),
                min_tasks=self.tasks,
            ).drop("band")
        else:
            joined = slots.join(offers.hint("merge"), ["market", *same])
        gap = expr("abs(minute - peer_minute)")
        return (
            joined.withColumn("gap", gap)
            .filter("gap <= window_used_mins")
            .drop("peer_minute")
        )

    def _band(self, minute: Column) -> Column:
        config = self.config
        width = max(
            config.departure_window_mins, config.departure_window_relaxed_mins, 1
        )
        band = floor(minute / width)
        return (
            band if self.banded else when(col("market_pieces") > 1, band).otherwise(0)
        )

    def _with_band(self, df: DataFrame, band: Column) -> DataFrame:
        annotated = df if self.banded else self.crowded.with_pieces(df, "market_pieces")
        return annotated.withColumn("band", band).drop("market_pieces")

    def onto_own(
        self, slot_stats: DataFrame, join_keys: Sequence[str] = SLOT_KEY
    ) -> DataFrame:
        """Left join own listings to ``slot_stats``, salting hot market keys."""
        salt = SaltSpec(self.many_own, ["listing_id"])
        return salted_join(self.own, slot_stats, join_keys, salt, how="left")
