"""Stage 2: derive the columns that peer matching and flagging work with."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, lit

from farefence.config import DEFAULTS, PricingConfig
from farefence.functions import features
from farefence.operators.ordering import with_global_row_number
from farefence.operators.quantiles import exact_quantiles
from farefence.operators.skew import join_lookup
from farefence.schema import SNAPSHOT
from farefence.sources.workspace import materialize

FEATURE_COLUMNS = (
    "row_id",
    "is_own",
    "day_type",
    "departure_mins",
    "bus_category",
    "occupancy_pct",
    "srp_rank_num",
    "srp_total_listings",
    "fare_min_price",
    "discounted_min_price",
    "discount_amount",
    "rating_band",
    "review_tier",
    "op_listing_count",
    "operator_size",
    "days_to_departure",
    "dtd_bucket",
)

# What is assumed for an optional column that was dropped for being constant. A coach feature is
# taken to have been true throughout.
_OPTIONAL_COLUMN_DEFAULTS = {
    "is_ac": "true",
    "is_seater": "true",
    "is_sleeper": "true",
    "available_seats": "bigint(null)",
    "total_seats": "bigint(null)",
    "number_of_reviews": "bigint(null)",
    "total_ratings": "double(null)",
    "bus_score": "double(null)",
    "srp_rank": "''",
    "fare_list": "''",
    "discounted_prices": "''",
}


def with_default_columns(listings: DataFrame) -> DataFrame:
    """Fill in the optional columns that ``listings`` lacks."""
    absent = [
        name for name in _OPTIONAL_COLUMN_DEFAULTS if name not in listings.columns
    ]
    return listings.withColumns(
        {name: expr(_OPTIONAL_COLUMN_DEFAULTS[name]) for name in absent}
    )


@functools.cache
def _build_row_features(
    config: PricingConfig, rated: bool
) -> tuple[dict[str, Column], ...]:
    """The feature expressions in two steps, of which the second reads the first."""
    col = F.col
    direct = {
        "is_own": col("operator_name").eqNullSafe(config.our_operator),
        "day_type": features.day_type(col("doj"), config.weekend_days),
        "departure_mins": features.parse_time_minutes(col("departure_time")),
        "bus_category": features.bus_category(
            col("is_ac"), col("is_seater"), col("is_sleeper")
        ),
        "occupancy_pct": features.occupancy(col("total_seats"), col("available_seats")),
        "srp_rank_num": features.parse_rank_part(col("srp_rank"), 1),
        "srp_total_listings": features.parse_rank_part(col("srp_rank"), 2),
        "fare_min_price": features.lowest_fare(col("fare_list")),
        "discounted_min_price": coalesce(
            features.lowest_fare(col("discounted_prices")), lit(0.0)
        ),
        "rating_band": (
            features.rating_band(col("total_ratings")) if rated else lit("Unknown")
        ),
        "review_tier": features.review_tier(
            col("number_of_reviews"), config.review_tier1_min, config.review_tier2_min
        ),
        "days_to_departure": datediff("doj", SNAPSHOT),
    }
    derived = {
        "discount_amount": features.discount_amount(
            col("fare_min_price"), col("discounted_min_price")
        ),
        "dtd_bucket": features.lead_time_bucket(col("days_to_departure")),
    }
    return direct, derived


def with_row_features(
    listings: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Add the features that a row has by itself. Those that nobody reads are never computed."""
    absent = [
        name for name in _OPTIONAL_COLUMN_DEFAULTS if name not in listings.columns
    ]
    direct, derived = _build_row_features(config, rated="total_ratings" not in absent)
    return (
        with_default_columns(listings)
        .withColumns(direct)
        .withColumns(derived)
        .drop(*absent)
    )


def compute_operator_sizes(
    listings: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """One row per operator: its listings, its size class and the thresholds between the classes."""
    count = F.count("*").alias("op_listing_count")
    scope = lit("all").alias("scope")
    counts = materialize(listings.groupBy("operator_name").agg(count, scope))
    fractions = {
        "large_threshold": config.operator_size_large_pct,
        "small_threshold": config.operator_size_small_pct,
    }
    thresholds = exact_quantiles(
        counts, ["scope"], "op_listing_count", fractions
    ).first()
    large, small = (
        F.round(lit(thresholds[name] if thresholds else None).cast("double"), 6)
        for name in fractions
    )
    return counts.drop("scope").withColumns(
        {
            "operator_size": features.size_class(
                F.col("op_listing_count"), large, small
            ),
            "large_threshold": large,
            "small_threshold": small,
        }
    )


def with_operator_size(
    listings: DataFrame,
    config: PricingConfig = DEFAULTS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``op_listing_count`` and ``operator_size``, going by ``counted`` if that is given."""
    sizes = compute_operator_sizes(listings if counted is None else counted, config)
    sizes = sizes.drop("large_threshold", "small_threshold")
    return join_lookup(
        listings, sizes, ["operator_name"], spread_by=["listing_id"], how="left"
    )


def with_features(listings: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Add all features to a stored table, including those that depend on the other rows."""
    numbered = with_global_row_number(listings, ["listing_id"], "row_id", start=0)
    return with_row_features(
        with_operator_size(numbered, config, counted=listings), config
    )
