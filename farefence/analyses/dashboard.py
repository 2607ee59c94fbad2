"""Dashboard tables that can be displayed without further transformation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    to_date,
    when,
)

from farefence.analyses.reports import count_labels
from farefence.config import DEFAULTS, PricingConfig
from farefence.functions.flags import ACTIONABLE_FLAGS
from farefence.functions.labels import translate
from farefence.functions.numeric import share_of
from farefence.functions.urgency import report_order
from farefence.stages.urgency import summary_metrics

_RED, _AMBER, _BLUE, _GREEN, _GREY = (
    "#C62828",
    "#EF8F00",
    "#1565C0",
    "#2E7D32",
    "#757575",
)

# Colours for flags and urgency labels; unmapped labels default to grey.
LABEL_COLOURS = {
    "OVERPRICED": _RED,
    "OVERPRICED_JUSTIFIED": _AMBER,
    "UNDERPRICED": _BLUE,
    "OK": _GREEN,
    "URGENT": _RED,
    "HIGH": _RED,
    "OPPORTUNITY": _BLUE,
    "MONITOR": _AMBER,
    "REVIEW": _AMBER,
    "INVESTIGATE": _AMBER,
    "CONSIDER_RAISE": _BLUE,
    "OPTIMAL": _GREEN,
}

# Percent deviation from the peer median, as (label, exclusive upper bound).
DEVIATION_BANDS = (
    ("Far below", -20.0),
    ("Below", -5.0),
    ("In line", 5.0),
    ("Above", 20.0),
    ("Far above", float("inf")),
)

BREAKDOWNS = (
    "route_number",
    "extraction_date",
    "bus_category",
    "day_type",
    "dtd_bucket",
)


def _label_colour(label_column: str) -> Column:
    return coalesce(translate(col(label_column), LABEL_COLOURS), lit(_GREY))


def build_listing_facts(
    scored: DataFrame, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Build the fact table: one row per own listing, with dates, display bands and colours."""
    occupancy = col("occupancy_pct")
    deviation = col("price_deviation_pct")
    occupancy_band = (
        when(occupancy.isNull(), "Unknown")
        .when(occupancy < config.occupancy_low, "Low")
        .when(occupancy > config.occupancy_high, "High")
        .otherwise("Medium")
    )
    deviation_bands = (
        when(deviation < limit, label) for label, limit in DEVIATION_BANDS
    )
    return scored.select(
        "listing_id",
        "route_number",
        to_date("doj").alias("journey_date"),
        to_date("date_of_extraction").alias("extraction_date"),
        "departure_time",
        "day_type",
        "bus_category",
        coalesce("dtd_bucket", lit("Unknown")).alias("dtd_bucket"),
        "own_price",
        "peer_median_price",
        deviation,
        coalesce(*deviation_bands, lit("Unknown")).alias("deviation_band"),
        occupancy,
        occupancy_band.alias("occupancy_band"),
        "peer_count",
        "confidence",
        "final_flag",
        _label_colour("final_flag").alias("flag_colour"),
        "urgency_label",
        _label_colour("urgency_label").alias("urgency_colour"),
        report_order(col("urgency_label")).alias("urgency_order"),
        "urgency_action",
        col("final_flag").isin(*ACTIONABLE_FLAGS).alias("is_actionable"),
        "revenue_impact_est",
    )


def build_label_dimension(facts: DataFrame, legend: DataFrame) -> DataFrame:
    """Build the label dimension by adding each label's count, share and colour to the legend."""
    return count_labels(facts, legend).withColumn("colour", _label_colour("label_name"))


def compute_measures(
    facts: DataFrame, breakdowns: Sequence[str] = BREAKDOWNS
) -> DataFrame:
    """Aggregate summary metrics overall and by each breakdown dimension in a single pass."""
    members = (col(name).cast("string") for name in breakdowns)
    breakdown_map = map_from_arrays(
        lit(["all", *breakdowns]), array(lit("all"), *members)
    )
    return (
        facts.select("*", explode(breakdown_map).alias("breakdown", "member"))
        .groupBy("breakdown", "member")
        .agg(
            *summary_metrics(),
            share_of(col("is_actionable")).alias("actionable_share"),
            avg("occupancy_pct").alias("avg_occupancy"),
        )
    )
