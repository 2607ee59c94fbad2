"""Expressions that derive urgency and recommended actions from price flags and occupancy."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from farefence.config import PricingConfig
from farefence.functions.flags import ACTIONABLE_FLAGS
from farefence.functions.labels import translate
from farefence.functions.numeric import round_amount


class Urgency(NamedTuple):
    """An urgency score from 0 to 4 and the recommended action for the pricing team."""

    score: int
    action: str


# Urgency labels, in report order.
URGENCIES = {
    "URGENT": Urgency(
        4, "Cut the fare now: it is above the market and seats are not selling"
    ),
    "HIGH": Urgency(3, "Move the fare toward the market before sales stall"),
    "OPPORTUNITY": Urgency(
        4, "Raise the fare: it is below the market and the bus is filling"
    ),
    "MONITOR": Urgency(
        2, "Keep the premium for as long as sales or quality support it"
    ),
    "REVIEW": Urgency(
        2, "Check whether the fare needs to be this far below the market"
    ),
    "INVESTIGATE": Urgency(
        1, "Look past the fare: the bus is cheap and still not selling"
    ),
    "INVESTIGATE_EARLY": Urgency(
        1, "Look again nearer departure: booking has barely begun"
    ),
    "CONSIDER_RAISE": Urgency(1, "Try a higher fare on the last seats"),
    "OPTIMAL": Urgency(0, "Leave the fare as it is"),
    "SKIP": Urgency(0, "Set the fare by hand: there is nothing to compare it with"),
    "UNKNOWN": Urgency(0, "Check the input: its price flag is not recognised"),
}


def urgency_label(
    flag: Column, occupancy: Column, days_to_departure: Column, config: PricingConfig
) -> Column:
    """Derive urgency from the final flag and occupancy. Null occupancy is neither low nor high."""
    is_low_occupancy = occupancy < config.occupancy_low
    is_high_occupancy = occupancy > config.occupancy_high
    overpriced_label = (
        when(is_low_occupancy, "URGENT")
        .when(is_high_occupancy, "MONITOR")
        .otherwise("HIGH")
    )
    underpriced_label = (
        when(is_high_occupancy, "OPPORTUNITY")
        .when(
            is_low_occupancy & (days_to_departure > config.early_booking_days),
            "INVESTIGATE_EARLY",
        )
        .when(is_low_occupancy, "INVESTIGATE")
        .otherwise("REVIEW")
    )
    is_nearly_sold_out = occupancy > config.occupancy_consider_raise
    return (
        when(
            flag == "OK",
            when(is_nearly_sold_out, "CONSIDER_RAISE").otherwise("OPTIMAL"),
        )
        .when(flag == "OVERPRICED", overpriced_label)
        .when(flag == "UNDERPRICED", underpriced_label)
        .when(flag == "OVERPRICED_JUSTIFIED", "MONITOR")
        .when(flag.isin("NO_DATA", "NO_PEERS"), "SKIP")
        .otherwise("UNKNOWN")
    )


def urgency_score(label: Column) -> Column:
    """Return the score for an urgency label."""
    return translate(
        label, {name: urgency.score for name, urgency in URGENCIES.items()}
    )


def urgency_action(label: Column) -> Column:
    """Return the recommended action for an urgency label."""
    return translate(
        label, {name: urgency.action for name, urgency in URGENCIES.items()}
    )


def report_order(label: Column) -> Column:
    """Return an urgency label's sort position in the report. Unlisted labels sort last."""
    positions = {name: position for position, name in enumerate(URGENCIES)}
    return coalesce(translate(label, positions), lit(len(positions)))


def revenue_impact(flag: Column, deviation: Column, seats: Column) -> Column:
    """Estimate a mispriced listing's revenue impact as absolute price deviation times seats."""
    impact = round_amount(F.abs(deviation) * coalesce(seats, lit(0)))
    return when(flag.isin(*ACTIONABLE_FLAGS), impact).otherwise(0.0)
