"""Expressions that derive a listing's features from its typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    get,
    greatest,
    least,
    lit,
    sort_array,
    split,
    split_part,
    transform,
    try_divide,
    weekday,
    when,
)

from farefence.functions.cells import parse_number, strip

# Lead-time buckets: label, first day and last day. The day of departure counts as past.
LEAD_TIME_BUCKETS = (
    ("Past", -998, 0),
    ("0-7 days", 1, 7),
    ("8-14 days", 8, 14),
    ("15-30 days", 15, 30),
    ("31-60 days", 31, 60),
    ("60+ days", 61, 999),
)
RATING_BANDS = ("A", "B", "C", "D", "Unknown")
REVIEW_TIERS = ("Tier1", "Tier2", "Tier3")

# Fast path: most values use a standard format that needs no per-token trimming or validation.
_STANDARD_TIME_PATTERN = r"^\d\d:\d\d(?::|\z)"
_STANDARD_FARES_PATTERN = r"^\d{1,9}+(?:-\d{1,9}+)*+\z"

_TIME_PART_PATTERN = r"\p{IsWhite_Space}*+[+-]?\d{1,6}\p{IsWhite_Space}*+"
_TIME_PATTERN = rf"^{_TIME_PART_PATTERN}:{_TIME_PART_PATTERN}(:|\z)"


def _split_and_strip(text: Column, separator: str, part_num: int) -> Column:
    return strip(split_part(text, lit(separator), lit(part_num)))


def day_type(journey_date: Column, weekend_days: Sequence[int]) -> Column:
    """Classify a date as ``Weekend`` or ``Weekday``, with days numbered from Monday = 0."""
    return when(weekday(journey_date).isin(list(weekend_days)), "Weekend").otherwise(
        "Weekday"
    )


def parse_time_minutes(text: Column) -> Column:
    """Parse ``22:30`` or ``22:30:00`` into minutes after midnight. Ranges are not checked."""
    fast_path = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast(
        "int"
    )
    hours, minutes = (
        _split_and_strip(text, ":", part_num).try_cast("int") for part_num in (1, 2)
    )
    return when(text.rlike(_STANDARD_TIME_PATTERN), fast_path).when(
        text.rlike(_TIME_PATTERN), hours * 60 + minutes
    )


def bus_category(is_ac: Column, is_seater: Column, is_sleeper: Column) -> Column:
    """Categorize a bus, defaulting to ``AC_Seater`` if it is neither a seater nor a sleeper."""
    return (
        when(
            is_ac & is_sleeper,
            when(is_seater, "AC_Semi_Sleeper").otherwise("AC_Sleeper"),
        )
        .when(~is_ac & is_seater, "Non_AC_Seater")
        .when(~is_ac & is_sleeper, "Non_AC_Sleeper")
        .otherwise("AC_Seater")
    )


def occupancy(total_seats: Column, available_seats: Column) -> Column:
    """Return the fraction of seats sold, clamped to [0, 1], or null without valid seat counts."""
    unsold = least(greatest(available_seats, lit(0)), total_seats)
    has_seat_counts = (total_seats > 0) & available_seats.isNotNull()
    return when(has_seat_counts, try_divide(total_seats - unsold, total_seats))


def parse_rank_part(search_rank: Column, part_num: int) -> Column:
    """Parse the result position (part 1) or page size (part 2) from a rank such as ``4/61``."""
    return parse_number(_split_and_strip(search_rank, "/", part_num))


def lowest_fare(fares: Column) -> Column:
    """Return the lowest fare in a list like ``690-730``; null if empty or any fare is invalid."""
    raw_tokens = split(fares, "-")
    tokens = array_remove(transform(raw_tokens, strip), "")
    # An invalid token parses to null and sorts first, which makes the result null.
    min_fare = get(sort_array(transform(tokens, parse_number)), 0)
    fast_path = array_min(raw_tokens.try_cast("array<double>"))
    return when(fares.rlike(_STANDARD_FARES_PATTERN), fast_path).when(
        fares != "", min_fare
    )


def discount_amount(fare: Column, discounted_fare: Column) -> Column:
    """Return the discount on the lowest fare: 0 without an offer, negative if it costs more."""
    return coalesce(when(discounted_fare > 0, fare - discounted_fare), lit(0.0))


def rating_band(rating: Column) -> Column:
    """Bucket the mean star rating into bands ``A`` to ``D``. Unrated buses are in band ``D``."""
    return (
        when(rating >= 4.5, "A")
        .when(rating >= 4.0, "B")
        .when(rating >= 3.5, "C")
        .otherwise("D")
    )


def review_tier(reviews: Column, tier1_min: int, tier2_min: int) -> Column:
    """Bucket the passenger review count into ``Tier1`` to ``Tier3``."""
    return (
        when(reviews >= tier1_min, "Tier1")
        .when(reviews >= tier2_min, "Tier2")
        .otherwise("Tier3")
    )


def size_class(listing_count: Column, large_min: Column, small_max: Column) -> Column:
    """Classify a count as ``Large``, ``Small`` or ``Medium``, in that order of precedence."""
    return (
        when(listing_count >= large_min, "Large")
        .when(listing_count <= small_max, "Small")
        .otherwise("Medium")
    )


def lead_time_bucket(days: Column) -> Column:
    """Return the bucket label for the days to departure, or null if out of range."""
    return coalesce(
        *(
            when(days.between(lower, upper), label)
            for label, lower, upper in LEAD_TIME_BUCKETS
        )
    )
