"""Data diagnostics for a pricing run, to catch scrapes that would otherwise fail silently."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from farefence.analyses.data_quality import CLASS_COLUMNS, label_columns
from farefence.config import PricingConfig
from farefence.functions.features import LEAD_TIME_BUCKETS
from farefence.operators.profiling import count_values
from farefence.schema import MARKET_KEY

SCHEMA = (
    "check_name string, detail string, row_count bigint, level string, message string"
)

# Check name -> SQL predicate matching invalid listings.
FAULT_CONDITIONS = {
    "unreadable_departures": "departure_mins IS NULL",
    "past_journeys": "days_to_departure < 0",
}
# These checks are always reported, even when their count is zero.
CHECK_DESCRIPTIONS = {
    "own_listings": "listings are our own",
    "competitor_listings": "listings are of competitors",
    "candidate_pairs": "pairs of an own listing and a competitor share a market",
    "peer_pairs": "of those pairs leave close enough together to be peers",
    "relaxed_listings": "own listings needed the wider window",
    "unmatched_listings": "own listings have no peer",
    "unreadable_departures": "listings have a departure time that cannot be read",
    "past_journeys": "listings are of journeys before their snapshot",
}

_NONZERO_CHECKS = ("own_listings", "candidate_pairs")
_UNREADABLE_TEXT = "unreadable_text"
_MAX_TEXT_SAMPLES = 5


def diagnose(
    featured: DataFrame, final: DataFrame, config: PricingConfig
) -> list[tuple]:
    """Run checks on the featured and final tables and collect a few dozen ``SCHEMA`` rows."""
    not_relaxed = (
        f"window_used_mins <=> {config.departure_window_mins} OR peer_count = 0"
    )
    listing_checks = {
        "own_listings": "is_own",
        "competitor_listings": "NOT is_own",
        **FAULT_CONDITIONS,
    }
    own_listing_checks = {
        "relaxed_listings": f"NOT ({not_relaxed}) OR peer_count < {config.min_peer_group}",
        "unmatched_listings": "peer_count = 0",
    }

    def compute_counts(
        df: DataFrame, conditions: dict[str, str], columns: dict
    ) -> DataFrame:
        checks = {
            name: when(expr(condition), "") for name, condition in conditions.items()
        }
        return count_values(df, checks | columns)

    competitor_count = f"count_if(NOT is_own AND {config.price_column} IS NOT NULL)"
    pairs = featured.groupBy(*MARKET_KEY).agg(
        expr(f"count_if(is_own) * {competitor_count} AS pairs")
    )
    unparsed = (
        featured.filter(FAULT_CONDITIONS["unreadable_departures"])
        .groupBy("departure_time")
        .count()
    )
    top_unparsed = unparsed.orderBy(desc("count"), "departure_time").limit(
        _MAX_TEXT_SAMPLES
    )
    metrics = (
        compute_counts(
            featured, listing_checks, {name: col(name) for name in CLASS_COLUMNS}
        )
        .union(compute_counts(final, own_listing_checks, label_columns()))
        .union(pairs.selectExpr("'candidate_pairs'", "''", "sum(pairs)"))
        .union(final.selectExpr("'peer_pairs'", "''", "sum(peer_count)"))
        .union(top_unparsed.select(lit(_UNREADABLE_TEXT), "departure_time", "count"))
    )
    counts = Counter({(name, ""): 0 for name in CHECK_DESCRIPTIONS})
    counts.update({("dtd_bucket", label): 0 for label, *_ in LEAD_TIME_BUCKETS})
    counts.update(
        {(check, detail): n or 0 for check, detail, n in sorted(metrics.collect())}
    )
    return [
        (*key, n, _level(key[0], n), _message(*key, n)) for key, n in counts.items()
    ]


def _level(check: str, row_count: int) -> str:
    return (
        "WARN"
        if check in (FAULT_CONDITIONS if row_count else _NONZERO_CHECKS)
        else "INFO"
    )


def _message(check: str, detail: str, row_count: int) -> str:
    if check == _UNREADABLE_TEXT:
        return f"{row_count} listings give {detail!r} as their departure time"
    return f"{row_count} " + CHECK_DESCRIPTIONS.get(
        check, f"listings have the {check} {detail}"
    )
