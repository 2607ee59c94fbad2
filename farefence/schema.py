"""Listing schema and key definitions."""

from collections.abc import Iterable

# Required columns of every scrape: (column name, CSV header, type after ingestion).
LISTING_FIELDS = (
    ("route_number", "Route Number", "string"),
    ("date_of_extraction", "Date of Extraction", "timestamp"),
    ("departure_date", "Departure Date", "string"),
    ("srp_rank", "SRP Rank", "string"),
    ("operator_name", "Operator", "string"),
    ("bus_type", "Bus Type", "string"),
    ("is_ac", "Is AC", "boolean"),
    ("is_seater", "Is Seater", "boolean"),
    ("is_sleeper", "Is Sleeper", "boolean"),
    ("departure_time", "Departure Time", "string"),
    ("arrival_time", "Arrival Time", "string"),
    ("journey_duration_min", "Journey Duration (Min)", "double"),
    ("doj", "DOJ", "timestamp"),
    ("fare_list", "Fare List", "string"),
    ("discounted_prices", "Discounted Prices", "string"),
    ("weighted_average_price", "Weighted Average Price", "double"),
    ("seat_prices", "Seat Prices", "string"),
    ("available_seats", "Available Seats", "bigint"),
    ("total_seats", "Total Seats", "bigint"),
    ("available_window_seats", "Available Window Seats", "bigint"),
    ("available_single_seats", "Available Single Seats", "bigint"),
    ("available_aisle_seats", "Available Aisle Seats", "bigint"),
    ("available_upper_seats", "Available Upper Seats", "bigint"),
    ("available_lower_seats", "Available Lower Seats", "bigint"),
    ("bp_count", "BP Count", "double"),
    ("dp_count", "DP Count", "double"),
    ("total_ratings", "Total Ratings", "double"),
    ("number_of_reviews", "Number of Reviews", "bigint"),
    ("bus_score", "Bus Score", "double"),
    ("is_seat_layout_available", "Is Seat Layout Available", "boolean"),
    ("is_live_tracking_available", "Is Live Tracking Available", "boolean"),
    ("is_m_ticket_enabled", "Is M-Ticket Enabled", "boolean"),
)

LISTING_COLUMNS = tuple(name for name, _, _ in LISTING_FIELDS)
LISTING_TITLES = {name: title for name, title, _ in LISTING_FIELDS}
LISTING_TYPES = {name: data_type for name, _, data_type in LISTING_FIELDS}
FLAG_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if LISTING_TYPES[name] == "boolean"
)
# Type conversion fills missing strings, booleans and counts, so only these columns remain nullable.
NULLABLE_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if LISTING_TYPES[name] in ("double", "timestamp")
)

PRICE = "weighted_average_price"
SNAPSHOT = "date_of_extraction"

# A trip is one bus on one journey date; a listing is a snapshot of a trip from one scrape.
TRIP_KEY = ("route_number", "doj", "operator_name", "departure_time", "bus_type")
LISTING_KEY = (*TRIP_KEY, SNAPSHOT)
# This sort order clusters listings by snapshot and keeps a bus's dates adjacent for compression.
STORED_KEY = (
    SNAPSHOT,
    "route_number",
    "operator_name",
    "bus_type",
    "departure_time",
    "doj",
)

# A market is the set of listings that a passenger would compare.
MARKET_KEY = ("route_number", "doj", SNAPSHOT, "bus_category")

# Listing columns read by the stages downstream of ingestion.
STAGE_INPUTS = (
    *LISTING_KEY,
    PRICE,
    "fare_list",
    "discounted_prices",
    "is_ac",
    "is_seater",
    "is_sleeper",
    "available_seats",
    "total_seats",
    "bus_score",
    "total_ratings",
    "number_of_reviews",
    "srp_rank",
)


def listing_ddl(columns: Iterable[str] = LISTING_COLUMNS) -> str:
    """Return a DDL schema string for the given listing columns, using post-ingestion types."""
    return ", ".join(f"{name} {LISTING_TYPES[name]}" for name in columns)
