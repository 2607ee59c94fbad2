"""Parse scraped text into typed values. These expressions never raise on malformed input.

The ``parse_*`` functions expect text already cleaned by ``strip`` or ``trim``.
"""

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null markers used by scrapers and spreadsheets. Matching is case-sensitive.
NULL_VALUES = "NA na N/A n/a n.a. N.A. none None null NULL NaN nan #N/A <NA>".split()

_TRUE_VALUES = ["1", *map("".join, itertools.product("tT", "rR", "uU", "eE"))]
_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_PLAIN_DECIMAL = r"^[+-]?\d++\.?\d*+\z"
_YEAR_LAST_DATE = r"^(\d\d)([-/])(\d\d)\2(\d{4})"
_YEARS_1678_TO_2261 = r"2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89]"
_ISO_TIMESTAMP = (
    rf"^({_YEARS_1678_TO_2261})-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim(text: Column) -> Column:
    """Apply ``strip`` with a fast path that benefits materialized columns."""
    # Most values start and end with visible ASCII, and checking for that is cheaper than trimming.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = text.between("!", "~") & last_byte.between("!", "~")
    return when(is_trimmed, text).otherwise(strip(text))


def parse_text(text: Column) -> Column:
    """Replace nulls and null markers with the empty string, leaving other text unchanged."""
    return when(~text.isin(NULL_VALUES), text).otherwise("")


def parse_flag(text: Column) -> Column:
    """Parse ``1`` and case-insensitive ``true`` as true; anything else, even null, as false."""
    return coalesce(text.isin(_TRUE_VALUES), lit(False))


def parse_number(text: Column) -> Column:
    """Parse a finite number, or return null. A plain cast would also accept ``7d`` and ``inf``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero; return 0 if invalid or it overflows 64 bits."""
    number = text.try_cast("double")
    truncated = when(
        text.rlike(_PLAIN_DECIMAL), substring_index(text, ".", 1).try_cast("bigint")
    ).when(text.rlike(_NUMBER) & (F.abs(number) < 2.0**63), number.try_cast("bigint"))
    return coalesce(truncated, lit(0))


def parse_timestamp(text: Column, *, day_first: bool) -> Column:
    """Parse an ISO or year-last date with an optional ``HH:mm:ss``; return null if invalid.

    ``day_first`` sets the field order of year-last dates, with no fallback to the other order.
    """
    iso = regexp_replace(text, _YEAR_LAST_DATE, "$4-$3-$1" if day_first else "$4-$1-$3")
    return try_to_timestamp(regexp_extract(iso, _ISO_TIMESTAMP, 0))
