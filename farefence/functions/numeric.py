"""Rounding and division helpers for the pricing rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, when

COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that comparisons do not depend on summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def round_amount(amount: Column) -> Column:
    """Round a monetary amount to six decimals, then half-to-even to a whole number."""
    return bround(F.round(amount, 6), 0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return numerator / when(denominator > 0, denominator)


def share_of(condition: Column) -> Column:
    """Aggregate to the fraction of rows that satisfy ``condition``, ignoring nulls."""
    return avg(condition.cast("int"))
