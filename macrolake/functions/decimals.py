"""Decimal parsing and averaging of observation values without floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrolake.measures import VALUE_TYPE

# The source's placeholder for a missing value, e.g. on a market holiday.
MISSING_VALUE_MARKER = "."

MILLION = 1_000_000

_SCIENTIFIC_NOTATION_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+\s*\z"


def is_missing(text: Column) -> Column:
    """Check whether `text` is exactly the missing-value marker. Null input returns false."""
    return text.eqNullSafe(MISSING_VALUE_MARKER)


def read_value(text: Column) -> Column:
    """Parse `text` as a decimal with scale 6; return null if missing, malformed or out of range.

    Spark's decimal cast fully expands exponents, so a value like 1e-999999999 would stall or
    fail the task. Values in scientific notation are therefore range-checked as doubles first.
    """
    parsed = text.try_cast(VALUE_TYPE)
    magnitude = F.when(
        text.rlike(_SCIENTIFIC_NOTATION_PATTERN), F.abs(text.try_cast("double"))
    )
    bounded = F.when(magnitude < 1e-7, F.lit(0).cast(VALUE_TYPE)).when(
        magnitude < 1e13, parsed
    )
    # The cast would also accept non-ASCII digits, and is slow to reject the missing-value marker.
    should_cast = (text != MISSING_VALUE_MARKER) & (
        F.length(text) == F.octet_length(text)
    )
    return F.when(text.contains("e") | text.contains("E"), bounded).when(
        should_cast, parsed
    )


def unrounded_mean(total: Column, count: Column) -> Column:
    """Divide a decimal total by its count to 16 decimal places; return null if the count is 0.

    `avg` keeps only 10 places, which can push a large group's mean across a rounding tie. The
    cast limits the precision of the total so that the quotient gets the larger scale.
    """
    return F.try_divide(total.cast("decimal(28,6)"), count.cast("bigint"))


def exact_mean(value: Column | str) -> Column:
    """Aggregate decimal values to their mean, rounded half away from zero to six places."""
    return unrounded_mean(F.sum(value), F.count(value)).cast(VALUE_TYPE)


def to_millionths(value: Column) -> Column:
    """Convert a decimal with scale 6 to an integer number of millionths."""
    return (value * MILLION).cast("bigint")


def from_millionths(millionths: Column) -> Column:
    """Convert integer millionths back to a decimal; the inverse of `to_millionths`."""
    return (millionths * F.lit(Decimal("0.000001"))).cast(VALUE_TYPE)
