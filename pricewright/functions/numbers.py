"""Number and date parsing, and rounding. Invalid input returns null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast is too permissive: it accepts 'NaN', '1.5f' and '0x1p3' as doubles, '-1' and ' 3' as
# integers, and '2024' as a date.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and outer whitespace as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def digits_to_int(text: Column) -> Column:
    """Parse a string of only ASCII digits as a 32-bit integer; null on overflow."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null if invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def round_decimal(value: Column, places: int = 2) -> Column:
    """Round half away from zero using decimal arithmetic, so that 1.005 becomes 1.01.

    Casting to nine decimal places first removes floating-point error. A value that overflows the
    cast has no fractional part and is returned unchanged.
    """
    return F.coalesce(
        F.round(value.try_cast("decimal(38,9)"), places).cast("double"), value
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
