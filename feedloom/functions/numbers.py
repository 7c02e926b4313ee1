"""Numeric parsing of dirty strings, and rounding and aggregation of monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    nullif,
    regexp_extract,
    replace,
    rint,
    when,
    zeroifnull,
)

# Stricter than Spark's cast, which also accepts "1d", "inf" and "nan".
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Doubles represent every integer of up to 15 digits exactly.
QUANTITY_DIGITS = 15

# Enough decimal places to format any double without an exponent.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def coerce_number(text: Column) -> Column:
    """Parse a finite double with a dot as the decimal separator; return null for anything else."""
    number = _match_or_null(NUMBER_PATTERN, text).cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_decimal(text: Column) -> Column:
    """Parse like ``coerce_number``, treating every comma as a decimal separator."""
    return coerce_number(replace(text, lit(","), lit(".")))


def coerce_quantity(text: Column) -> Column:
    """Parse a stock quantity, truncating toward zero. Invalid values default to 0."""
    units = _match_or_null(NUMBER_PATTERN, text).cast("double").try_cast("long")
    return zeroifnull(units.try_cast(f"decimal({QUANTITY_DIGITS},0)").cast("long"))


def coerce_integer(text: Column) -> Column:
    """Parse an int of up to six digits, allowing a spreadsheet-style ``.0``; null if invalid."""
    return _match_or_null(r"-?[0-9]{1,6}(?:\.0)?", text).cast("double").cast("int")


def _match_or_null(pattern: str, text: Column) -> Column:
    """Return the trimmed text if it matches, else null. Avoids a failed cast's exception overhead."""
    return nullif(regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1), lit(""))


def format_plain_decimal(number: Column) -> Column:
    """Format a finite double without an exponent, trailing zeros or negative zero."""
    return call_function("format_number", number + 0.0, lit(_PLAIN_DECIMAL_FORMAT))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even by scaling in double precision, matching NumPy.

    Spark's ``round`` and ``bround`` convert via decimal strings and break some ties differently.
    Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**decimals
    return rint(number * scale) / scale + 0.0


def to_cents(amount: Column) -> Column:
    """Convert an amount to exact integer cents, leaving enough spare precision for sums."""
    return rint(amount * 100.0).try_cast("decimal(26,0)")


def sum_money(amount: Column) -> Column:
    """Sum amounts to the cent, independent of row order. Return 0 if there are none."""
    cents = to_cents(amount)
    overflow_amount = when(cents.isNull(), amount)
    return zeroifnull(F.sum(cents)).cast("double") / 100.0 + zeroifnull(
        F.sum(overflow_amount)
    )
