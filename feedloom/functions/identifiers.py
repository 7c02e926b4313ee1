"""Normalization of product ids and codes for matching across sources."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, overlay, repeat, substring, when

from feedloom.functions.text import ascii_upper, trim_to_null

PRODUCT_ID_WIDTH = 9


def normalize_product_id(text: Column, width: int = PRODUCT_ID_WIDTH) -> Column:
    """Undo spreadsheet formatting of ids: strip a trailing ``.0``, trim, and restore leading zeros.

    Padding is inserted after any sign, longer ids are never truncated, and blank ids become null.
    """
    without_fraction = when(
        text.endswith(".0"), left(text, length(text) - 2)
    ).otherwise(text)
    trimmed = trim_to_null(without_fraction)
    sign_length = substring(trimmed, 1, 1).isin("+", "-").cast("int")
    padding = repeat(lit("0"), width - length(trimmed))
    return overlay(trimmed, padding, sign_length + 1, 0)


def normalize_code(code: Column) -> Column:
    """Trim and uppercase a barcode or registry code. Blank codes become null."""
    return ascii_upper(trim_to_null(code))
