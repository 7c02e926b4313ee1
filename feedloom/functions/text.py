"""String cleaning, validation and escaping."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    translate,
    when,
)

from feedloom.functions.constants import string_array_literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that source systems write for missing values in delimited files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def clean_text(text: Column) -> Column:
    """Trim a descriptive field, converting empty strings and the literal ``nan`` to null."""
    return nullif(trim_to_null(text), lit("nan"))


def drop_null_token(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    return when(~array_contains(string_array_literal(NULL_TOKENS), text), text)


def fill_sentinel(text: Column, sentinel: str) -> Column:
    """Replace nulls with a sentinel value."""
    return coalesce(text, lit(sentinel))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, with_digits: bool = False) -> Column:
    """Tokenize text into maximal runs of letters (and optionally digits), lowercased and in order."""
    pattern = r"[\p{L}\p{Nd}]+" if with_digits else r"\p{L}+"
    return regexp_extract_all(lower(text), lit(pattern), 0)


def is_valid_address(address: Column) -> Column:
    """Validate a trimmed email address: no whitespace, one ``@``, a local part and a dotted domain."""
    return coalesce(address.rlike(r"(?U)\A[^@\s]++@[^@\s.]*+\.[^@\s]*+\z"), lit(False))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str | None, values: Mapping[str, Column]) -> Column:
    """Substitute each ``{{name}}`` from ``values`` in one pass, so inserted text is never expanded.

    Null values become empty strings and unknown placeholders are left unchanged. Return null if
    ``template`` is None.
    """
    if template is None:
        return lit(None).cast("string")
    placeholders = {"{{" + name + "}}": value for name, value in values.items()}
    parts = re.split(r"(\{\{\w+\}\})", template)
    return concat_ws(
        "", *(placeholders[p] if p in placeholders else lit(p) for p in parts)
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
