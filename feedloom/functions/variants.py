"""Accessors for untrusted JSON stored as Spark variants. Unexpected types never raise an error.

Spark parses numbers with an exponent or more than 38 digits as doubles, which loses precision.
``normalize_json_numbers`` therefore rewrites them in the raw JSON before it is parsed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    rpad,
    rtrim,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)

DECIMAL_DIGITS = 38

# Numbers that would expand to more zeros than this stay in scientific notation, at full precision.
MAX_ZEROS = 10_000

_INEXACT_NUMBER_PATTERN = (
    rf"(?=-?+(?:[0-9.]*+[eE]|[0-9.]{{{DECIMAL_DIGITS}}}))"
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+(?![-+.0-9eE])"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.?+)*+"?+'
_JSON_SEGMENT_PATTERN = rf'{_INEXACT_NUMBER_PATTERN}|(?:{_JSON_STRING_PATTERN}|[^-0-9"]++|(?!{_INEXACT_NUMBER_PATTERN})[-+.0-9eE]++)++'
_SHORT_DECIMAL_PATTERN = rf"[0-9.]{{1,{DECIMAL_DIGITS - 1}}}+(?![0-9.eE])"
_ALL_NUMBERS_EXACT_PATTERN = (
    rf'\A(?:{_JSON_STRING_PATTERN}|[^"0-9]++|{_SHORT_DECIMAL_PATTERN})*+\z'
)
_NUMBER_PARTS_PATTERN = r"(-?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def get_field(value: Column, path: str) -> Column:
    """Return the value at a dotted path of case-sensitive keys, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return when(
        _get_long_number_text(value).isNull(), value.try_cast("map<string,variant>")
    )


def json_type(value: Column) -> Column:
    """Classify a JSON value as ``string``, ``number``, ``null`` or ``other``."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(value.isNull() | (variant_type == "VOID"), "null")
        .when(
            variant_type.rlike("^(BIGINT|DECIMAL)")
            | _get_long_number_text(value).isNotNull(),
            "number",
        )
        .otherwise("other")
    )


def json_text(value: Column) -> Column:
    """Return strings unchanged, numbers as plain decimal strings, and null for any other type."""
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    is_scalar = variant_type.isin("STRING", "BIGINT", "DECIMAL")
    return when(is_scalar, value.try_cast("string")).otherwise(
        _get_long_number_text(value)
    )


def canonical_text(value: Column) -> Column:
    """Serialize to a canonical string, so two results are equal if and only if the JSON values are.

    Variants already sort keys and normalize whitespace, escapes and trailing zeros. Spark is slow to
    serialize variant strings as JSON, so an object's string values are extracted first.
    """

    def serialize_entry(_: Column, item: Column) -> Column:
        prefixed = concat(lit('"'), item.try_cast("string"))
        return when(schema_of_variant(item) == "STRING", prefixed).otherwise(
            to_json(item)
        )

    return coalesce(
        to_json(transform_values(as_object(value), serialize_entry)), to_json(value)
    )


def normalize_json_numbers(raw_json: Column) -> Column:
    """Rewrite JSON text so that every number is either a short plain decimal or a *long number*.

    A long number is a wrapper object that stores the number as a string. It is tagged with a double,
    and since no other doubles remain, input cannot spoof the tag. Invalid JSON stays invalid.
    """

    def normalize_token(token: Column) -> Column:
        text = _normalize_decimal(token)
        long_number = format_string('{"long_number":1e0,"text":"%s"}', text)
        exact = when(~text.rlike(rf"\A{_INEXACT_NUMBER_PATTERN}"), text)
        return when(
            token.rlike(rf"\A{_INEXACT_NUMBER_PATTERN}"), exact.otherwise(long_number)
        ).otherwise(token)

    tokens = regexp_extract_all(raw_json, lit(_JSON_SEGMENT_PATTERN), 0)
    normalized = array_join(transform(tokens, normalize_token), "")
    return when(raw_json.rlike(_ALL_NUMBERS_EXACT_PATTERN), raw_json).otherwise(
        normalized
    )


def _get_long_number_text(value: Column) -> Column:
    is_long_number = schema_of_variant(get_field(value, "long_number")) == "DOUBLE"
    return when(is_long_number, try_variant_get(value, "$.text", "string"))


def _normalize_decimal(number: Column) -> Column:
    """Convert a numeric string to canonical form by shifting the decimal point in the text."""
    parts = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sign, integer_part, fraction, exponent_text = parts
    zero = lit("0")
    without_leading_zeros = ltrim(concat(integer_part, fraction), zero)
    digits = rtrim(without_leading_zeros, zero)
    exponent = when(exponent_text == "", 0).otherwise(
        exponent_text.try_cast("decimal(30,0)")
    )
    # The absolute value is 0.<digits> * 10**scale.
    scale = exponent + length(without_leading_zeros) - length(fraction)
    point_pos = scale.try_cast("int")
    plain = (
        when(point_pos <= 0, concat(lit("0."), repeat(zero, -point_pos), digits))
        .when(point_pos >= length(digits), rpad(digits, point_pos, zero))
        .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
    )
    fits_plain = scale.between(-MAX_ZEROS, length(digits) + MAX_ZEROS)
    scientific = concat(lit("0."), digits, lit("e"), scale.cast("string"))
    normalized = coalesce(
        concat(sign, when(fits_plain, plain).otherwise(scientific)), number
    )
    return when(digits == "", zero).otherwise(normalized)
