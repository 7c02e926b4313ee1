"""Strict parsing of JSON strings into variants.

Spark stops parsing after the first value and ignores trailing content. To detect it, the input is
wrapped in an array between two *sentinels* derived from its own hash. The sentinels are parsed at
the expected positions only if the input is exactly one complete value.

For duplicate object keys the last value is kept, provided the session has ``JSON_SETTINGS``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from feedloom.functions.variants import as_list, normalize_json_numbers
from feedloom.operators.groups import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_document(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into ``document``; null unless it is exactly one complete JSON value."""
    values = as_list(try_parse_json(_wrap_with_sentinels("[", ",", ",", "]")))
    return (
        evaluate_once(_with_sentinel(df, column), _values=values)
        .withColumn("document", when(_has_sentinels(col("_values")), get("_values", 1)))
        .drop("_values", "_json", "_seal")
    )


def with_json_list(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``is_json`` and a ``key`` column with the array at the JSON root or under that key.

    The JSON is stream-parsed and each element becomes a separate variant, so the variant size
    limit does not apply to the array as a whole.
    """
    first_char = regexp_extract("_json", r"\A[ \t\r\n]*+(.?)", 1)
    key_prefix = f'{{"{key}":['
    wrapped = (
        when(
            first_char == "{",
            _wrap_with_sentinels(
                '{"objects":[' + key_prefix, "]},", "," + key_prefix, "]}]}"
            ),
        )
        .when(first_char == "[", _wrap_with_sentinels('{"lists":[[', "],", ",[", "]]}"))
        .otherwise(_wrap_with_sentinels('{"scalars":[', ",", ",", "]}"))
    )
    schema = (
        f"objects array<struct<{key} array<variant>>>, lists array<array<variant>>, "
        "scalars array<variant>, fault string"
    )
    parsed = evaluate_once(
        _with_sentinel(df, column),
        _parsed=from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
    )
    lists = coalesce(f"_parsed.objects.{key}", "_parsed.lists")
    first_elements = coalesce(
        transform(lists, lambda items: get(items, 0)), "_parsed.scalars"
    )

    def build_result(is_json: Column, has_list: Column) -> Column:
        is_json = coalesce(is_json & _has_sentinels(first_elements), lit(False))
        elements = when(is_json & has_list, get(lists, 1))
        return struct(is_json.alias("is_json"), elements.alias(key))

    # Spark flags both malformed JSON and non-array values as corrupt records. Reparsing the
    # value as a string, which accepts any JSON type, distinguishes the two cases.
    as_string = from_json(
        wrapped,
        f"objects array<struct<{key} string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    fallback_result = transform(
        array(as_string),
        lambda record: build_result(
            record.fault.isNull(), get(record.objects, 1)[key].startswith("[")
        ),
    )
    primary_result = array(build_result(lit(True), lit(True)))
    result = when(col("_parsed.fault").isNull(), primary_result).otherwise(
        fallback_result
    )
    return parsed.select(*df.columns, inline(result))


def _with_sentinel(df: DataFrame, column: str) -> DataFrame:
    sentinel = xxhash64(column).cast("string")
    return evaluate_once(df, _json=normalize_json_numbers(col(column)), _seal=sentinel)


def _wrap_with_sentinels(prefix: str, before: str, after: str, suffix: str) -> Column:
    parts = lit(prefix), "_seal", lit(before), "_json", lit(after), "_seal", lit(suffix)
    return concat(*parts)


def _has_sentinels(values: Column) -> Column:
    first, last = (get(values, index).try_cast("string") for index in (0, 2))
    return (size(values) == 3) & (first == col("_seal")) & (last == col("_seal"))
