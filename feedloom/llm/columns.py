"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

# ASCII whitespace: the space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def trimmed(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
