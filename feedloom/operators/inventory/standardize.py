"""Standardize raw text fields into typed rows that can be joined on ``product_id``."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedloom.functions.identifiers import normalize_product_id
from feedloom.functions.numbers import coerce_number, coerce_quantity, parse_decimal
from feedloom.functions.text import clean_text, drop_null_token, fill_sentinel
from feedloom.operators.groups import evaluate_once, union_all
from feedloom.sources.layouts import (
    CATALOG,
    CATALOG_FIELDS,
    PIPE_LAYOUT,
    SEMICOLON_LAYOUT,
    SOURCE_A,
    SOURCE_B,
)

UNKNOWN_EAN = "UNKNOWN"


def supplier_ean(text: Column) -> Column:
    """Clean a supplier barcode, defaulting to ``UNKNOWN_EAN`` since rows without one are usable."""
    return fill_sentinel(clean_text(text), UNKNOWN_EAN)


def as_read(text: Column) -> Column:
    """Return the field unchanged."""
    return text


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for one source. Fields without a rule are dropped."""

    fields: tuple[str, ...]
    rules: Mapping[str, Callable[[Column], Column]]
    has_null_tokens: bool = True

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        """Cleaning expressions for the retained fields, in field order. Cached across job cycles."""
        return {
            name: self.rules[name](col(name))
            for name in self.fields
            if name in self.rules
        }

    @cached_property
    def without_null_tokens(self) -> dict[str, Column]:
        """Expressions that replace null tokens with null before cleaning, if the source uses them."""
        return {name: drop_null_token(col(name)) for name in self.rules}


_COMMON_RULES = {
    "product_id": normalize_product_id,
    "description": clean_text,
    "supplier": clean_text,
}
_SUPPLIER_FEED_RULES = {
    **_COMMON_RULES,
    "ean": supplier_ean,
    "qty": coerce_quantity,
    "vat_rate": coerce_number,
    "sku": as_read,
}

CLEANING_SPECS = {
    SOURCE_A: CleaningSpec(
        SEMICOLON_LAYOUT.fields,
        {
            **_SUPPLIER_FEED_RULES,
            "list_price": parse_decimal,
            "unit_price": parse_decimal,
        },
    ),
    SOURCE_B: CleaningSpec(
        PIPE_LAYOUT.fields,
        {
            **_SUPPLIER_FEED_RULES,
            "list_price": coerce_number,
            "unit_price": coerce_number,
            "aic": as_read,
            "feed_flag": as_read,
        },
    ),
    CATALOG: CleaningSpec(
        CATALOG_FIELDS,
        {
            **_COMMON_RULES,
            "aic": as_read,
            "ean": clean_text,
            "catalog_qty": coerce_quantity,
            "catalog_unit_price": coerce_number,
        },
        has_null_tokens=False,
    ),
}

_CATALOG_COLUMN_RENAMES = {"catalog_qty": "qty", "catalog_unit_price": "unit_price"}


def standardize_feed(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Clean a source's fields row by row. Passthrough columns, such as ids, come first."""
    passthrough_columns = [name for name in raw_df.columns if name not in spec.fields]
    if spec.has_null_tokens:
        raw_df = raw_df.withColumns(spec.without_null_tokens)
    # Every join filters on the id, which would otherwise re-evaluate its cleaning expression.
    keyed_df = evaluate_once(raw_df, _product_id=spec.cleaned["product_id"])
    cleaning_exprs = spec.cleaned | {"product_id": col("_product_id")}
    return keyed_df.withColumns(cleaning_exprs).select(
        *passthrough_columns, *cleaning_exprs
    )


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union standardized sources into one DataFrame, tagging each row with ``source_name``.

    The catalog's quantity and price are renamed to ``qty`` and ``unit_price`` to match the feeds.
    """
    return union_all(
        df.withColumnsRenamed(_CATALOG_COLUMN_RENAMES).withColumn(
            "source_name", lit(source)
        )
        for source, df in dfs_by_source.items()
    )


def get_qty_and_price_columns(df: DataFrame) -> list[str]:
    """Return the quantity and unit price column names of a standardized DataFrame."""
    return list(
        _CATALOG_COLUMN_RENAMES.values()
        if "qty" in df.columns
        else _CATALOG_COLUMN_RENAMES
    )
