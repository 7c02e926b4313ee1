"""Parse landed catalog service responses into product records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from feedloom.functions.variants import json_text
from feedloom.operators.groups import first_per_key
from feedloom.sources.json_documents import with_json_list
from feedloom.sources.layouts import CATALOG_FIELDS

VALID_SHAPE = "ok"

_FIELDS = f"struct<{', '.join(f'{name} variant' for name in CATALOG_FIELDS)}>"


def check_payload_shape(responses_df: DataFrame) -> DataFrame:
    """Validate each response, adding a ``verdict`` and, if ``ok``, its ``products`` array.

    A valid body is a JSON array, or an object with an array under ``products``, of any size.
    """
    status = (
        when(~coalesce(col("http_status").between(200, 299), lit(False)), "http_error")
        .when(~col("is_json"), "invalid_json")
        .when(col("products").isNull(), "no_product_list")
        .otherwise(VALID_SHAPE)
    )
    parsed_df = with_json_list(responses_df, "response_body", "products")
    return parsed_df.select(
        *responses_df.columns,
        status.alias("verdict"),
        when(status == VALID_SHAPE, col("products")).alias("products"),
    )


def select_catalog_pages(
    responses_df: DataFrame, fields_only: bool = False
) -> DataFrame:
    """Return one row per delivery and page, with ``products`` from the first valid attempt.

    ``products`` is null if every attempt failed. With ``fields_only``, records are pruned to the
    fields that ``read_json_catalog`` needs before the shuffle.
    """
    products = (
        col("products").try_cast(f"array<{_FIELDS}>")
        if fields_only
        else col("products")
    )
    attempts_df = check_payload_shape(responses_df).select(
        "delivery_id",
        "page_no",
        "response_id",
        "attempt",
        products.alias("products"),
        col("products").isNull().alias("failed"),
    )
    pages_df = first_per_key(
        attempts_df, ["delivery_id", "page_no"], ["failed", "attempt", "response_id"]
    )
    return pages_df.drop("failed", "attempt")


def explode_catalog_records(pages_df: DataFrame) -> DataFrame:
    """Explode ``products`` into raw ``record`` rows with a 1-based ``record_no`` per page."""
    page_cols = [name for name in pages_df.columns if name != "products"]
    records_df = pages_df.select(
        *page_cols, posexplode("products").alias("record_no", "record")
    )
    return records_df.withColumn("record_no", col("record_no") + 1)


def read_json_catalog(pages_df: DataFrame) -> DataFrame:
    """Extract each record's catalog fields as raw strings."""
    records_df = explode_catalog_records(pages_df).withColumn(
        "record", col("record").try_cast(_FIELDS)
    )
    fields = (json_text(col("record")[name]).alias(name) for name in CATALOG_FIELDS)
    return records_df.select(
        "response_id", "record_no", "delivery_id", "page_no", *fields
    )
