"""Catalog data quality checks: required fields, schema drift and API/export consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from feedloom.functions.text import join_matching_names
from feedloom.functions.variants import as_object, json_type, get_field
from feedloom.operators.groups import union_all
from feedloom.operators.inventory.deliveries import compare_consecutive_deliveries
from feedloom.sources.layouts import CATALOG, CATALOG_FIELDS

_TYPE_COUNTS = {
    "strings": "string",
    "numbers": "number",
    "nulls": "null",
    "others": "other",
}


def check_required_fields(
    records: DataFrame,
    delivery_log: DataFrame,
    required_fields: Sequence[str] = CATALOG_FIELDS,
) -> DataFrame:
    """Report required fields absent from all records of a catalog delivery. Nulls count as present."""
    field_counts = records.groupBy("delivery_id").agg(
        count("*").alias("record_count"),
        *(
            count(get_field(col("record"), name)).alias(f"with_{name}")
            for name in required_fields
        ),
    )
    missing_fields = join_matching_names(
        {name: col(f"with_{name}") == 0 for name in sorted(required_fields)}
    )
    return (
        delivery_log.where(col("source_name") == CATALOG)
        .join(field_counts, "delivery_id", "left")
        .fillna(0)
        .select("delivery_id", "record_count", missing_fields.alias("missing_fields"))
        .withColumn("passed", col("missing_fields") == "")
    )


def detect_schema_drift(records: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Count JSON types per catalog delivery and top-level key, and flag added or dropped keys."""
    counts = (
        records.select("delivery_id", explode(as_object(col("record"))))
        .select(
            "delivery_id",
            col("key").alias("attribute"),
            json_type(col("value")).alias("type"),
        )
        .groupBy("delivery_id", "attribute")
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("type") == type_name).alias(name)
                for name, type_name in _TYPE_COUNTS.items()
            ),
        )
        .withColumn("source_name", lit(CATALOG))
    )
    count_cols = ["records", *_TYPE_COUNTS]
    drift = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "dropped")
        .otherwise("kept")
    )
    return compare_consecutive_deliveries(
        counts, delivery_log, "attribute", count_cols
    ).select(
        "delivery_id",
        "attribute",
        *(zeroifnull(col(f"after.{name}")).alias(name) for name in count_cols),
        drift.alias("drift"),
    )


def compare_channels(api_df: DataFrame, export_df: DataFrame) -> DataFrame:
    """Find and classify product discrepancies between the catalog API and the XML export."""
    compare_cols = [name for name in CATALOG_FIELDS if name != "product_id"]
    channels = {"api": api_df, "export": export_df}
    combined = union_all(
        df.select("product_id", struct(*compare_cols).alias(name))
        for name, df in channels.items()
    )
    by_product = (
        combined.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *(count(name).alias(f"{name}_rows") for name in channels),
            *(first(name, ignorenulls=True).alias(name) for name in channels),
        )
    )
    finding = (
        when(greatest("api_rows", "export_rows") > 1, "repeated")
        .when(col("export_rows") == 0, "api_only")
        .when(col("api_rows") == 0, "export_only")
        .when(col("api") != col("export"), "differs")
    )
    differing_fields = join_matching_names(
        {
            name: ~col(f"api.{name}").eqNullSafe(col(f"export.{name}"))
            for name in compare_cols
        }
    )
    return by_product.where(finding.isNotNull()).select(
        "product_id",
        finding.alias("finding"),
        "api_rows",
        "export_rows",
        when(finding == "differs", differing_fields).alias("differing_fields"),
    )
