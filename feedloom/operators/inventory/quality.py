"""Data quality reports. These never raise on bad data; see ``validation`` for checks that do."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from feedloom.functions.constants import typed_literal
from feedloom.functions.numbers import coerce_number
from feedloom.functions.text import drop_null_token, trim_to_null
from feedloom.operators.inventory.deliveries import DELIVERY_KEY
from feedloom.operators.inventory.standardize import UNKNOWN_EAN, CleaningSpec
from feedloom.sources.layouts import SOURCE_LABELS, SOURCES

NON_NEGATIVE_COLUMNS = (
    "qty",
    "unit_price",
    "list_price",
    "catalog_qty",
    "catalog_unit_price",
)


def check_negative_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``rows`` and negative quantities and prices (``negative_<column>``) per group."""
    checked_columns = [name for name in NON_NEGATIVE_COLUMNS if name in df.columns]
    negative_counts = (
        count_if(col(name) < 0).alias(f"negative_{name}") for name in checked_columns
    )
    return df.groupBy(*by).agg(F.count("*").alias("rows"), *negative_counts)


def quality_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``check_negative_values`` with duplicate and missing product id counts in one scan.

    Every row after the first for an id counts as a duplicate. Null ids are treated as a single id.
    """
    per_id = check_negative_values(df, [*by, "product_id"])
    counts = {name: col(name) for name in per_id.columns[len(by) + 1 :]} | {
        "duplicate_product_ids": col("rows") - 1,
        "missing_product_ids": when(col("product_id").isNull(), col("rows")),
    }
    totals = (zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
    return per_id.groupBy(*by).agg(*totals)


def profile_deliveries(sources_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compute ``quality_report`` for each expected delivery, with zeros for empty deliveries.

    ``expected_df`` contains ``source_name`` and any other delivery key columns.
    """
    known_df = expected_df.where(col("source_name").isin(*SOURCES))
    return known_df.join(
        quality_report(sources_df, known_df.columns), known_df.columns, "left"
    ).fillna(0)


def quality_summary(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``profile_deliveries`` for business users, totaling the negative value counts."""
    negative_counts = [
        col(name) for name in profiles.columns if name.startswith("negative_")
    ]
    return profiles.select(
        *by,
        typed_literal(SOURCE_LABELS, "map<string,string>")[col("source_name")].alias(
            "source"
        ),
        "rows",
        "duplicate_product_ids",
        "missing_product_ids",
        sum(negative_counts).alias("negative_numeric_values"),
    )


def check_duplicate_keys(sources_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report duplicate product ids per group, with the range of their quantities and prices."""
    keys = [*by, "product_id"]
    return (
        sources_df.groupBy(*keys, "qty", "unit_price")
        .count()
        .groupBy(*keys)
        .agg(
            (F.sum("count") - 1).alias("extra_rows"),
            F.count("*").alias("variants"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
        .where(col("extra_rows") > 0)
    )


def check_join_cardinality(sources_df: DataFrame) -> DataFrame:
    """Report duplicate keys per side and output row counts for the supplier and catalog joins.

    Row counts are derived by multiplying per-id counts, so an exploding join is never executed.
    """
    counts = (
        sources_df.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *(
                count_if(col("source_name") == source).alias(source)
                for source in SOURCES
            )
        )
    )
    n_a, n_b, n_catalog = (col(source).cast("decimal(12,0)") for source in SOURCES)
    n_pairs = n_a * n_b
    join_stats = array(
        _build_join_stats("suppliers", n_b, n_a, n_pairs),
        _build_join_stats(
            "catalog",
            n_pairs,
            n_catalog,
            greatest(n_pairs * n_catalog, n_pairs, n_catalog),
        ),
    )
    return counts.agg(join_stats.alias("merges")).select(inline("merges"))


def _build_join_stats(
    name: str, left_count: Column, right_count: Column, joined_count: Column
) -> Column:
    def sum_counts(count: Column) -> Column:
        return zeroifnull(F.sum(count)).try_cast("long")

    return struct(
        lit(name).alias("merge_name"),
        sum_counts(left_count).alias("left_rows"),
        sum_counts(right_count).alias("right_rows"),
        count_if(left_count > 1).alias("left_repeated_ids"),
        count_if(right_count > 1).alias("right_repeated_ids"),
        sum_counts(joined_count).alias("merged_rows"),
        (count_if((left_count > 1) | (right_count > 1)) == 0).alias("one_to_one"),
    )


def malformed_number_report(raw_df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Report raw values that cleaning silently discards, per delivery and numeric column."""
    parsers = {
        name: spec.rules[name] for name in ("list_price", "unit_price", "vat_rate")
    }
    parsers["qty"] = coerce_number
    parse_results = []
    for name, parse in parsers.items():
        raw = col(name)
        unparsed = when(parse(raw).isNull(), coalesce(raw, lit("")))
        parse_results.append(
            struct(lit(name).alias("column_name"), unparsed.alias("unread"))
        )

    # Parsed values share a null grouping key, so only unparsed values add distinct shuffle keys.
    unparsed, count = col("unread"), col("count")
    is_malformed = trim_to_null(drop_null_token(unparsed)).isNotNull()
    conditions = {
        "parsed": unparsed.isNull(),
        "missing": unparsed.isNotNull() & ~is_malformed,
        "malformed": is_malformed,
    }
    return (
        raw_df.select("delivery_id", inline(array(*parse_results)))
        .groupBy("delivery_id", "column_name", "unread")
        .count()
        .groupBy("delivery_id", "column_name")
        .agg(
            F.sum(count).alias("lines"),
            *(
                F.sum(when(cond, count).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            min_by(unparsed, when(is_malformed, struct(-count, unparsed))).alias(
                "top_malformed"
            ),
        )
    )


def find_price_outliers(
    accepted_df: DataFrame, factor: float = 5, min_observations: int = 3
) -> DataFrame:
    """Find accepted rows priced more than ``factor`` times above or below the product's median.

    A product has at most one accepted row per delivery, which bounds the window partition size.
    """
    price = col("unit_price")
    median = col("median_price")
    positive_price = when(price > 0, price)
    product_window = Window.partitionBy("source_name", "product_id")
    return (
        accepted_df.select(
            *DELIVERY_KEY,
            "product_id",
            "unit_price",
            F.median(positive_price).over(product_window).alias("median_price"),
            F.count(positive_price).over(product_window).alias("observations"),
        )
        .where(col("observations") >= min_observations)
        .where((price > factor * median) | (factor * price < median))
        .withColumn("price_ratio", price / median)
    )


def supplier_line_quality(sources_df: DataFrame) -> DataFrame:
    """Count defects per delivery and supplier. All metrics are additive, so this supports streaming."""
    return sources_df.groupBy(*DELIVERY_KEY, "supplier").agg(
        F.count("*").alias("lines"),
        count_if(col("product_id").isNull()).alias("missing_ids"),
        count_if(col("ean") == UNKNOWN_EAN).alias("unknown_eans"),
        count_if(col("unit_price").isNull()).alias("missing_prices"),
        count_if((col("qty") < 0) | (col("unit_price") < 0)).alias("negative_lines"),
        F.sum("qty").alias("total_qty"),
    )
