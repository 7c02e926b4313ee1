"""Separate rows that are safe to join from rows to quarantine for review.

A row is *accepted* if its product id is non-null and unique within its delivery, and neither its
quantity nor its unit price is negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    struct,
    when,
)

from feedloom.functions.text import join_matching_names
from feedloom.operators.groups import (
    MIN_HOT_ROWS,
    hot_key_filter,
    with_group_aggregates,
)
from feedloom.operators.inventory.standardize import get_qty_and_price_columns
from feedloom.sources.layouts import SOURCES

# Maximum number of hot keys to broadcast, most frequent first. Any remaining hot keys are
# shuffled and then rejected like any other duplicate id.
MAX_LISTED_HOT_KEYS = 100_000


def with_quarantine_reasons(
    rows: DataFrame, by: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Add a ``reasons`` column listing each row's failed checks, or an empty string if accepted.

    ``by`` names the columns that identify a delivery, and ``row_key`` those that identify a row.
    Only duplicate ids are joined back, so that side of the join is small for a clean delivery.
    """
    qty_col, price_col = get_qty_and_price_columns(rows)
    counted_df = with_group_aggregates(
        rows,
        [*by, "product_id"],
        {"copies": (F.sum, lit(1))},
        spread_by=row_key,
        having=col("copies") > 1,
    )
    reasons = {
        "missing_id": col("product_id").isNull(),
        "duplicate_id": col("copies").isNotNull(),
        "negative_qty": col(qty_col) < 0,
        "negative_price": col(price_col) < 0,
    }
    return counted_df.withColumn("reasons", join_matching_names(reasons)).drop("copies")


def filter_accepted_rows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the accepted rows of a single delivery, or of each delivery identified by ``by``.

    This is a single aggregation, so hot keys are partially aggregated before the shuffle and the
    result is already partitioned for joins on the same columns. ``product_id`` is the first key
    so that a window over each product's deliveries can reuse the aggregation's sort order.
    """
    keys = ["product_id", *by]
    aggregated_df = rows.groupBy(*keys).agg(
        count("product_id").alias("copies"),
        *(first(name).alias(name) for name in rows.columns if name not in keys),
    )
    return aggregated_df.where(
        (col("copies") == 1) & _has_no_negative_values(rows)
    ).select(rows.columns)


def accepted_by_product(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return accepted rows partitioned only by ``product_id``, for comparison across deliveries.

    Rows are shuffled before aggregation, which would send every row of a hot key to one task.
    Those rows are duplicates and can never be accepted, so they are removed first to avoid skew.
    """
    keys = [*by, "product_id"]
    rows = rows.where(col("product_id").isNotNull())
    hot_keys_df = (
        rows.where(hot_key_filter(rows, "delivery_id", "product_id"))
        .groupBy(*keys)
        .count()
        .where(col("count") > MIN_HOT_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_LISTED_HOT_KEYS)
    )
    filtered_df = rows.join(broadcast(hot_keys_df), keys, "left_anti").select(
        rows.columns
    )
    return filter_accepted_rows(filtered_df.repartition("product_id"), by)


def pivot_by_source(sources_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot one delivery per source into one row per product id, using a single shuffle.

    Each ``<source>`` column holds a struct of ``columns`` from that source's accepted row, or null.
    ``<source>_rows`` counts the source's rows with that id, accepted or not.
    """
    values = when(_has_no_negative_values(sources_df), struct(*columns))
    agg_exprs = []
    for source in SOURCES:
        is_source = col("source_name") == source
        row = first(when(is_source, values), ignorenulls=True)
        agg_exprs.append(count_if(is_source).alias(f"{source}_rows"))
        agg_exprs.append(when(count_if(is_source) == 1, row).alias(source))
    return (
        sources_df.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*agg_exprs)
    )


def _has_no_negative_values(rows: DataFrame) -> Column:
    qty_col, price_col = get_qty_and_price_columns(rows)
    return ~coalesce((col(qty_col) < 0) | (col(price_col) < 0), lit(False))
