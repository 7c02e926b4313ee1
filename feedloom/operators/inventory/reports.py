"""Management summaries and review lists built from the integrated inventory."""

import math
import sys
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    greatest,
    inline,
    least,
    lit,
    rint,
    row_number,
    when,
)

from feedloom.functions.constants import typed_literal
from feedloom.functions.numbers import round_half_even, sum_money
from feedloom.operators.groups import join_null_safe, union_all
from feedloom.operators.inventory import triage
from feedloom.operators.inventory.quarantine import pivot_by_source
from feedloom.operators.ordering import with_position, with_running_totals
from feedloom.session import create_local_dataframe, materialize
from feedloom.sources.layouts import CATALOG, SOURCE_A, SOURCE_B

VALUE_COLUMN = "sellable_inventory_value"


def coverage_summary(inventory: DataFrame, dense: bool = False) -> DataFrame:
    """Aggregate product count, stock and value by coverage and alignment, largest group first.

    If ``dense`` is set, include every label combination and fill the missing ones with zeros.
    """
    keys = ["source_coverage", "catalog_alignment_status"]
    summary_df = inventory.groupBy(*keys).agg(
        count("*").alias("products"),
        F.sum("sellable_qty").alias("sellable_qty"),
        sum_money(col(VALUE_COLUMN)).alias("inventory_value"),
    )
    if dense:
        label_pairs = product(
            triage.ALIGNMENT_BY_COVERAGE, triage.ALIGNMENT_BY_COVERAGE.values()
        )
        schema = ", ".join(f"{key} string" for key in keys)
        grid_df = create_local_dataframe(
            inventory.sparkSession,
            (dict(zip(keys, pair)) for pair in label_pairs),
            schema,
        )
        summary_df = grid_df.join(summary_df, keys, "left").fillna(0)
    return _with_report_order(summary_df, desc("products"), *keys)


def availability_summary(inventory: DataFrame) -> DataFrame:
    """Aggregate product count and value by availability within each review priority."""
    summary_df = inventory.groupBy("availability_status", "review_priority").agg(
        count("*").alias("products"),
        sum_money(col(VALUE_COLUMN)).alias("inventory_value"),
    )
    return _with_report_order(
        summary_df, "review_priority", desc("products"), "availability_status"
    )


def _with_report_order(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``row_no``. Summaries keyed by fixed labels are small enough for an unpartitioned window."""
    return summary_df.withColumn("row_no", row_number().over(Window.orderBy(*order_by)))


def single_supplier_products(sources_df: DataFrame) -> DataFrame:
    """Return the stock that reconciliation drops because only one feed has an accepted row for it."""
    offer_columns = ["description", "supplier", "qty", "unit_price"]
    accepted_in_a = col(SOURCE_A).isNotNull()
    accepted_in_b = col(SOURCE_B).isNotNull()
    both_have_rows = least(f"{SOURCE_A}_rows", f"{SOURCE_B}_rows") > 0
    return (
        pivot_by_source(sources_df, offer_columns)
        .where(accepted_in_a != accepted_in_b)
        .select(
            "product_id",
            when(accepted_in_a, SOURCE_A).otherwise(SOURCE_B).alias("source_name"),
            *(coalesce(SOURCE_A, SOURCE_B)[name].alias(name) for name in offer_columns),
            when(both_have_rows, "quarantined").otherwise("absent").alias("other_feed"),
            col(CATALOG).isNotNull().alias("in_catalog"),
        )
    )


def build_review_queue(inventory: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most valuable products needing action per supplier and review priority.

    Spark applies the rank limit within each task before the shuffle, so a skewed supplier is never
    fully sorted in a single task. The full queue size therefore comes from a separate count.
    """
    queue_keys = ["supplier", "review_priority"]
    detail_columns = [
        "description",
        "selected_unit_price",
        "sellable_qty",
        VALUE_COLUMN,
    ]
    pending_df = inventory.where(col("review_priority") != triage.NO_ACTION)
    rank_window = Window.partitionBy(*queue_keys).orderBy(
        desc_nulls_last(VALUE_COLUMN),
        desc_nulls_last("selected_unit_price"),
        "product_id",
    )
    pending_df = materialize(
        pending_df.select("product_id", *queue_keys, *detail_columns)
    )
    ranked_df = pending_df.withColumn("queue_rank", row_number().over(rank_window))
    sizes_df = pending_df.groupBy(*queue_keys).agg(count("*").alias("queue_size"))
    return join_null_safe(
        ranked_df.where(col("queue_rank") <= top_n), sizes_df, queue_keys
    ).select("product_id", *queue_keys, "queue_rank", "queue_size", *detail_columns)


def catalog_corrections(reconciled_df: DataFrame) -> DataFrame:
    """Return the stock and price updates needed to align the catalog with the supplier feeds."""
    price = col("selected_unit_price")
    catalog_price = col("catalog_unit_price")
    qty_diff = col("catalog_qty") - col("sellable_qty")
    price_change = round_half_even(price - catalog_price, 2)
    return (
        reconciled_df.where(col("source_coverage") == triage.BOTH_SIDES)
        .select(
            "product_id",
            "catalog_qty",
            "sellable_qty",
            greatest(qty_diff, lit(0)).alias("oversold_qty"),
            "catalog_unit_price",
            "selected_unit_price",
            price_change.alias("price_change"),
            (qty_diff != 0).alias("fix_qty"),
            coalesce(price_change != 0, price.isNotNull()).alias("fix_price"),
        )
        .where(col("fix_qty") | col("fix_price"))
    )


def sweep_gap_thresholds(
    inventory: DataFrame,
    price_tolerances_pct: Sequence[int] = (1, 2, 5, 10, 20),
    stock_tolerances: Sequence[int] = (0, 2, 5, 10, 20),
) -> DataFrame:
    """Compute the commercial review workload for each combination of tolerances.

    Products are pre-aggregated by the largest tolerances they exceed, so each combination is
    evaluated against a few buckets rather than every product.
    """
    price_gap = col("price_gap_pct")
    stock_gap = col("stock_gap")
    priority_if_flagged = triage.review_priority(
        col("catalog_gap_flag"), col("availability_status"), lit(True)
    )
    buckets_df = inventory.groupBy(
        _max_exceeded_tolerance(price_gap, price_tolerances_pct, per=100).alias(
            "price_reach"
        ),
        _max_exceeded_tolerance(stock_gap, stock_tolerances, per=1).alias(
            "stock_reach"
        ),
        (priority_if_flagged == triage.COMMERCIAL_REVIEW).alias("reviewable"),
    ).agg(count("*").alias("products"), sum_money(col(VALUE_COLUMN)).alias("value"))
    # A zero-count placeholder row keeps every combination in the output if the inventory is empty.
    placeholder_df = create_local_dataframe(
        inventory.sparkSession, [{"products": 0}], "products long"
    )

    keys = ["price_tolerance_pct", "stock_tolerance"]
    combinations = typed_literal(
        [
            dict(zip(keys, pair))
            for pair in product(price_tolerances_pct, stock_tolerances)
        ],
        "array<struct<price_tolerance_pct int, stock_tolerance int>>",
    )
    price_flag = col("price_reach") >= col("price_tolerance_pct")
    stock_flag = col("stock_reach") >= col("stock_tolerance")
    needs_review = col("reviewable") & (price_flag | stock_flag)
    flags = {
        "price_flagged": price_flag,
        "stock_flagged": stock_flag,
        "commercial_review": needs_review,
    }
    product_count = col("products")
    return (
        union_all([buckets_df, placeholder_df])
        .select("*", inline(combinations))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(when(flag, product_count).otherwise(0)).alias(name)
                for name, flag in flags.items()
            ),
            sum_money(when(needs_review, col("value"))).alias("review_value"),
        )
    )


def _max_exceeded_tolerance(gap: Column, tolerances: Sequence[int], per: int) -> Column:
    limits_desc = sorted(tolerances, reverse=True)
    return coalesce(
        *(
            when(triage.exceeds_tolerance(gap, limit / per), limit)
            for limit in limits_desc
        )
    )


def assign_abc_classes(
    inventory: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by sellable value and assign ABC classes by the preceding cumulative share.

    Values are summed exactly in cents. If any would overflow the decimal type, all are scaled down
    by a power of two; integer parts are then summed exactly and fractional parts separately.
    """
    positive_df = inventory.where(col(VALUE_COLUMN) > 0).select(
        "product_id", VALUE_COLUMN, "review_priority"
    )
    ordered_df = with_position(positive_df, [desc(VALUE_COLUMN), "product_id"])
    value = least(col(VALUE_COLUMN), lit(sys.float_info.max))
    max_value = ordered_df.agg(F.max(value)).first()[0] or 0
    scale_factor = 2.0 ** max(math.frexp(max_value / 1e23)[1], 0)
    cents = rint(value * 100.0)
    scaled = when(cents < math.inf, cents / scale_factor).otherwise(
        value / scale_factor * 100.0
    )
    parts = {
        "whole": rint(scaled).cast("decimal(26,0)"),
        "fraction": scaled - rint(scaled),
    }
    whole_total, fraction_total = map(
        lit, ordered_df.agg(*map(F.sum, parts.values())).first()
    )
    ranked_df = with_running_totals(
        ordered_df, [], ["position"], {"value_rank": lit(1), **parts}
    )

    def is_prior_share_below(percent: int) -> Column:
        whole_diff = (col("whole") - parts["whole"]) * 100 - whole_total * percent
        fraction_diff = (
            col("fraction") - parts["fraction"]
        ) * 100 - fraction_total * percent
        return whole_diff.cast("double") + fraction_diff < 0

    value_class = when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked_df.select(
        "product_id",
        VALUE_COLUMN,
        "value_rank",
        (col("whole").cast("double") / whole_total.cast("double")).alias(
            "cumulative_share"
        ),
        value_class.otherwise("C").alias("value_class"),
        "review_priority",
    )
