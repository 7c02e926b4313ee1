"""Per-supplier metrics. All use partial aggregation, since data may be heavily skewed by supplier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from feedloom.functions.numbers import sum_money
from feedloom.operators.groups import union_all
from feedloom.operators.inventory.standardize import UNKNOWN_EAN
from feedloom.operators.inventory.triage import LOW_STOCK, OUT_OF_STOCK
from feedloom.session import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def supplier_scorecard(inventory: DataFrame) -> DataFrame:
    """Summarize availability, feed discrepancies, catalog gaps and stock value per supplier.

    The exact median is computed from a histogram. Gaps are rounded to four decimal places, so a
    supplier has far fewer distinct gaps than products.
    """
    status = col("availability_status")
    gap = col("price_gap_pct")
    product_count = col("products")
    count_conditions = {
        "products": lit(True),
        "out_of_stock": status == OUT_OF_STOCK,
        "low_stock": status == LOW_STOCK,
        "price_gaps": col("price_gap_flag"),
        "stock_gaps": col("stock_gap_flag"),
        "catalog_gaps": col("catalog_gap_flag"),
    }
    histogram = inventory.groupBy("supplier", gap).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        sum_money(col("sellable_inventory_value")).alias("value"),
    )

    window = Window.partitionBy("supplier")
    gap_count = F.sum(when(gap.isNotNull(), product_count))
    midpoint = gap_count.over(window) / 2
    cumulative_count = gap_count.over(window.orderBy(gap))
    is_median_bin = (cumulative_count - product_count <= midpoint) & (
        midpoint <= cumulative_count
    )
    scorecards = materialize(
        histogram.withColumn("middle_gap", when(is_median_bin, gap))
        .groupBy("supplier")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            sum_money(col("value")).alias("inventory_value"),
            avg("middle_gap").alias("median_price_gap_pct"),
        )
    )
    total_value = scorecards.agg(sum_money(col("inventory_value"))).scalar()
    return scorecards.select(
        "supplier",
        *count_conditions,
        "inventory_value",
        try_divide("inventory_value", total_value).alias("value_share"),
        "median_price_gap_pct",
    )


def estimate_supplier_assortment(
    sources_df: DataFrame, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct products and barcodes per supplier and overall, with exact line counts.

    13-bit HyperLogLog sketches have a relative error of about 1%. The total merges the
    per-supplier sketches, so the input is scanned once.
    """
    sketch_inputs = {
        "products": col("product_id"),
        "barcodes": nullif("ean", lit(UNKNOWN_EAN)),
    }
    sketches = sources_df.groupBy("supplier").agg(
        count("*").alias("lines"),
        *(
            hll_sketch_agg(value, sketch_bits).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    total = sketches.agg(
        zeroifnull(F.sum("lines")).alias("lines"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    rollup_levels = [
        sketches.withColumn("is_total", lit(False)),
        total.withColumn("is_total", lit(True)),
    ]
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_inputs)
    return union_all(rollup_levels).select("is_total", "supplier", "lines", *estimates)


def price_gap_quantiles(supplier_view: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate relative price gap quantiles per supplier and overall (rank error 1/``accuracy``)."""
    estimates = percentile_approx("price_gap_pct", list(QUANTILES.values()), accuracy)
    return (
        supplier_view.where(col("price_gap_pct").isNotNull())
        .rollup("supplier")
        .agg(
            (grouping("supplier") == 1).alias("is_total"),
            count("*").alias("products"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .select("is_total", "supplier", "products", *QUANTILES)
    )
