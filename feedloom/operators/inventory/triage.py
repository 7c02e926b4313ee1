"""Classify reconciled products by availability and review priority."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedloom.functions.constants import typed_literal
from feedloom.functions.numbers import round_half_even

OUT_OF_STOCK = "out_of_stock"
LOW_STOCK = "low_stock"
IN_STOCK = "in_stock"

# Source coverage labels and the catalog alignment status each one maps to.
BOTH_SIDES = "supplier_and_catalog"
SUPPLIER_ONLY = "supplier_only"
CATALOG_ONLY = "catalog_only"
ALIGNMENT_BY_COVERAGE = {
    BOTH_SIDES: "matched",
    SUPPLIER_ONLY: "missing_from_catalog",
    CATALOG_ONLY: "missing_from_supplier_feeds",
}

# The review queues, most urgent first.
PRIORITIES = (
    "catalog_mapping",
    "stock_replenishment",
    "commercial_review",
    "no_action",
)
CATALOG_MAPPING, STOCK_REPLENISHMENT, COMMERCIAL_REVIEW, NO_ACTION = PRIORITIES


@dataclass(frozen=True)
class TriageRules:
    """The inclusive low-stock threshold and the tolerances for gaps between supplier feeds."""

    low_stock_max: int = 5
    price_tolerance: float = 0.05
    stock_tolerance: int = 5


DEFAULT_RULES = TriageRules()


def availability_status(
    qty: Column, low_stock_max: int = DEFAULT_RULES.low_stock_max
) -> Column:
    """Classify a quantity as out of stock, low or in stock, or ``unknown`` if negative or null."""
    return (
        when(qty > low_stock_max, IN_STOCK)
        .when(qty > 0, LOW_STOCK)
        .when(qty == 0, OUT_OF_STOCK)
        .otherwise("unknown")
    )


def catalog_alignment_status(coverage: Column) -> Column:
    """Map a product's source coverage to its catalog alignment status."""
    return typed_literal(ALIGNMENT_BY_COVERAGE, "map<string,string>")[coverage]


def inventory_value(price: Column, qty: Column) -> Column:
    """Return the value of the sellable stock, rounded to the cent."""
    return round_half_even(price * qty, 2)


def exceeds_tolerance(gap: Column, tolerance: Column | float) -> Column:
    """Return whether the absolute gap exceeds the tolerance, or false if the gap is null."""
    return coalesce(F.abs(gap) > tolerance, lit(False))


def build_gap_flags(rules: TriageRules = DEFAULT_RULES) -> dict[str, Column]:
    """Build the price, stock and catalog gap flag expressions, keyed by column name."""
    return {
        "price_gap_flag": exceeds_tolerance(
            col("price_gap_pct"), rules.price_tolerance
        ),
        "stock_gap_flag": exceeds_tolerance(col("stock_gap"), rules.stock_tolerance),
        "catalog_gap_flag": col("source_coverage") != BOTH_SIDES,
    }


def review_priority(
    has_catalog_gap: Column, availability: Column, has_supplier_gap: Column
) -> Column:
    """Return the highest-priority review queue that applies to a product."""
    return (
        when(has_catalog_gap, CATALOG_MAPPING)
        .when(availability == OUT_OF_STOCK, STOCK_REPLENISHMENT)
        .when(has_supplier_gap, COMMERCIAL_REVIEW)
        .otherwise(NO_ACTION)
    )


def classify(products: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Add availability, catalog alignment, value, the gap flags and the review priority."""
    qty = col("sellable_qty")
    flagged_df = products.withColumns(
        {
            "availability_status": availability_status(qty, rules.low_stock_max),
            "catalog_alignment_status": catalog_alignment_status(
                col("source_coverage")
            ),
            "sellable_inventory_value": inventory_value(
                col("selected_unit_price"), qty
            ),
            **build_gap_flags(rules),
        }
    )
    has_supplier_gap = col("price_gap_flag") | col("stock_gap_flag")
    priority = review_priority(
        col("catalog_gap_flag"), col("availability_status"), has_supplier_gap
    )
    return flagged_df.withColumn("review_priority", priority)
