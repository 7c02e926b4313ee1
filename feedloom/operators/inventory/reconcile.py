"""Reconcile the two supplier feeds and the catalog into a single inventory.

Both joins are partitioned only by ``product_id``, so each source is shuffled at most once. ``by``
names extra join keys, which lets one plan build the inventories of several runs. These keys are
compared pairwise within each product, which scales to dozens of runs but not thousands.
``validate`` first checks the inputs for duplicate ids, at the cost of an extra scan; callers with
already validated inputs disable it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from feedloom.functions.numbers import round_half_even
from feedloom.functions.text import fill_sentinel
from feedloom.operators.inventory import triage
from feedloom.operators.inventory.triage import DEFAULT_RULES, TriageRules
from feedloom.operators.inventory.validation import require_one_to_one
from feedloom.sources.layouts import CATALOG, SOURCE_A, SOURCE_B, SOURCE_LABELS

MISSING_SKU = "CATALOG_ONLY"

# Product identifiers and descriptive attributes. Feed B takes precedence over feed A.
DESCRIPTIVE_COLUMNS = ("product_id", "aic", "ean", "sku", "description", "supplier")


def select_conservative_price(
    price_a: Column, price_b: Column
) -> tuple[Column, Column]:
    """Return the higher price, to avoid selling at a loss, and its feed label. B wins ties."""
    return greatest(price_a, price_b), _feed_label(is_b=price_b >= price_a)


def select_conservative_qty(qty_a: Column, qty_b: Column) -> tuple[Column, Column]:
    """Return the lower quantity, to avoid overselling, and its feed label. B wins ties."""
    return least(qty_a, qty_b), _feed_label(is_b=qty_b <= qty_a)


def price_gap(price_a: Column, price_b: Column) -> Column:
    """Return B's price minus A's, rounded to the cent."""
    return round_half_even(price_b - price_a, 2)


def price_gap_pct(price_a: Column, price_b: Column) -> Column:
    """Divide the absolute rounded gap by the lower price. Null unless that price is positive."""
    min_price = least(price_a, price_b)
    return when(
        min_price > 0,
        round_half_even(F.abs(price_gap(price_a, price_b)) / min_price, 4),
    )


def stock_gap(qty_a: Column, qty_b: Column) -> Column:
    """Return B's quantity minus A's."""
    return qty_b - qty_a


def source_coverage(in_feeds: Column, in_catalog: Column) -> Column:
    """Label a product as present in the supplier feeds, the catalog or both."""
    return (
        when(~in_catalog, triage.SUPPLIER_ONLY)
        .when(~in_feeds, triage.CATALOG_ONLY)
        .otherwise(triage.BOTH_SIDES)
    )


def join_supplier_feeds(
    feed_a: DataFrame, feed_b: DataFrame, by: Sequence[str] = (), validate: bool = True
) -> DataFrame:
    """Inner join feed B to feed A, adding A's price and quantity as ``unit_price_a`` and ``qty_a``.

    A's unused columns are pruned before the shuffle. Neither feed may be broadcast: both grow
    with the product count, and for rows read from a list of files Spark's size estimate only
    reflects the list itself.
    """
    keys = [*by, "product_id"]
    if validate:
        require_one_to_one(
            {SOURCE_LABELS[SOURCE_A]: feed_a, SOURCE_LABELS[SOURCE_B]: feed_b}, keys
        )
    pruned_a = feed_a.select(*keys, "unit_price", "qty").toDF(
        *keys, "unit_price_a", "qty_a"
    )
    joined_df = feed_b.alias("b").join(
        pruned_a.hint("merge").alias("a"), _build_join_conditions("b", "a", by)
    )
    non_key_columns = (name for name in feed_b.columns if name not in keys)
    return joined_df.select(
        *(f"b.{name}" for name in (*keys, *non_key_columns)), "unit_price_a", "qty_a"
    )


def build_supplier_view(joined_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the conservative price and quantity from the joined feeds and compute their gaps."""
    prices = col("unit_price_a"), col("unit_price")
    quantities = col("qty_a"), col("qty")
    price, price_source = select_conservative_price(*prices)
    qty, qty_source = select_conservative_qty(*quantities)
    return joined_df.select(
        *by,
        *DESCRIPTIVE_COLUMNS,
        price.alias("selected_unit_price"),
        qty.alias("sellable_qty"),
        price_source.alias("selected_price_source"),
        qty_source.alias("stock_constraint_source"),
        price_gap(*prices).alias("price_gap"),
        price_gap_pct(*prices).alias("price_gap_pct"),
        stock_gap(*quantities).alias("stock_gap"),
    )


def join_catalog(
    supplier_view: DataFrame,
    catalog: DataFrame,
    by: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Full outer join the inputs, qualifying non-key columns with ``feeds.`` and ``catalog.``."""
    keys = [*by, "product_id"]
    if validate:
        require_one_to_one(
            {"Supplier view": supplier_view, SOURCE_LABELS[CATALOG]: catalog}, keys
        )
    feeds, catalog = (
        df.where(col("product_id").isNotNull()).withColumn("present", lit(True))
        for df in (supplier_view, catalog)
    )
    joined_df = feeds.alias("feeds").join(
        catalog.alias("catalog"), _build_join_conditions("feeds", "catalog", by), "full"
    )
    return joined_df.select(
        *(coalesce(f"feeds.{key}", f"catalog.{key}").alias(key) for key in keys),
        *(f"feeds.{name}" for name in feeds.columns if name not in keys),
        *(f"catalog.{name}" for name in catalog.columns if name not in keys),
    )


def coalesce_attributes(joined_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Coalesce each attribute, preferring the supplier value and falling back to the catalog."""

    def coalesce_sources(name: str, catalog_name: str | None = None) -> Column:
        return coalesce(f"feeds.{name}", f"catalog.{catalog_name or name}").alias(name)

    in_feeds, in_catalog = (
        col(f"{side}.present").isNotNull() for side in ("feeds", "catalog")
    )
    return joined_df.select(
        *by,
        "product_id",
        coalesce_sources("aic"),
        coalesce_sources("ean"),
        fill_sentinel(col("sku"), MISSING_SKU).alias("sku"),
        coalesce_sources("description"),
        coalesce_sources("supplier"),
        coalesce_sources("selected_unit_price", "catalog_unit_price"),
        coalesce_sources("sellable_qty", "catalog_qty"),
        source_coverage(in_feeds, in_catalog).alias("source_coverage"),
        "selected_price_source",
        "stock_constraint_source",
        "price_gap",
        "price_gap_pct",
        "stock_gap",
        "catalog_qty",
        "catalog_unit_price",
    )


def reconcile_suppliers(
    feed_a: DataFrame, feed_b: DataFrame, by: Sequence[str] = (), validate: bool = True
) -> DataFrame:
    """Build the conservative supplier view for products present in both feeds."""
    return build_supplier_view(join_supplier_feeds(feed_a, feed_b, by, validate), by)


def reconcile_catalog(
    supplier_view: DataFrame,
    catalog: DataFrame,
    by: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Merge the supplier view with the catalog, giving precedence to supplier values."""
    return coalesce_attributes(join_catalog(supplier_view, catalog, by, validate), by)


def integrate_inventory(
    feed_a: DataFrame,
    feed_b: DataFrame,
    catalog: DataFrame,
    rules: TriageRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Return one classified row per product present in both feeds or in the catalog."""
    if validate:
        sources = dict(zip(SOURCE_LABELS.values(), (feed_a, feed_b, catalog)))
        require_one_to_one(sources, [*by, "product_id"])
    supplier_view = reconcile_suppliers(feed_a, feed_b, by, validate=False)
    return triage.classify(
        reconcile_catalog(supplier_view, catalog, by, validate=False), rules
    )


def _build_join_conditions(left: str, right: str, by: Sequence[str]) -> list[Column]:
    """Build join conditions on ``product_id`` and ``by`` for two DataFrame aliases.

    Spark shuffles on all equi-join keys, even when the inputs are already partitioned by one of
    them. Matching ``by`` with a single-value ``BETWEEN`` keeps it out of the shuffle key.
    """
    return [
        col(f"{left}.product_id") == col(f"{right}.product_id"),
        *(
            expr(f"{left}.{name} BETWEEN {right}.{name} AND {right}.{name}")
            for name in by
        ),
    ]


def _feed_label(is_b: Column) -> Column:
    return when(is_b, SOURCE_LABELS[SOURCE_B]).otherwise(SOURCE_LABELS[SOURCE_A])
