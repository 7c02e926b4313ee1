"""Product entity resolution: cross-source identity conflicts and matching across product IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    struct,
)

from feedloom.functions.identifiers import normalize_code
from feedloom.functions.text import words
from feedloom.operators.components import connected_components
from feedloom.operators.groups import with_group_aggregates
from feedloom.operators.inventory.quarantine import pivot_by_source
from feedloom.operators.inventory.standardize import UNKNOWN_EAN
from feedloom.operators.inventory.triage import BOTH_SIDES, SUPPLIER_ONLY
from feedloom.operators.similarity import find_similar_sets
from feedloom.session import materialize
from feedloom.sources.layouts import CATALOG, FEEDS, SHORT_NAMES, SOURCE_B, SOURCES

# Secondary product identifiers, mapped to the sources that provide them.
CODE_SOURCES = {"ean": SOURCES, "aic": (SOURCE_B, CATALOG)}


def find_identity_conflicts(source_rows: DataFrame) -> DataFrame:
    """Find products whose barcode, registry code or VAT rate differs between accepted rows."""
    cols_by_flag = {
        "ean_conflict": _columns_per_source(
            "ean", CODE_SOURCES["ean"], _null_if_unknown_ean
        ),
        "aic_conflict": _columns_per_source("aic", CODE_SOURCES["aic"], normalize_code),
        "vat_conflict": _columns_per_source("vat_rate", FEEDS, lambda rate: rate),
    }
    value_cols = [
        value.alias(name)
        for cols in cols_by_flag.values()
        for name, value in cols.items()
    ]
    conflict_flags = {
        flag: ~least(*cols).eqNullSafe(greatest(*cols))
        for flag, cols in cols_by_flag.items()
    }
    return (
        pivot_by_source(source_rows, ["ean", "aic", "vat_rate"])
        .select("product_id", *value_cols)
        .withColumns(conflict_flags)
        .where(greatest(*conflict_flags))
    )


def _columns_per_source(
    field: str, sources: tuple[str, ...], normalize
) -> dict[str, Column]:
    return {
        f"{field}_{SHORT_NAMES[source]}": normalize(col(f"{source}.{field}"))
        for source in sources
    }


def _null_if_unknown_ean(ean: Column) -> Column:
    return nullif(ean, lit(UNKNOWN_EAN))


def cluster_product_ids(source_rows: DataFrame) -> DataFrame:
    """Cluster product IDs that are transitively linked by shared codes.

    Each product is linked only to the minimum product ID with the same code, so the edge count
    for a widely shared code is linear rather than quadratic.
    """
    codes = [
        struct(
            lit(kind).alias("kind"),
            normalize_code(col(f"{source}.{kind}")).alias("code"),
        )
        for kind, sources in CODE_SOURCES.items()
        for source in sources
    ]
    products = materialize(
        pivot_by_source(source_rows, list(CODE_SOURCES))
        .where(coalesce(*SOURCES).isNotNull())
        .select(
            "product_id",
            col(CATALOG).isNotNull().cast("long").alias("in_catalog"),
            array_distinct(array(*codes)).alias("codes"),
        )
    )
    product_codes = products.select("product_id", inline("codes")).where(
        ~col("code").rlike(rf"\A(0+|{UNKNOWN_EAN})\z")
    )
    code_aggs = {"lowest": (F.min, col("product_id")), "holders": (F.sum, lit(1))}
    edges = with_group_aggregates(
        product_codes,
        ["kind", "code"],
        code_aggs,
        spread_by=["product_id"],
        having=col("holders") > 1,
    )
    roots = connected_components(edges.select("product_id", "lowest").dropna())
    clustered = products.join(
        roots.toDF("product_id", "root"), "product_id", "left"
    ).select(
        "product_id", coalesce("root", "product_id").alias("cluster_id"), "in_catalog"
    )
    cluster_aggs = {
        "cluster_size": (F.sum, lit(1)),
        "catalog_products": (F.sum, col("in_catalog")),
    }
    return with_group_aggregates(
        clustered, ["cluster_id"], cluster_aggs, ["product_id"]
    ).drop("in_catalog")


def find_mapping_candidates(
    reconciled: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Match supplier-only products to catalog-only products by description similarity.

    Both products must have the same supplier, which is the blocking key. The search is exact:
    every pair that meets ``min_similarity`` is returned.
    """
    unmatched = reconciled.where(col("source_coverage") != BOTH_SIDES).select(
        struct("product_id", _null_if_unknown_ean(col("ean")).alias("ean")).alias("id"),
        (col("source_coverage") == SUPPLIER_ONLY).alias("is_left"),
        lower("supplier").alias("block"),
        words(col("description"), with_digits=True).alias("words"),
    )
    return find_similar_sets(unmatched, min_similarity).select(
        "left_id.product_id",
        col("right_id.product_id").alias("catalog_product_id"),
        "similarity",
        coalesce(col("left_id.ean") == col("right_id.ean"), lit(False)).alias(
            "same_ean"
        ),
    )
