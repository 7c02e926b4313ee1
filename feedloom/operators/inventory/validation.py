"""Data quality checks that deliveries must pass before replacing the published inventory."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, size, split, when

from feedloom.functions.constants import typed_literal
from feedloom.operators.groups import first_per_key, union_all
from feedloom.operators.inventory.catalog_audit import check_required_fields
from feedloom.operators.inventory.deliveries import (
    DELIVERY_KEY,
    Deliveries,
    latest_deliveries_per_cycle,
)
from feedloom.operators.inventory.quality import profile_deliveries, quality_report
from feedloom.operators.inventory.standardize import union_sources
from feedloom.session import create_local_dataframe
from feedloom.sources.catalog_json import explode_catalog_records
from feedloom.sources.layouts import CATALOG, SOURCE_A, SOURCE_B, SOURCE_LABELS, SOURCES


class QualityCheck(NamedTuple):
    """A check that a ``quality_report`` metric is zero for one source."""

    check_no: int
    check_name: str
    source: str
    figure: str


# Checks are listed in reporting order.
CHECKS = (
    QualityCheck(1, "duplicates_a", SOURCE_A, "duplicate_product_ids"),
    QualityCheck(2, "duplicates_b", SOURCE_B, "duplicate_product_ids"),
    QualityCheck(3, "duplicates_catalog", CATALOG, "duplicate_product_ids"),
    QualityCheck(4, "negative_qty_a", SOURCE_A, "negative_qty"),
    QualityCheck(5, "negative_price_a", SOURCE_A, "negative_unit_price"),
    QualityCheck(6, "negative_qty_b", SOURCE_B, "negative_qty"),
    QualityCheck(7, "negative_price_b", SOURCE_B, "negative_unit_price"),
    QualityCheck(8, "negative_qty_catalog", CATALOG, "negative_qty"),
    QualityCheck(9, "negative_price_catalog", CATALOG, "negative_unit_price"),
)

BAD_RESPONSE = "bad_response"
MISSING_FIELDS = "missing_fields"


class ValidationError(ValueError):
    """Raised when a source fails a check, before any output is written."""

    def __init__(self, source: str, check_name: str, violations: int):
        super().__init__(
            f"{source} failed check {check_name} with {violations} violation(s)"
        )
        self.source = source
        self.check_name = check_name
        self.violations = violations


def run_checks(profiles_df: DataFrame) -> DataFrame:
    """Expand each quality report into one row per applicable check, with a ``violations`` count."""
    checks = typed_literal(
        [check._asdict() for check in CHECKS],
        "array<struct<check_no int, check_name string, source string, figure string>>",
    )
    metrics = sorted({check.figure for check in CHECKS})
    violations = coalesce(*(when(col("figure") == name, col(name)) for name in metrics))
    return (
        profiles_df.select("*", inline(checks))
        .where(col("source") == col("source_name"))
        .withColumn("violations", violations)
    )


def validate_inputs(
    feed_a_df: DataFrame,
    feed_b_df: DataFrame,
    catalog_df: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Run all checks on the standardized inputs. If ``strict``, raise on the first violation."""
    combined_df = union_sources(dict(zip(SOURCES, (feed_a_df, feed_b_df, catalog_df))))
    results_df = run_checks(profile_sources(combined_df))
    if strict:
        raise_first_violation(results_df, "check_no")
    return results_df.select("check_no", "check_name", "source_name", "violations")


def profile_sources(combined_df: DataFrame) -> DataFrame:
    """Return a quality report for each source. Expects one delivery per source."""
    source_rows = [{"source_name": source} for source in SOURCES]
    return profile_deliveries(
        combined_df,
        create_local_dataframe(
            combined_df.sparkSession, source_rows, "source_name string"
        ),
    )


def validate_cycles(
    deliveries: Deliveries, cycles_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Run all checks for each cycle that has a delivery from all three sources.

    Each delivery is profiled once, even if several cycles use it. If ``strict``, raise on the
    first violation of the earliest failing cycle.
    """
    cycle_window = Window.partitionBy("cycle_id")
    profiles_df = profile_deliveries(
        deliveries.stacked(), deliveries.log.select(DELIVERY_KEY)
    )
    first_failed = F.min(when(col("violations") > 0, col("check_no"))).over(
        cycle_window
    )
    results_df = (
        latest_deliveries_per_cycle(deliveries.log, cycles_df)
        .join(run_checks(profiles_df), DELIVERY_KEY)
        .withColumn("stops_run", first_failed.eqNullSafe(col("check_no")))
        .withColumn("checks", count("*").over(cycle_window))
        .where(col("checks") == len(CHECKS))
    )
    if strict:
        raise_first_violation(results_df, "started_at", "cycle_id", "check_no")
    return results_df.select(
        "cycle_id", "check_no", "check_name", "delivery_id", "violations", "stops_run"
    )


def raise_first_violation(results_df: DataFrame, *order_by: str) -> None:
    """Raise ``ValidationError`` for the first row of ``run_checks`` that has violations."""
    failure = results_df.where(col("violations") > 0).orderBy(*order_by).first()
    if failure:
        raise ValidationError(
            SOURCE_LABELS[failure.source_name], failure.check_name, failure.violations
        )


def require_one_to_one(sides: Mapping[str, DataFrame], keys: list[str]) -> None:
    """Raise ``ValidationError`` for the first side of a merge that has duplicate join keys."""
    keys_df = union_all(
        df.select(lit(index).alias("side"), *keys)
        for index, df in enumerate(sides.values())
    )
    duplicates_df = (
        keys_df.dropna().groupBy("side", *keys).count().where(col("count") > 1)
    )
    extra_rows = F.sum(col("count") - 1).alias("extra_rows")
    failure = duplicates_df.groupBy("side").agg(extra_rows).orderBy("side").first()
    if failure:
        raise ValidationError(
            list(sides)[failure.side], "one_to_one", failure.extra_rows
        )


def find_delivery_defects(deliveries: Deliveries) -> DataFrame:
    """Return the first ``defect`` of each unpublishable delivery, ranked by ``defect_no``.

    Failed catalog pages rank first, then missing fields, then the quality checks.
    ``violations`` counts the failed pages, ``missing_fields`` or invalid rows, respectively.
    """

    def with_catalog_defect(df: DataFrame, defect_no: int, defect: str) -> DataFrame:
        labels = {"source_name": CATALOG, "defect_no": defect_no, "defect": defect}
        return df.withColumns({name: lit(value) for name, value in labels.items()})

    failed_pages = deliveries.pages.where(col("products").isNull()).groupBy(
        "delivery_id"
    )
    fields_df = check_required_fields(
        explode_catalog_records(deliveries.pages), deliveries.log
    )
    missing_fields_df = fields_df.where("NOT passed").select(
        "delivery_id",
        "missing_fields",
        size(split("missing_fields", ",")).alias("violations"),
    )
    results_df = run_checks(quality_report(deliveries.stacked(), DELIVERY_KEY))
    failed_checks_df = results_df.where(col("violations") > 0).select(
        *DELIVERY_KEY, "violations", "check_no", "check_name"
    )
    defect_dfs = [
        with_catalog_defect(
            failed_pages.agg(count("*").alias("violations")), -1, BAD_RESPONSE
        ),
        with_catalog_defect(missing_fields_df, 0, MISSING_FIELDS),
        failed_checks_df.withColumnsRenamed(
            {"check_no": "defect_no", "check_name": "defect"}
        ),
    ]
    return first_per_key(union_all(defect_dfs), DELIVERY_KEY, ["defect_no"])
