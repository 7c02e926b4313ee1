"""Standardization and data quality queries for the two supplier feeds and the catalog service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, ifnull, lit, sha2

from feedloom.operators.groups import union_all
from feedloom.operators.inventory import (
    catalog_audit,
    changes,
    quality,
    quarantine,
    suppliers,
    validation,
)
from feedloom.operators.inventory.deliveries import DELIVERY_KEY, Deliveries
from feedloom.operators.inventory.standardize import CLEANING_SPECS
from feedloom.plans.catalog_fetch import CatalogFetchJob
from feedloom.session import new_work_path
from feedloom.sinks.audit import ResponseArchive, RoutedRows
from feedloom.sources.catalog_json import explode_catalog_records, check_payload_shape
from feedloom.sources.catalog_service import RecordedService
from feedloom.sources.layouts import CATALOG, FEEDS, SOURCE_A, SOURCE_B, SOURCES
from feedloom.sources.tables import read_table


def standardize_feed_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the semicolon-delimited feed into typed rows with product ids normalized for joins."""
    return Deliveries.from_tables(spark, tables_dir).standard(SOURCE_A)


def standardize_feed_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the pipe-delimited feed into typed rows with product ids normalized for joins."""
    return Deliveries.from_tables(spark, tables_dir).standard(SOURCE_B)


def read_json_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse catalog service records into typed rows, using one valid response per page."""
    return Deliveries.from_tables(spark, tables_dir).standard(CATALOG)


def archive_catalog_responses(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Validate catalog responses, archive the valid ones and report each archived copy's hash."""
    checked_responses = check_payload_shape(
        read_table(spark, tables_dir, "catalog_responses")
    )
    archive = ResponseArchive(spark, home or new_work_path(spark, "catalog-responses"))
    archive.archive_payloads(checked_responses)
    archived_hashes = archive.read().select(
        "response_id", sha2("response_body", 256).alias("sha256")
    )
    validation_results = checked_responses.withColumn(
        "record_count", array_size("products").cast("long")
    )
    return validation_results.join(archived_hashes, "response_id", "left").select(
        "response_id",
        "delivery_id",
        "page_no",
        "attempt",
        "verdict",
        "record_count",
        col("sha256").alias("archived_sha256"),
    )


def fetch_catalog(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Fetch every page from the recorded service with retries and return each page's status."""
    job = CatalogFetchJob(spark, home or new_work_path(spark, "catalog-fetch"))
    job.run(RecordedService(read_table(spark, tables_dir, "catalog_responses")))
    return job.pages.read()


def catalog_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each catalog delivery has all the fields required by the merge."""
    deliveries = Deliveries.from_tables(spark, tables_dir)
    return catalog_audit.check_required_fields(
        explode_catalog_records(deliveries.pages), deliveries.log
    )


def catalog_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the attributes and JSON types in each catalog delivery to detect schema drift."""
    deliveries = Deliveries.from_tables(spark, tables_dir)
    return catalog_audit.detect_schema_drift(
        explode_catalog_records(deliveries.pages), deliveries.log
    )


def catalog_payload_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a content hash of each catalog page's products, ignoring formatting."""
    return changes.payload_hashes(Deliveries.from_tables(spark, tables_dir).pages)


def quarantine_rows(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Write accepted and quarantined rows separately and return quarantined rows with reasons."""
    row_key = ["row_id", "record_no"]
    source_rows = Deliveries.from_tables(spark, tables_dir).parsed_once().stacked()
    keyed_rows = source_rows.withColumns(
        {
            "row_id": coalesce("line_id", "response_id"),
            "record_no": ifnull("record_no", lit(1)),
        }
    ).drop("line_id", "response_id")
    sink = RoutedRows(spark, home or new_work_path(spark, "routed-rows"))
    sink.write(quarantine.with_quarantine_reasons(keyed_rows, DELIVERY_KEY, row_key))
    return sink.review().select(
        "source_name",
        *row_key,
        "delivery_id",
        "product_id",
        "qty",
        "unit_price",
        "reasons"
    )


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows, duplicate ids, missing ids and negative values per delivery."""
    deliveries = Deliveries.from_tables(spark, tables_dir)
    profiles = quality.profile_deliveries(
        deliveries.stacked(), deliveries.log.select(DELIVERY_KEY)
    )
    return quality.quality_summary(profiles, by=["delivery_id"])


def check_negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count negative values by delivery and column so the sender knows which field to fix."""
    source_rows = Deliveries.from_tables(spark, tables_dir).stacked()
    return quality.check_negative_values(source_rows, by=DELIVERY_KEY)


def validate_inputs(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Run the nine checks on current deliveries; a source with no delivery has no violations."""
    current_deliveries = Deliveries.from_tables(spark, tables_dir).current()
    return validation.validate_inputs(
        *map(current_deliveries.standard, SOURCES), strict
    )


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate ids per delivery and how their rows differ, for the sender to fix."""
    source_rows = Deliveries.from_tables(spark, tables_dir).stacked()
    return quality.check_duplicate_keys(source_rows, by=DELIVERY_KEY)


def join_cardinality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count duplicate join keys per side and output rows for each join of current deliveries."""
    current_deliveries = Deliveries.from_tables(spark, tables_dir).current()
    return quality.check_join_cardinality(current_deliveries.stacked())


def malformed_number_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report prices and quantities coerced to null or zero by cleaning, per delivery and column."""
    return union_all(
        quality.malformed_number_report(lines, CLEANING_SPECS[feed]).select(
            lit(feed).alias("source_name"), "*"
        )
        for feed, lines in Deliveries.from_tables(spark, tables_dir).lines.items()
    )


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find prices far from their product's median, e.g. due to a misplaced decimal point."""
    feed_rows = Deliveries.from_tables(spark, tables_dir).stacked(FEEDS)
    return quality.find_price_outliers(
        quarantine.filter_accepted_rows(feed_rows, DELIVERY_KEY)
    )


def feed_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff full supplier snapshots into a change log of added, removed and changed products."""
    deliveries = Deliveries.from_tables(spark, tables_dir)
    return changes.detect_row_changes(deliveries.stacked(FEEDS), deliveries.log)


def approx_supplier_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct product and barcode counts per supplier across all deliveries."""
    return suppliers.estimate_supplier_assortment(
        Deliveries.from_tables(spark, tables_dir).stacked(FEEDS)
    )
