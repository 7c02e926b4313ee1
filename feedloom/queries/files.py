"""Queries that read, fingerprint and reconcile the files landed in the drop folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.operators.inventory import catalog_audit, changes
from feedloom.operators.inventory.deliveries import Deliveries
from feedloom.operators.inventory.standardize import CLEANING_SPECS, standardize_feed
from feedloom.operators.inventory.validation import ValidationError
from feedloom.plans.file_drop import FileDrop, FileDropJob, get_latest_listing
from feedloom.plans.transcoding import TranscodedFileStore, transcode_files
from feedloom.session import materialize, new_work_path
from feedloom.sources import archives, catalog_xml, delimited, encodings
from feedloom.sources.layouts import CATALOG, FEEDS, LAYOUTS, SOURCE_A, SOURCE_B
from feedloom.sources.tables import read_table

logger = logging.getLogger(__name__)


def detect_feed_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the text encoding of each supplier file from its leading bytes."""
    existing_files = _load_landed_files(spark, tables_dir, *FEEDS).where(
        col("file_bytes").isNotNull()
    )
    has_bom = (col("bom_bytes") > 0).alias("has_bom")
    detected_encodings = encodings.detect_feed_encodings(existing_files)
    return detected_encodings.select(
        "file_id", "file_path", "encoding", has_bom, "sampled_bytes"
    )


def transcode_feed_files(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Store a UTF-8 copy of every supplier file, reading legacy ones as windows-1252."""
    file_store = TranscodedFileStore(spark, home or new_work_path(spark, "utf8-copies"))
    file_store.store(transcode_files(_load_landed_files(spark, tables_dir, *FEEDS)))
    return file_store.report()


def read_semicolon_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read source A's files as typed records, detecting each file's encoding."""
    return _load_feed_records(spark, tables_dir, SOURCE_A)


def read_pipe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read source B's files as typed records, detecting each file's encoding."""
    return _load_feed_records(spark, tables_dir, SOURCE_B)


def read_zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each catalog archive's extraction status and its document's size and hash."""
    members = archives.read_zip_members(
        _load_landed_files(spark, tables_dir, CATALOG), with_bytes=False
    )
    return members.select(
        "file_id", "file_path", "status", "member_size", "member_sha256"
    )


def read_xml_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read typed product records from every well-formed XML catalog export."""
    return _parse_xml_products(read_table(spark, tables_dir, "landed_files"))


def unusable_catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List catalog archives that yield no products, with the reason, so they can be resent."""
    parsed_catalogs = catalog_xml.parse_xml_catalogs(
        _load_landed_files(spark, tables_dir, CATALOG)
    )
    file_statuses = catalog_xml.check_xml_catalogs(parsed_catalogs)
    return file_statuses.where(col("status") != archives.USABLE)


def file_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each landed file's existence flag, size, modification time and content hash."""
    return changes.file_fingerprints(read_table(spark, tables_dir, "landed_files"))


def detect_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff consecutive drop folder listings and flag those that require a rebuild."""
    return changes.detect_source_changes(
        materialize(file_fingerprints(spark, tables_dir))
    )


def catalog_api_vs_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products that differ between the catalog service and the latest XML export."""
    api_products = Deliveries.from_tables(spark, tables_dir).current().standard(CATALOG)
    export_products = _parse_xml_products(
        get_latest_listing(read_table(spark, tables_dir, "landed_files"))
    )
    return catalog_audit.compare_channels(api_products, export_products)


def file_drop_reconciliation(
    spark: SparkSession, tables_dir: str, home: str | None = None
) -> DataFrame:
    """Reconcile the latest file drop into the business export.

    Return an empty DataFrame if any source has duplicate ids.
    """
    job = FileDropJob(spark, home or new_work_path(spark, "file-drop"))
    try:
        job.run(
            FileDrop.from_landed_files(read_table(spark, tables_dir, "landed_files"))
        )
    except ValidationError as error:
        logger.error("Nothing was exported: %s", error)
        return job.export().limit(0)
    return job.export()


def _load_landed_files(
    spark: SparkSession, tables_dir: str, *sources: str
) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files").where(
        col("source_name").isin(*sources)
    )


def _load_feed_records(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    records = delimited.read_delimited(
        _load_landed_files(spark, tables_dir, feed), LAYOUTS[feed]
    )
    return standardize_feed(records, CLEANING_SPECS[feed])


def _parse_xml_products(files: DataFrame) -> DataFrame:
    parsed_catalogs = catalog_xml.parse_xml_catalogs(
        files.where(col("source_name") == CATALOG)
    )
    return standardize_feed(
        catalog_xml.read_xml_catalog(parsed_catalogs), CLEANING_SPECS[CATALOG]
    )
