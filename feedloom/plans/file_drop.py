"""One-off batch job that reconciles a drop of raw files and writes the business export."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from feedloom.operators.inventory.quality import quality_summary
from feedloom.operators.inventory.reconcile import integrate_inventory
from feedloom.operators.inventory.reports import availability_summary, coverage_summary
from feedloom.operators.inventory.standardize import (
    CLEANING_SPECS,
    union_sources,
    standardize_feed,
)
from feedloom.operators.inventory.triage import DEFAULT_RULES, TriageRules
from feedloom.operators.inventory.validation import ValidationError, profile_sources
from feedloom.session import run_in_parallel, materialize
from feedloom.sinks.inventory_csv import export_inventory, read_export
from feedloom.sinks.tables import VersionedTable
from feedloom.sources.archives import USABLE
from feedloom.sources.catalog_xml import (
    check_xml_catalogs,
    parse_xml_catalogs,
    read_xml_catalog,
)
from feedloom.sources.delimited import read_delimited
from feedloom.sources.feed_folder import read_feed_files
from feedloom.sources.files import list_files
from feedloom.sources.layouts import CATALOG, LAYOUTS, SOURCE_LABELS, SOURCES


def get_latest_listing(files: DataFrame) -> DataFrame:
    """Return the landed files from the most recent listing."""
    return files.where(col("listing_no") == files.agg(F.max("listing_no")).first()[0])


@dataclass(frozen=True)
class FileDrop:
    """Raw records from the three sources and the status of each catalog archive."""

    records: Mapping[str, DataFrame]
    archives: DataFrame

    @classmethod
    def from_landed_files(cls, files: DataFrame) -> Self:
        """Load the most recent listing from a table of landed files."""
        listing = get_latest_listing(files)
        by_source = {
            source: listing.where(col("source_name") == source) for source in SOURCES
        }
        feeds = {
            feed: read_delimited(by_source[feed], layout)
            for feed, layout in LAYOUTS.items()
        }
        return cls._with_catalog(feeds, by_source[CATALOG])

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        input_dir: str,
        encodings: Mapping[str, str] | None = None,
    ) -> Self:
        """Load a drop from the ``source_a``, ``source_b`` and ``catalog`` subdirectories.

        ``encodings`` overrides encoding detection per feed.
        """
        by_source = {
            source: list_files(spark, [f"{input_dir}/{source}"]) for source in SOURCES
        }
        feeds = {
            feed: read_feed_files(by_source[feed], layout, (encodings or {}).get(feed))
            for feed, layout in LAYOUTS.items()
        }
        return cls._with_catalog(feeds, by_source[CATALOG])

    @classmethod
    def _with_catalog(cls, feeds: Mapping[str, DataFrame], archives: DataFrame) -> Self:
        parsed = parse_xml_catalogs(archives)
        return cls(
            {**feeds, CATALOG: read_xml_catalog(parsed)}, check_xml_catalogs(parsed)
        )


class FileDropJob:
    """Reconciles file drops and writes the output under ``home``.

    In addition to ``export``, it writes the reports ``unreadable_archives``, ``quality_summary``,
    ``coverage_summary`` and ``availability_summary``.
    """

    def __init__(
        self, spark: SparkSession, home: str, rules: TriageRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.home = home
        self.rules = rules

    def run(self, file_drop: FileDrop) -> None:
        """Profile, reconcile, summarize and export a drop. Negative values are reported but kept.

        Raises ``ValidationError`` naming the source if one has duplicate product ids. In that case
        ``unreadable_archives`` and ``quality_summary`` are still written, and the other outputs
        are left unchanged.
        """
        standardize_tasks = (
            partial(
                materialize,
                standardize_feed(file_drop.records[source], CLEANING_SPECS[source]),
            )
            for source in SOURCES
        )
        unreadable = file_drop.archives.where(col("status") != USABLE)
        *standardized, _ = run_in_parallel(
            self.spark,
            *standardize_tasks,
            partial(self._save, "unreadable_archives", unreadable),
        )
        profiles = materialize(
            profile_sources(union_sources(dict(zip(SOURCES, standardized))))
        )

        def validate_and_integrate() -> DataFrame:
            # The profile counts repeated null ids as duplicates, but null join keys never match.
            null_duplicates = greatest(col("missing_product_ids") - 1, lit(0))
            non_null_duplicates = col("duplicate_product_ids") - null_duplicates
            duplicate_counts = dict(
                profiles.select("source_name", non_null_duplicates).collect()
            )
            if source := next(
                (source for source in SOURCES if duplicate_counts[source]), None
            ):
                raise ValidationError(
                    SOURCE_LABELS[source], "one_to_one", duplicate_counts[source]
                )
            return materialize(
                integrate_inventory(*standardized, self.rules, validate=False)
            )

        inventory, _ = run_in_parallel(
            self.spark,
            validate_and_integrate,
            partial(self._save, "quality_summary", quality_summary(profiles)),
        )
        run_in_parallel(
            self.spark,
            partial(self._save, "coverage_summary", coverage_summary(inventory)),
            partial(
                self._save, "availability_summary", availability_summary(inventory)
            ),
            partial(export_inventory, inventory, f"{self.home}/export"),
        )

    def export(self) -> DataFrame:
        """Read the current export, or return an empty DataFrame if there is none."""
        return read_export(self.spark, f"{self.home}/export")

    def report(self, name: str) -> DataFrame:
        """Read a report by name."""
        return VersionedTable(self.spark, f"{self.home}/{name}").read()

    def _save(self, name: str, report: DataFrame) -> None:
        VersionedTable(self.spark, f"{self.home}/{name}").replace(report)
