"""Loading, ordering and comparison of deliveries, the full snapshots sent by the three sources."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import RLock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    last,
    max_by,
    row_number,
    struct,
)

from feedloom.functions.constants import string_array_literal
from feedloom.operators.groups import broadcast_if_small, union_all
from feedloom.operators.inventory.standardize import (
    CLEANING_SPECS,
    union_sources,
    standardize_feed,
)
from feedloom.operators.snapshots import snapshot_steps
from feedloom.session import materialize
from feedloom.sources.catalog_json import select_catalog_pages, read_json_catalog
from feedloom.sources.layouts import CATALOG, SOURCES
from feedloom.sources.tables import FEED_TABLES, read_table

DELIVERY_KEY = ["source_name", "delivery_id"]
STEP_KEY = ["source_name", "step"]
ARRIVAL_ORDER = ["arrived_at", "delivery_id"]

# Takes a DataFrame and the key columns that identify a delivery, and returns the accepted rows.
RowFilter = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Deliveries:
    """A delivery log with its raw content: feed lines and catalog responses.

    The log has one row per delivery, so it grows over time but not with the product count. Set
    ``parse_once`` to materialize the catalog pages for jobs that read them several times.
    """

    log: DataFrame
    lines: Mapping[str, DataFrame]
    responses: DataFrame
    parse_once: bool = False
    _frames: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _lock: RLock = field(default_factory=RLock, init=False, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Self:
        """Load all deliveries from a directory of input tables."""
        return cls(
            read_table(spark, tables_dir, "feed_deliveries"),
            {
                source: read_table(spark, tables_dir, name)
                for source, name in FEED_TABLES.items()
            },
            read_table(spark, tables_dir, "catalog_responses"),
        )

    def where(self, condition: Column) -> Self:
        """Filter deliveries by a ``delivery_id`` predicate, which is pushed down to every scan."""
        return replace(
            self,
            log=self.log.where(condition),
            lines={
                source: lines.where(condition) for source, lines in self.lines.items()
            },
            responses=self.responses.where(condition),
        )

    def only(self, delivery_ids: Iterable[int]) -> Self:
        """Select the deliveries with the given IDs."""
        return self.where(col("delivery_id").isin(sorted(set(delivery_ids))))

    def pick(self, ids_by_source: Mapping[str, int]) -> Self:
        """Select one delivery per source. Sources missing from ``ids_by_source`` are left empty."""

        def filter_to_delivery(df: DataFrame, source: str) -> DataFrame:
            return df.where(col("delivery_id") == ids_by_source.get(source))

        return replace(
            self,
            log=self.log.where(col("delivery_id").isin(list(ids_by_source.values()))),
            lines={
                source: filter_to_delivery(lines, source)
                for source, lines in self.lines.items()
            },
            responses=filter_to_delivery(self.responses, CATALOG),
        )

    def current(self) -> Self:
        """Select the latest delivery per source. Collecting IDs first lets scans skip the rest."""
        latest = (
            self.log.where(col("source_name").isin(*SOURCES))
            .groupBy("source_name")
            .agg(max_by("delivery_id", struct(*ARRIVAL_ORDER)).alias("delivery_id"))
        )
        return self.pick(dict(latest.collect()))

    def parsed_once(self) -> Self:
        """Return a copy with ``parse_once`` enabled."""
        return replace(self, parse_once=True)

    @property
    def pages(self) -> DataFrame:
        """The parsed catalog pages; see ``select_catalog_pages``."""

        def parse() -> DataFrame:
            pages = select_catalog_pages(self.responses)
            return materialize(pages) if self.parse_once else pages

        return self._once("pages", parse)

    def standard(self, source: str) -> DataFrame:
        """Return one source's standardized rows, including duplicates and invalid rows."""

        def standardize() -> DataFrame:
            if source != CATALOG:
                raw = self.lines[source]
            elif self.parse_once:
                raw = read_json_catalog(self.pages)
            else:
                raw = read_json_catalog(
                    select_catalog_pages(self.responses, fields_only=True)
                )
            return standardize_feed(raw, CLEANING_SPECS[source])

        return self._once(source, standardize)

    def rows_of(self, source: str, delivery_id: int) -> DataFrame:
        """Return one delivery's standardized rows, reusing parsed pages where available."""
        return self.standard(source).where(col("delivery_id") == delivery_id)

    def stacked(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Union the standardized rows of the given sources; see ``union_sources``."""
        return union_sources({source: self.standard(source) for source in sources})

    def _once(self, cache_key: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if cache_key not in self._frames:
                self._frames[cache_key] = build()
            return self._frames[cache_key]


def number_deliveries(delivery_log: DataFrame) -> DataFrame:
    """Build a lookup of each delivery's ``step``, its per-source arrival sequence number."""
    arrival_window = Window.partitionBy("source_name").orderBy(*ARRIVAL_ORDER)
    step = row_number().over(arrival_window).alias("step")
    return broadcast_if_small(delivery_log.select(*DELIVERY_KEY, step))


def compare_consecutive_deliveries(
    rows: DataFrame,
    delivery_log: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    accept: RowFilter | None = None,
) -> DataFrame:
    """Compare each delivery with the previous one from the same source; see ``snapshot_steps``.

    The ``accept`` filter runs after ``step`` is assigned, so that it can share a shuffle and sort
    with the comparison.
    """
    delivery_steps = number_deliveries(delivery_log)
    sequenced = rows.join(delivery_steps, DELIVERY_KEY)
    if accept:
        sequenced = accept(sequenced, STEP_KEY)
    return snapshot_steps(sequenced, [key, "source_name"], "step", compare_cols).join(
        delivery_steps, STEP_KEY
    )


def latest_deliveries_per_cycle(
    delivery_log: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Return each source's latest delivery as of each cycle's start, or null if there is none.

    This as-of join uses a union and forward fill to avoid cross joining cycles and deliveries.
    """
    arrivals = delivery_log.select(*DELIVERY_KEY, col("arrived_at").alias("started_at"))
    cycle_starts = cycles.select(
        "cycle_id",
        "started_at",
        explode(string_array_literal(SOURCES)).alias("source_name"),
    )
    as_of_window = (
        Window.partitionBy("source_name")
        .orderBy("started_at", asc_nulls_last("delivery_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([cycle_starts, arrivals])
        .withColumn(
            "delivery_id", last("delivery_id", ignorenulls=True).over(as_of_window)
        )
        .where(col("cycle_id").isNotNull())
    )
