"""Streaming jobs over supplier feed lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.groups import last_per_key, union_all
from feedloom.operators.inventory.deliveries import DELIVERY_KEY
from feedloom.operators.inventory.quality import supplier_line_quality
from feedloom.operators.inventory.standardize import (
    CLEANING_SPECS,
    union_sources,
    standardize_feed,
)
from feedloom.operators.inventory.triage import (
    DEFAULT_RULES,
    TriageRules,
    availability_status,
)
from feedloom.operators.ordering import with_previous
from feedloom.sinks.tables import UpsertTable, VersionedTable
from feedloom.sources.layouts import SOURCE_A
from feedloom.streaming.runner import cached, start_stream, upsert_into


class FeedQualityStream:
    """Maintains line and defect ``counts`` per source, delivery and supplier."""

    def __init__(self, spark: SparkSession, home: str):
        self.home = home
        self.counts = UpsertTable(spark, f"{home}/counts", [*DELIVERY_KEY, "supplier"])

    def start(
        self, lines: Mapping[str, DataFrame], interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query on one stream of raw lines per feed."""
        standardized = {
            feed: standardize_feed(raw, CLEANING_SPECS[feed])
            for feed, raw in lines.items()
        }
        updates = supplier_line_quality(union_sources(standardized))
        return start_stream(
            updates, upsert_into(self.counts), self.home, interval_seconds
        )


class StockAlertStream:
    """Appends to ``alerts`` whenever a line changes a product's availability status.

    Each product's latest reading is stored in a table and prepended to its new lines. A stateful
    per-key function would be equivalent, but would send all lines for a skewed key to one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        feed: str = SOURCE_A,
        rules: TriageRules = DEFAULT_RULES,
    ):
        self.home = home
        self.feed = feed
        self.rules = rules
        self.alerts = VersionedTable(spark, f"{home}/alerts")
        self.last_readings = UpsertTable(spark, f"{home}/last_readings", ["product_id"])

    def start(
        self, lines: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw lines. Batches must arrive in ``line_id`` order."""
        readings = (
            standardize_feed(lines, CLEANING_SPECS[self.feed])
            .select("line_id", "delivery_id", "product_id", "qty")
            .where(col("product_id").isNotNull() & (col("qty") >= 0))
        )
        return start_stream(readings, self._handle, self.home, interval_seconds)

    def _handle(self, readings: DataFrame, batch_id: int) -> None:
        # Commit alerts first, so a batch retried between the two writes sees the old readings.
        with cached(readings):
            self.alerts.append(self._status_changes(readings), batch_id)
            self.last_readings.upsert(
                last_per_key(readings, ["product_id"], ["line_id"]), batch_id
            )

    def _status_changes(self, readings: DataFrame) -> DataFrame:
        readings = readings.withColumn("is_new", lit(True))
        if self.last_readings.exists():
            readings = union_all([readings, self.last_readings.read(only=readings)])
        old_status, new_status = (
            availability_status(col(qty_col), self.rules.low_stock_max)
            for qty_col in ("previous.qty", "qty")
        )
        return (
            with_previous(readings, ["product_id"], ["line_id"], ["qty"])
            .where(
                col("is_new") & col("previous").isNotNull() & (old_status != new_status)
            )
            .select(
                "line_id",
                "delivery_id",
                "product_id",
                old_status.alias("from_status"),
                new_status.alias("to_status"),
                col("previous.qty").alias("previous_qty"),
                "qty",
            )
        )
