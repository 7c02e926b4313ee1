"""Republish the inventory whenever a delivery arrives.

Deliveries are full snapshots, not events: a product missing from one must be dropped from the
result. The stream therefore carries only delivery notifications, and each micro-batch rebuilds
the inventory from the content they reference.
"""

import json
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last, least, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.inventory.deliveries import (
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    Deliveries,
)
from feedloom.operators.inventory.reconcile import integrate_inventory
from feedloom.operators.inventory.triage import DEFAULT_RULES, TriageRules
from feedloom.operators.inventory.validation import find_delivery_defects
from feedloom.sinks.folders import Commit, CommitLog, read_text, write_text
from feedloom.sinks.inventory_csv import PUBLISHED, read_csv, write_csv
from feedloom.sinks.tables import UpsertTable
from feedloom.sources.layouts import DELIVERY_ID_COLUMNS, SOURCES
from feedloom.streaming.runner import start_stream

_MANIFEST_FILE = "_deliveries.json"


class InventoryStream:
    """Publishes the inventory for the latest valid set of deliveries under ``home``.

    ``load_content`` is called for each micro-batch to pick up newly arrived content.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        load_content: Callable[[], Deliveries],
        rules: TriageRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.home = home
        self.load_content = load_content
        self.rules = rules
        self._verdicts = UpsertTable(spark, f"{home}/deliveries", ["delivery_id"])
        self._outputs = CommitLog(spark, f"{home}/output")

    def start(
        self, notifications: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query on notifications, each sent after its delivery is fully written."""
        filtered = notifications.where(col("source_name").isin(*SOURCES))
        return start_stream(filtered, self._handle, self.home, interval_seconds)

    def sets(self) -> DataFrame:
        """Return the latest delivery per source as of each arrival, with any rejection reason."""
        arrival_window = Window.orderBy(*ARRIVAL_ORDER)
        validation = struct("defect_no", "defect", "delivery_id")
        latest_by_source = {
            source: last(when(col("source_name") == source, validation), True).over(
                arrival_window
            )
            for source in SOURCES
        }
        is_incomplete = greatest(*(col(source).isNull() for source in SOURCES))
        defects = (
            when(col(source).defect.isNotNull(), col(source)) for source in SOURCES
        )
        rejection = when(is_incomplete, "missing_source").otherwise(
            least(*defects).defect
        )
        return (
            self._verdicts.read()
            .withColumns(latest_by_source)
            .select(
                "delivery_id",
                "source_name",
                "arrived_at",
                *(
                    col(source).delivery_id.alias(name)
                    for source, name in DELIVERY_ID_COLUMNS.items()
                ),
                rejection.alias("rejection"),
            )
        )

    def published(self) -> DataFrame:
        """Return the current inventory with its three delivery ids; empty if none is published."""
        commit = self._outputs.latest()
        ids = self._manifest(commit)
        return read_csv(self.spark, commit and commit.folder, PUBLISHED).withColumns(
            {
                name: lit(ids.get(name)).cast("long")
                for name in DELIVERY_ID_COLUMNS.values()
            }
        )

    def _handle(self, notifications: DataFrame, batch_id: int) -> None:
        deliveries = self.load_content()
        # Filter on the batch's id range to avoid scanning older deliveries.
        min_id, max_id = notifications.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        in_range = deliveries.where(col("delivery_id").between(min_id, max_id))
        new_deliveries = replace(in_range, log=notifications).parsed_once()
        if not self._verdicts.log.find(whole=False, number=batch_id):
            validations = find_delivery_defects(new_deliveries).join(
                notifications, DELIVERY_KEY, "right"
            )
            self._verdicts.upsert(validations, batch_id)
        valid_sets = self.sets().where(col("rejection").isNull())
        latest_set = max_by(
            struct(*DELIVERY_ID_COLUMNS.values()), struct(*ARRIVAL_ORDER)
        )
        ids = valid_sets.agg(latest_set).first()[0]

        def get_source_rows(source: str) -> DataFrame:
            delivery_id = ids[DELIVERY_ID_COLUMNS[source]]
            is_parsed = min_id is not None and min_id <= delivery_id <= max_id
            return (new_deliveries if is_parsed else deliveries).rows_of(
                source, delivery_id
            )

        if ids and ids.asDict() != self._manifest(self._outputs.latest()):
            inventory = integrate_inventory(
                *map(get_source_rows, SOURCES), self.rules, validate=False
            )
            self._publish(inventory, ids.asDict())

    def _publish(self, inventory: DataFrame, ids: dict[str, int]) -> None:
        with self._outputs.commit(whole=True) as commit:
            write_csv(inventory, commit.folder, PUBLISHED)
            write_text(self.spark, f"{commit.folder}/{_MANIFEST_FILE}", json.dumps(ids))

    def _manifest(self, commit: Commit | None) -> dict[str, int]:
        if commit is None:
            return {}
        return json.loads(read_text(self.spark, f"{commit.folder}/{_MANIFEST_FILE}"))
