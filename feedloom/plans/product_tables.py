"""Tables updated incrementally from the refresh: the keyed reporting table and version history."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.inventory.history import (
    Rebuilds,
    extend_history,
    merge_rebuilds,
)
from feedloom.plans.refresh_inputs import Inputs
from feedloom.plans.refresh_journal import Journal
from feedloom.plans.refresh_rules import no_rebuilds, preview_passes
from feedloom.sinks.tables import VersionedTable

MergeFunction = Callable[[DataFrame | None, int, Rebuilds], DataFrame]


class ProductTable:
    """A versioned table that is updated by merging rebuilds.

    Each version is committed under the last run id it includes, so reapplying a rebuild is a no-op.
    An interrupted merge leaves the previous version intact and is redone on retry.
    """

    def __init__(self, spark: SparkSession, root: str, merge_fn: MergeFunction):
        self._table = VersionedTable(spark, root)
        self._progress = Journal(spark, root)
        self._merge = merge_fn

    def merged_run_id(self) -> int:
        """Return the id of the last merged run, or 0 if there is none."""
        latest_commit = self._table.log.latest()
        return latest_commit.number if latest_commit else 0

    def apply(self, rebuilds: Rebuilds) -> None:
        """Merge rebuilds not yet applied. Raises ``ValueError`` if a run would be skipped."""
        merged_id = self.merged_run_id()
        existing = self.read() if self._table.exists() else None
        if existing is not None and rebuilds.last_run_id <= merged_id:
            return
        if rebuilds.first_run_id > merged_id + 1:
            raise ValueError(
                f"Run {merged_id + 1} must be merged before run {rebuilds.first_run_id}"
            )
        self._table.replace(
            self._merge(existing, merged_id, rebuilds), rebuilds.last_run_id
        )

    def follow(self, inputs: Inputs, schedule: DataFrame) -> None:
        """Merge the rebuilds that the cycles since the last call would publish.

        Use this when no refresh job writes the table. The state of the last processed cycle is
        checkpointed, so deliveries used only by earlier cycles are not reread.
        """
        for rebuilds, state in preview_passes(
            inputs, schedule, self._progress.last_saved()
        ):
            self.apply(rebuilds)
            self._progress.record([state])
        if not self._table.exists():
            self.apply(no_rebuilds(schedule.sparkSession))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read()


def reporting_table(spark: SparkSession, root: str) -> ProductTable:
    """Return the table with the latest row per product ever published; see ``merge_rebuilds``."""
    return ProductTable(spark, root, merge_rebuilds)


def history_table(spark: SparkSession, root: str) -> ProductTable:
    """Return the table with one row per dated product version; see ``extend_history``."""
    return ProductTable(spark, root, extend_history)
