"""Parquet tables with idempotent writes, so retried jobs neither lose nor duplicate rows."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.operators.groups import broadcast_if_small, last_per_key
from feedloom.sinks.folders import Commit, CommitLog, read_text, write_text

_SCHEMA_FILE = "_schema.json"


class VersionedTable:
    """A table written in numbered commits. Rewriting an existing commit number is a no-op.

    The table is compacted after ``compact_every`` appends to limit the number of folders scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        compact_every: int = 500,
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.partition_by = list(partition_by)
        self.compact_every = compact_every
        self._next_in_load: int | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.log.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later commits."""
        return self._scan(self.log.current()).drop("commit")

    def read_commit(self, commit: Commit) -> DataFrame:
        """Return the rows written by a single commit."""
        return self._scan([commit]).drop("commit")

    def append(self, df: DataFrame, number: int | None = None) -> Commit:
        """Append rows to the table."""
        commit = self._write(df, False, number)
        self._compact_if_due()
        return commit

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Open a bulk load context in which append cost is independent of the commit count.

        Commit numbers are incremented without listing the log again, and compaction is deferred
        until the context exits successfully. Each append is still committed immediately.
        """
        self._next_in_load = self.log.next_number()
        try:
            yield
        finally:
            self._next_in_load = None
        self._compact_if_due()

    def replace(self, df: DataFrame, number: int | None = None) -> Commit:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        return self._write(df, True, number)

    def without_stored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        if not self.exists():
            return df
        return df.join(self.read().select(key), key, "left_anti").select(df.columns)

    def _compact_if_due(self) -> None:
        if self._next_in_load is not None:
            return
        commits = self.log.current()
        if len(commits) > self.compact_every:
            self.replace(
                self.read().hint("rebalance", *self.partition_by), commits[-1].number
            )

    def _write(self, df: DataFrame, overwrite: bool, number: int | None) -> Commit:
        if number is not None and (existing_commit := self.log.find(overwrite, number)):
            return existing_commit
        with self.log.commit(
            overwrite, self._next_in_load if number is None else number
        ) as commit:
            df.write.partitionBy(self.partition_by).parquet(commit.folder)
            write_text(self.spark, f"{commit.folder}/{_SCHEMA_FILE}", df.schema.json())
        if self._next_in_load is not None:
            self._next_in_load = max(self._next_in_load, commit.number + 1)
        return commit

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed under {self.log.root}")
        schema_json = read_text(self.spark, f"{commits[-1].folder}/{_SCHEMA_FILE}")
        schema = StructType.fromJson(json.loads(schema_json)).add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.log.root)
        return reader.parquet(*(commit.folder for commit in commits)).select(
            schema.names
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by writing only changed rows.

    Reads deduplicate to the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ):
        super().__init__(spark, root, compact_every=compact_every)
        self.keys = list(keys)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the non-null keys in ``only``."""
        commits = self.log.current()
        df = self._scan(commits)
        if only is not None:
            keys_df = broadcast_if_small(only.select(*self.keys).distinct())
            # If the keys measured too large, stop Spark broadcasting them based on a size estimate.
            df = (
                df.hint("merge")
                .join(keys_df, self.keys, "left_semi")
                .select(df.columns)
            )
        if len(commits) > 1:
            df = last_per_key(df, self.keys, ["commit"])
        return df.drop("commit")

    def upsert(self, df: DataFrame, number: int | None = None) -> Commit:
        """Insert or update rows by key. ``df`` must not contain duplicate keys."""
        return self.append(df, number)
