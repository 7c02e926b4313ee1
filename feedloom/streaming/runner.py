"""Helpers for running streaming queries that write to tables with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.sinks.tables import UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Keep state off-heap in RocksDB with changelog checkpointing, unless the session overrides it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame, handler: BatchHandler, home: str, interval_seconds: int | None
) -> StreamingQuery:
    """Start an update-mode query that passes batches to ``handler``, checkpointing under ``home``.

    Without an interval the query processes all available data and stops. After a failure Spark
    replays the last batch with the same id, so ``handler`` must commit idempotently by that id.
    """
    conf = stream.sparkSession.conf
    for name, value in STATE_STORE_CONFIG.items():
        conf.set(name, conf.get(name, value))
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.option("checkpointLocation", f"{home}/checkpoint").start()


def upsert_into(table: UpsertTable) -> BatchHandler:
    """Return a batch handler that upserts streaming aggregation updates into ``table``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.log.find(whole=False, number=batch_id):
            # The batch is already committed, but Spark saves its state only if it is evaluated.
            updates.write.format("noop").mode("append").save()
        table.upsert(updates, batch_id)

    return upsert_batch


@contextmanager
def cached(batch: DataFrame, eager: bool = True) -> Iterator[None]:
    """Cache a batch within the context, materializing it now if ``eager``, else on first use.

    Partitions lost to an executor failure are recomputed.
    """
    batch.persist()
    if eager:
        batch.count()
    try:
        yield
    finally:
        batch.unpersist()
