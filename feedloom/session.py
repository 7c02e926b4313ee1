"""Spark session setup, shared scratch storage and helpers for small control tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep the last value for duplicate JSON keys. Spark exposes this only as a session setting.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

DEFAULT_SETTINGS = {
    **JSON_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh overflows the default codegen cache, which would force recompilation every hour.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streams share compiled classes and Python workers with the session that starts them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_SETTINGS_ROWS = 10_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also work with any other session."""
    builder = SparkSession.builder.appName("feedloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def apply_json_settings(spark: SparkSession) -> None:
    """Apply ``JSON_SETTINGS`` to a session that was not created by ``build_session``."""
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitions(
    rows: DataFrame, partition_id: Column, num_partitions: int
) -> list[DataFrame]:
    """Write ``rows`` once and return a pruned DataFrame for each zero-based ``partition_id``."""
    path = new_work_path(rows.sparkSession, "parts")
    keyed_df = rows.withColumn("part_no", partition_id)
    keyed_df.hint("rebalance", "part_no").write.partitionBy("part_no").parquet(path)
    stored_df = rows.sparkSession.read.schema(keyed_df.schema).parquet(path)
    return [
        stored_df.where(stored_df.part_no == i).drop("part_no")
        for i in range(num_partitions)
    ]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]


def collect_settings(df: DataFrame, table_name: str) -> list[Row]:
    """Collect a manually maintained config table, raising if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"{table_name} has more than {MAX_SETTINGS_ROWS} rows")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of control rows, using Arrow so Spark knows its exact size."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
