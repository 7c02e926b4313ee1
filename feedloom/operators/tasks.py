"""Run Python code in Spark tasks, for the few steps that have no built-in equivalent."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def repartition_for_parallelism(
    df: DataFrame, *keys: str, max_tasks: int | None = None
) -> DataFrame:
    """Spread small but expensive rows across all shuffle partitions, up to ``max_tasks``.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few tasks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(n_partitions, max_tasks or n_partitions), *keys)


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    adds: str,
    drops: Sequence[str] = (),
    rows_per_batch: int = 1_000,
) -> DataFrame:
    """Call ``func`` with the ``inputs`` columns of each row, and emit one row per yielded tuple.

    Output rows have the original columns except ``drops``, plus the tuple's values as the columns
    in the DDL schema ``adds``. Intended for rows that represent a file or file split.
    ``rows_per_batch`` bounds output memory usage, however many rows one input row produces.
    """
    passthrough_fields = [
        field for field in df.schema.toNullable() if field.name not in drops
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(adds)])
    arrow_schema = to_arrow_schema(schema)

    def generate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                for new_values in func(*(row[name] for name in inputs)):
                    yield *(row[name] for name in passthrough_names), *new_values

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(generate_rows(batches), rows_per_batch):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
