"""Running totals and lags over groups too large for a single window partition.

Each group is split into blocks of consecutive rows, and each block is aggregated to one row. A
window over those aggregates produces a seed row per block, carrying the state of the preceding
blocks. The window over the full data then never spans more than one block.

``order_by`` lists the sort columns. The last must be a *position*: a unique long, such as a
line number or the column added by ``with_position``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from feedloom.operators.groups import union_all
from feedloom.session import materialize

BLOCK_BITS = 16


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a long that increases in the given sort order but may have gaps.

    The result is materialized because range boundaries are resampled on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn("position", monotonically_increasing_id()))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``."""
    scanner = _BlockScanner(keys, order_by, block_bits)
    df = scanner.assign(df).withColumns(dict(totals))
    block_sums_df = df.groupBy(*scanner.columns).agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    seed_window = scanner.across().rowsBetween(Window.unboundedPreceding, -1)
    seeds_df = block_sums_df.withColumns(
        {name: F.sum(name).over(seed_window) for name in totals}
    )
    running_window = scanner.within().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return scanner.scan(
        df, seeds_df, {name: F.sum(name).over(running_window) for name in totals}
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row, or null if none."""
    scanner = _BlockScanner(keys, order_by, block_bits)
    df = scanner.assign(df).withColumn("previous", struct(*columns))
    last_rows_df = df.groupBy(*scanner.columns).agg(
        max_by("previous", order_by[-1]).alias("previous")
    )
    seeds_df = last_rows_df.withColumn(
        "previous", lag("previous").over(scanner.across())
    )
    seeds_df = seeds_df.where(col("previous").isNotNull())
    return scanner.scan(
        df, seeds_df, {"previous": lag("previous").over(scanner.within())}
    )


class _BlockScanner:
    def __init__(self, keys: Sequence[str], order_by: Sequence[str], bits: int):
        *leading_sort_cols, self.position = order_by
        self.keys = list(keys)
        self.block_order = [*leading_sort_cols, "_block"]
        self.columns = self.keys + self.block_order
        self.bits = bits

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", shiftright(self.position, self.bits))

    def across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.block_order)

    def within(self) -> WindowSpec:
        """Return the per-block window. The seed row has a null position, so it sorts first."""
        return Window.partitionBy(*self.columns).orderBy(asc_nulls_first(self.position))

    def scan(
        self, df: DataFrame, seeds_df: DataFrame, exprs: dict[str, Column]
    ) -> DataFrame:
        seeded_df = union_all([df, seeds_df]).withColumns(exprs)
        return seeded_df.where(col(self.position).isNotNull()).drop("_block")
