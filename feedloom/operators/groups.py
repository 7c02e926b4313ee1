"""Joins and per-key aggregations that stay balanced under key skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from feedloom.operators.tasks import repartition_for_parallelism
from feedloom.session import materialize

SALT_BUCKETS = 4096
TILE_ROWS = 256
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A salted join splits each key into chunks of PART_ROWS rows. The chunk size grows if more than
# MAX_CROWDED_KEYS keys would be split, which caps the list of skewed keys at 8 MB.
PART_ROWS = 100_000
MAX_CROWDED_KEYS = 500_000

# Hot keys are detected by counting rows in KEY_BUCKETS hash buckets. A bucket is hot if its row
# count exceeds both twice the average and MIN_HOT_ROWS.
KEY_BUCKETS = 4096
MIN_HOT_ROWS = 100

# An aggregate that can be reapplied to its own partial results, such as sum, min or max.
MergeableAggregate = Callable[[Column], Column]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that prevents downstream filters from recomputing them.

    Catalyst pushes a filter below a plain projection by inlining the expression into the
    predicate. It cannot do that with the output of a generator.
    """
    new_columns = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(new_columns)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Unlike a window, this reduces hot keys before the shuffle."""
    return _pick_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key; see ``first_per_key``."""
    return _pick_per_key(rows, keys, order_by, max_by)


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_struct = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it measures at most ``max_bytes``.

    Adaptive query execution would also detect this, but only after shuffling the other join side.
    """
    rows = materialize(rows)
    return broadcast(rows) if _measured_bytes(rows) <= max_bytes else rows


def _measured_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    A small lookup table is broadcast. Otherwise the rows of each skewed key are salted by
    ``spread_by``, columns that vary within a key, and only that key's lookup rows are replicated
    for every salt. ``how`` is ``inner``, ``left`` or ``left_semi``. Join keys must have the same
    types on both sides and are compared with null-safe equality.
    """
    lookup = materialize(lookup)
    if _measured_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)

    skewed_keys = broadcast(_find_skewed_keys(rows, keys))
    num_salts = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", xxhash64(*keys)).join(
            skewed_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_parts")

    return join_null_safe(
        add_salt(rows, pmod(xxhash64(*spread_by), num_salts)),
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt."""
    counts = rows.groupBy(xxhash64(*keys).alias("_key")).count()
    counts = materialize(counts.where(col("count") > PART_ROWS))
    rows_per_salt = max(
        (counts.agg(F.sum("count")).first()[0] or 0) / MAX_CROWDED_KEYS, PART_ROWS
    )
    salt_counts = counts.select(
        "_key", ceil(col("count") / rows_per_salt).alias("_parts")
    )
    return salt_counts.where(col("_parts") > 1)


def hot_key_filter(rows: DataFrame, part: str, key: str) -> Column:
    """Build a predicate matching all rows whose ``key`` is hot within their ``part`` partition.

    A few false positives are possible. Only these two columns are read, and only counts are
    shuffled. The predicate lists the affected partitions so that a scan can prune the rest.
    ``part`` must not be null.
    """
    bucket = pmod(xxhash64(key), lit(KEY_BUCKETS))
    avg_bucket_rows = F.sum("count").over(Window.partitionBy(part)) / KEY_BUCKETS
    hot_partitions, hot_buckets = (
        rows.groupBy(part, bucket.alias("_bucket"))
        .count()
        .withColumn(
            "_is_hot", col("count") > greatest(2 * avg_bucket_rows, lit(MIN_HOT_ROWS))
        )
        .where("_is_hot")
        .agg(collect_set(part), collect_set("_bucket"))
        .first()
    )
    return (
        col(part).isin(hot_partitions) & bucket.isin(hot_buckets)
        if hot_partitions
        else lit(False)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[MergeableAggregate, Column]],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Rows are salted by ``spread_by``, columns that vary within a group. Only the partial aggregates,
    at most ``SALT_BUCKETS`` per group, are merged in one task and joined back by key and salt.
    The aggregates are null for null keys and for groups that fail the ``having`` condition. If
    few groups pass it, the result is broadcast and the input rows are not shuffled at all.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    if having is not None:
        group_aggs = broadcast_if_small(group_aggs.where(having))
    return salted.join(group_aggs, [*keys, "_salt"], "left").select(
        *rows.columns, *aggregates
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform an inner join that distributes the output of skewed keys across many tasks.

    A skewed key's rows are split into chunks of about ``tile_rows`` on each side, and each pair of
    chunks forms a *tile* that is joined independently. Adaptive query execution would not help
    here: it detects skew from the input size, which is small, rather than the output size.
    """
    sides = {"_left_part": left, "_right_part": right}
    tagged_keys = union_all(
        rows.select(*keys, lit(1).alias(chunk_col)) for chunk_col, rows in sides.items()
    )
    chunk_counts = [
        ceil(count(chunk_col) / tile_rows).alias(f"{chunk_col}s") for chunk_col in sides
    ]
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(*chunk_counts)
        .where("_left_parts * _right_parts > 1")
    )
    skewed_keys = broadcast_if_small(skewed_keys)

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        num_chunks, num_other_chunks = (
            coalesce(f"{chunk_col}s", lit(1)) for chunk_col in (side, other_side)
        )
        rows = sides[side].join(skewed_keys, list(keys), "left")
        rows = rows.select(
            *sides[side].columns,
            pmod(xxhash64(*sides[side].columns), num_chunks).alias(side),
            explode(sequence(lit(0), num_other_chunks - 1)).alias(other_side),
        )
        return repartition_for_parallelism(rows, *keys, *sides)

    return (
        assign_tiles(*sides)
        .join(assign_tiles(*reversed(sides)), [*keys, *sides])
        .drop(*sides)
    )
