"""Frequent itemset mining over survey answers."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    explode,
    lit,
    size,
)

from feedloom.functions.constants import typed_literal
from feedloom.operators.survey.answers import answer_items
from feedloom.session import materialize

QUESTIONS = ("challenges", "blockers", "areas")

_COUNTS_SCHEMA = pa.schema(
    [("items", pa.list_(pa.string())), ("submissions", pa.int64())]
)


def find_frequent_itemsets(
    submissions_df: DataFrame,
    questions: Sequence[str] = QUESTIONS,
    min_support: float = 0.1,
    max_size: int = 4,
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` answers with support of at least ``min_support``.

    The first pass finds frequent single items, at most one per form option. In the second pass,
    each task counts their combinations by intersecting bitmaps (Zaki's Eclat). Submissions are
    never exploded into subsets, and only one count per task and itemset is shuffled.
    """
    baskets_df = materialize(
        submissions_df.select(answer_items(*questions).alias("items"))
    )
    total = baskets_df.count()
    min_count = max(1, math.ceil(Fraction(str(min_support)) * total))
    item_counts_df = (
        baskets_df.select(explode("items").alias("item")).groupBy("item").count()
    )
    supports = {
        item: count / total
        for item, count in item_counts_df.where(f"count >= {min_count}").collect()
    }

    frequent_items = sorted(supports)
    flags_df = baskets_df.select(
        *(array_contains("items", item) for item in frequent_items)
    )
    count_itemsets = partial(_count_itemsets, frequent_items, max_size)
    partial_counts_df = flags_df.mapInArrow(
        count_itemsets, "items array<string>, submissions long"
    )

    support_map = typed_literal(supports, "map<string,double>")
    expected_support = aggregate(
        "items", lit(1.0), lambda acc, item: acc * support_map[item]
    )
    support = col("submissions") / total
    return (
        partial_counts_df.groupBy("items")
        .agg(F.sum("submissions").alias("submissions"))
        .where(col("submissions") >= min_count)
        .select(
            array_join("items", ",").alias("answer_set"),
            size("items").alias("set_size"),
            "submissions",
            support.alias("support"),
            (support / expected_support).alias("lift"),
        )
    )


def _count_itemsets(
    items: Sequence[str], max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        flags = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        bitmaps = [int.from_bytes(np.packbits(column).tobytes()) for column in flags]
        _count_extensions((), list(zip(items, bitmaps)), max_size, counts)
    yield pa.record_batch([list(counts), list(counts.values())], schema=_COUNTS_SCHEMA)


def _count_extensions(
    prefix: tuple[str, ...],
    candidates: list[tuple[str, int]],
    max_size: int,
    counts: Counter,
) -> None:
    """Count extensions of ``prefix``. Each bitmap marks rows with both its item and the prefix."""
    for index, (item, bitmap) in enumerate(candidates):
        if not bitmap:
            continue
        itemset = (*prefix, item)
        if prefix:
            counts[itemset] += bitmap.bit_count()
        if len(itemset) < max_size:
            extensions = [
                (other, bitmap & other_bitmap)
                for other, other_bitmap in candidates[index + 1 :]
            ]
            _count_extensions(itemset, extensions, max_size, counts)
