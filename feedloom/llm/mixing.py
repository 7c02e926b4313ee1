"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with equal word counts. Blocks are apportioned to sources, and then to
each source's shards, by highest quotient. Each shard concatenates its documents in a seeded order
into a circular sequence, splits it into blocks and takes its quota from a seeded start block,
wrapping around again if the source is upsampled. Only the documents at the two ends of the selected
range are truncated.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from feedloom.llm.columns import WORD_PATTERN, doc_id, text_or_empty, unique_column_name
from feedloom.operators.groups import skew_aware_join
from feedloom.session import create_local_dataframe, materialize

# One row per source is collected to the driver to assign weights. Exceeding this is an error.
MAX_SOURCES = 200_000

# A single task apportions a source's blocks to its shards. Past this limit, shards grow instead.
MAX_SHARDS = 1 << 16

# The block size shrinks until a shard's share is this many blocks, which bounds rounding error.
MIN_BLOCKS_PER_SHARD = 200

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Hand out ``pattern`` again and again to the sources in code point order, null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_words: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """Select the word ranges of each document to include in the mix.

    ``budget`` times the total word count is allocated to sources by weight; sources with no weight
    get nothing. Each source is used at most ``max_epochs`` times, and any shortfall is reallocated
    to the others. Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's
    ``target``, the number of words ``taken`` including repeats, ``source``, ``shard``, and
    ``passes``: one half-open range of word indices per use of the document. The result does not
    depend on partitioning.

    Null text has zero words, texts of any length are counted in full, and null is a valid source.
    Rows with a null id are dropped. Rows are deduplicated by id, keeping the largest. Tied
    quotients go to the earlier source or shard. Empty input produces empty output.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    row = struct(size, col("source").cast("string").alias("source"))
    rows = documents.select(doc_id(), row.alias("row")).dropna(subset="doc_id")
    deduplicated = rows.groupBy("doc_id").agg(F.max("row").alias("row"))
    sizes = materialize(deduplicated.select("doc_id", "row.*"))
    sources, block_size = _apportion_sources(
        sizes, weights, budget, max_epochs, block_words, shard_words
    )

    doc_hash = xxhash64("doc_id", lit(seed))
    sharded = skew_aware_join(
        sizes, sources, ["source"], spread_by=["doc_id"]
    ).withColumn("shard", col("first_shard") + pmod(doc_hash, col("n_shards")))
    shard_window = Window.partitionBy("shard").orderBy(doc_hash, "doc_id")
    with_positions = sharded.join(_apportion_shards(sharded), "shard").withColumn(
        "position", F.sum("size").over(shard_window) - col("size")
    )

    shard_size = col("shard_size")
    n_blocks = greatest(ceil(shard_size / block_size), lit(1))
    range_start = pmod(xxhash64("shard", lit(seed)), n_blocks) * block_size
    range_end = range_start + least(col("quota") * block_size, shard_size * max_epochs)

    def compute_overlap(pass_idx: Column) -> Column:
        doc_start = col("position") + pass_idx * shard_size
        start = greatest(range_start - doc_start, lit(0)).alias("start")
        return struct(start, least(range_end - doc_start, col("size")).alias("end"))

    overlaps = transform(sequence(lit(0), lit(max_epochs)), compute_overlap)
    passes = F.filter(overlaps, lambda span: span["start"] < span["end"])
    words_taken = aggregate(
        passes, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return with_positions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        "source",
        "shard",
        passes.alias("passes"),
    )


def mix_documents(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Apply the plan from ``plan_mix``, returning one row for each use of a document.

    ``text`` is sliced to the selected words. The zero-based ``copy_no`` and the word count
    ``taken`` are added or replaced. Rows are deduplicated by id, keeping the largest.
    """
    passes_col = unique_column_name(documents, "passes")
    span_col = unique_column_name(documents, "part")
    plan = plan_mix(documents, weights, **options).where(col("taken") > 0)
    indexed_passes = transform(
        "passes", lambda span, i: span.withField("no", i).withField("size", col("size"))
    )
    selected = documents.join(
        plan.select("doc_id", indexed_passes.alias(passes_col)), "doc_id"
    )

    rank_col = unique_column_name(documents, "rank")
    doc_window = Window.partitionBy("doc_id")
    size_if_duplicate = when(
        col(rank_col) > 1, regexp_count(text_or_empty(), lit(WORD_PATTERN))
    )
    dedup_window = doc_window.orderBy(
        size_if_duplicate.desc(), desc("source"), desc("text")
    )
    selected = (
        selected.withColumn(rank_col, count("*").over(doc_window))
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
    )

    start = col(span_col)["start"]
    length = col(span_col)["end"] - col(span_col)["start"]
    spaced_words = regexp_extract_all(
        "text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    excerpt = array_join(
        F.slice(spaced_words, (start + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length == col(span_col)["size"], col("text")).otherwise(excerpt)
    return (
        selected.withColumn(span_col, explode(passes_col))
        .withColumns({"text": text, "copy_no": col(span_col)["no"], "taken": length})
        .drop(passes_col, span_col, rank_col)
    )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], is_active[over_cap] = caps[over_cap], False
    return shares


def apportion_sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Assign each seat to the highest quotient ``votes / (2 * allocated + 1)``, the first on ties.

    All but the last few seats are assigned in one step, using a divisor that cannot over-allocate.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)
    allocated = np.floor(votes / votes.sum() * max(seats - len(votes), 0) + 0.5).astype(
        np.int64
    )
    quotients = [
        (-quotient, party) for party, quotient in enumerate(votes / (2 * allocated + 1))
    ]
    heapq.heapify(quotients)
    for _ in range(seats - allocated.sum()):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-votes[party] / (2 * allocated[party] + 1), party)
        )
    return allocated


def _apportion_sources(
    sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    block_words: int,
    shard_words: int,
) -> tuple[DataFrame, int]:
    """Return each source's target, block count and shard range, plus the block size in words."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    totals = totals.limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; map them to fewer classes first"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    weight_by_source = weights(names) if callable(weights) else weights
    source_weights = np.array([weight_by_source.get(name, 0) for name in names], float)
    n_words = np.array([row.words for row in totals], np.int64)
    targets = allocate_capped_shares(
        source_weights, max_epochs * n_words, budget * n_words.sum()
    )

    n_shards = [
        min(math.ceil(max(row.words, row.rows) / shard_words), MAX_SHARDS)
        for row in totals
    ]
    max_block_size = (targets / n_shards)[targets > 0].min(
        initial=np.inf
    ) / MIN_BLOCKS_PER_SHARD
    block_size = int(np.clip(max_block_size, 1, block_words))
    columns = {
        "source": names,
        "source_size": n_words,
        "target": targets,
        "blocks": apportion_sainte_lague(targets, round(targets.sum() / block_size)),
        "first_shard": np.cumsum(n_shards) - n_shards,
        "n_shards": n_shards,
    }
    schema = (
        "source string, source_size long, target double, blocks long, first_shard long, "
        "n_shards long"
    )
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return create_local_dataframe(sizes.sparkSession, rows, schema), block_size


def _apportion_shards(sharded: DataFrame) -> DataFrame:
    """Return each shard's size and its ``quota`` of blocks."""

    def apportion(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        quotas = apportion_sainte_lague(
            shards["shard_size"].to_numpy(), shards["blocks"][0].as_py()
        )
        return shards.select(["shard", "shard_size"]).append_column(
            "quota", pa.array(quotas)
        )

    shard_size = F.sum("size").alias("shard_size")
    shards = sharded.groupBy("first_shard", "blocks", "shard").agg(shard_size)
    by_source = shards.groupBy("first_shard")
    return by_source.applyInArrow(apportion, "shard long, shard_size long, quota long")
