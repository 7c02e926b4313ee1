"""Detect benchmark items in training documents, including edited copies.

Uses seed-and-extend matching. The items' word n-grams (*seeds*) are the join key between texts and
items, and Smith-Waterman alignment runs only around two or more seeds on nearby diagonals.
Identical texts are aligned once. The benchmark stays distributed and can be any size; the tasks
that scan the corpus receive only a bounded-size bitmap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from feedloom.llm.alignment import MATCH, Alignment, align, find_seed_bands
from feedloom.llm.arrays import combine_hashes, positions_to_rows, window_starts
from feedloom.llm.columns import doc_id, text_or_empty
from feedloom.llm.texts import Texts, Words, iter_text_slices
from feedloom.operators.groups import broadcast_if_small, tiled_join, skew_aware_join
from feedloom.operators.tasks import flat_map_rows
from feedloom.session import materialize

MIN_SEEDS = 2

# Maximum offset in words, in either direction, between an edited copy and its seeds.
MAX_DRIFT = 256

BITMAP_BITS_PER_NGRAM = 1024
MAX_BITMAP_BITS = 1 << 28

MATCHES_TYPE = "score double, coverage double, span_start long, span_end long"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_score: float = 0.5,
    excerpt_words: int = 13,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    ``score`` is the best alignment score divided by the score of an exact copy. A score of 0.5
    means half of the item appears verbatim, or all of it with a third of the words replaced.
    ``coverage`` is the fraction of the item's words that matched. ``span_start`` and ``span_end``
    are half-open code point offsets of the match. Case and punctuation are ignored. An excerpt
    below ``min_score`` still matches if it aligns as well as ``excerpt_words`` verbatim words,
    regardless of how many documents contain it.

    Null texts and items shorter than a seed never match, and texts are never truncated. Items are
    deduplicated by text, keeping the smallest id. Rows with a null ``doc_id`` are dropped, and rows
    that share one are treated as one document with their best match. Empty input gives empty output.
    """
    texts = documents.select(doc_id(), text_or_empty()).dropna(subset="doc_id")
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    items = benchmark.groupBy(text_or_empty()).agg(F.min("item_id").alias("item_id"))
    items = items.withColumn("item", xxhash64("text"))
    item_ngrams = materialize(_hash_item_ngrams(items, seed_words))
    hits = materialize(_find_ngram_hits(texts, item_ngrams, seed_words))
    candidates = materialize(
        skew_aware_join(
            _find_candidate_pairs(hits, item_ngrams),
            items,
            ["item"],
            spread_by=["digest"],
        )
        .groupBy("digest")
        .agg(collect_list(struct("item", "item_id", "text")).alias("items"))
    )

    def align_candidates(text: str, candidate_items: list[dict]) -> Iterator[tuple]:
        words = Words.plain(
            Texts.of(pa.array([text, *(item["text"] for item in candidate_items)]))
        )
        document = words.of_text(0)
        doc_ngrams = combine_hashes(document, range(seed_words))
        hit_positions = np.flatnonzero(
            np.isin(doc_ngrams, words.grams(seed_words)[len(document) :])
        )
        for text_index, item in enumerate(candidate_items, start=1):
            pattern = words.of_text(text_index)
            ngrams, first_positions = np.unique(
                combine_hashes(pattern, range(seed_words)), return_index=True
            )
            seeds = hit_positions[np.isin(doc_ngrams[hit_positions], ngrams)]
            diagonals = (
                seeds - first_positions[np.searchsorted(ngrams, doc_ngrams[seeds])]
            )
            best = _find_best_alignment(
                pattern, document, diagonals, min(len(ngrams), MIN_SEEDS)
            )
            min_words = min(min_score * len(pattern), excerpt_words)
            if best and best.score >= MATCH * min_words:
                score = best.score / (MATCH * len(pattern))
                span = words.character_span(0, best.in_text[0], best.in_text[-1] + 1)
                coverage = len(best.in_pattern) / len(pattern)
                yield item["item"], item["item_id"], score, coverage, *span

    candidate_docs = materialize(
        skew_aware_join(
            texts, candidates.select("digest"), ["digest"], ["doc_id"], how="left_semi"
        )
    )
    distinct_texts = (
        candidate_docs.drop("doc_id")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )
    match_schema = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}, {MATCHES_TYPE}"
    matches = flat_map_rows(
        distinct_texts,
        align_candidates,
        ["text", "items"],
        match_schema,
        ["text", "items"],
    )
    return (
        skew_aware_join(
            candidate_docs.drop("text"), matches, ["digest"], spread_by=["doc_id"]
        )
        .groupBy("doc_id", "item", "item_id")
        .agg(F.max(struct("score", "coverage", "span_start", "span_end")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and best match for each ``doc_id``.

    Edge cases are handled as in ``find_benchmark_matches``. Ties go to the smallest item id.
    """
    match = struct("item_id", "score", "coverage", "span_start", "span_end")
    summary = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            min_by(match, struct(-col("score"), match)).alias("best"),
        )
    )
    flagged = (
        documents.select(doc_id()).dropna().distinct().join(summary, "doc_id", "left")
    )
    return flagged.select(
        "doc_id", isnotnull("best").alias("contaminated"), "n_items", "best.*"
    ).fillna(0, ["n_items", "score", "coverage"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns.

    Rows with a null id cannot be checked and are dropped. Rows that share an id are kept or dropped
    together.
    """
    contaminated_ids = (
        find_benchmark_matches(documents, benchmark, **options)
        .select("doc_id")
        .distinct()
    )
    docs_with_id = documents.where(col("doc_id").isNotNull())
    return docs_with_id.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _hash_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            words = Words.plain(texts)
            starts = window_starts(words.offsets, ngram_size)
            item = batch["item"].take(positions_to_rows(words.offsets, starts))
            yield pa.record_batch(
                {"item": item, "gram": words.grams(ngram_size)[starts].view(np.int64)}
            )

    return (
        items.select("item", "text")
        .mapInArrow(hash_ngrams, "item long, gram long")
        .distinct()
    )


def _find_ngram_hits(
    texts: DataFrame, item_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the benchmark n-grams in each distinct text, plus a few bitmap false positives."""
    n_bits = min(
        1 << (BITMAP_BITS_PER_NGRAM * (item_ngrams.count() + 1)).bit_length(),
        MAX_BITMAP_BITS,
    )
    bit_index = pmod("gram", lit(n_bits)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap_words = (
        item_ngrams.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_slice in iter_text_slices(batches):
            words = Words.plain(text_slice)
            hashes = words.grams(ngram_size).view(np.int64)
            bit_indices = hashes & (n_bits - 1)
            starts = np.flatnonzero(
                (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1
            )
            rows = positions_to_rows(words.offsets, starts)
            hits = np.stack([rows, hashes[starts]])
            rows, ngrams = np.unique(
                hits[:, starts + ngram_size <= words.offsets[rows + 1]], axis=1
            )
            yield pa.record_batch(
                {"digest": batch["digest"].take(rows), "gram": ngrams}
            )

    return (
        texts.select("digest", "text")
        .mapInArrow(probe_bitmap, "digest binary, gram long")
        .distinct()
    )


def _find_candidate_pairs(hits: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Return text-item pairs that share ``MIN_SEEDS`` distinct n-grams, or all of the item's.

    An n-gram's ``family`` is the set of items that contain it. Hits are pre-aggregated per family
    before the join to its members, so a passage shared by many items produces one row per item
    regardless of its length.
    """
    families = materialize(
        item_ngrams.groupBy("gram").agg(bit_xor("item").alias("family"))
    )
    thresholds = item_ngrams.groupBy("item").agg(
        least(count("*"), lit(MIN_SEEDS)).alias("min_seeds")
    )
    members = (
        item_ngrams.join(families, "gram")
        .select("family", "item")
        .distinct()
        .join(thresholds, "item")
    )
    hit_counts = (
        skew_aware_join(hits, families, ["gram"], ["digest"])
        .groupBy("digest", "family")
        .count()
    )
    return (
        tiled_join(materialize(hit_counts), materialize(members), ["family"])
        .groupBy("digest", "item", "min_seeds")
        .agg(F.sum("count").alias("n_seeds"))
        .where(col("n_seeds") >= col("min_seeds"))
        .select("digest", "item")
    )


def _find_best_alignment(
    pattern: np.ndarray, document: np.ndarray, diagonals: np.ndarray, min_seeds: int
) -> Alignment | None:
    best = None
    for band in find_seed_bands(diagonals, min_seeds, min(len(pattern), MAX_DRIFT)):
        alignment = align(pattern, document, *band)
        if best is None or alignment.score > best.score:
            best = alignment
        if best.score == MATCH * len(pattern):
            break
    return best
