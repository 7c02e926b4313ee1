"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored by slot, one bit per language, so a single lookup returns a bitmask of all languages that
contain an n-gram. The prediction is the language with the most hits, after correcting each count
for its filter's false positive rate. Prediction runs in a single pass with no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from feedloom.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from feedloom.llm.columns import doc_id, text_or_empty
from feedloom.llm.texts import Texts, iter_text_slices
from feedloom.operators.tasks import repartition_for_parallelism
from feedloom.session import create_local_dataframe, materialize

UNDETERMINED = "und"

NGRAM_SIZES = (1, 3, 5)

# A single 64-bit hash is split into one slot index per hash function.
SLOT_BITS = 21
HASH_FUNCTIONS = 2

# The filters are built in chunks of this many slots, each by a single task.
SLOTS_PER_CHUNK = 1 << 15

# Each language adds 256 KiB to the model, which every executor holds. Exceeding this is an error.
MAX_LANGUAGES = 512

# An n-gram is assigned to a language if its frequency there is at least this fraction of its
# highest frequency in any language. This keeps quotations and mislabelled texts out of a filter,
# and distinguishes similar languages, which use the same n-grams at different rates.
MIN_RELATIVE_RATE = 1 / 3

SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, and their Bloom filters: ``masks[language // 8, slot]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def train_language_model(
    labelled: DataFrame, sample_bytes: int = 4_000_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling about ``sample_bytes`` per language.

    Texts are sampled by hash and deduplicated. Rows with no language or no text are ignored; if no
    rows remain, the model has no languages.
    """
    spark = labelled.sparkSession
    rows = labelled.select(col("lang").cast("string"), text_or_empty())
    rows = rows.where(isnotnull("lang") & (col("text") != ""))
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    size = F.sum(octet_length("text"))
    cutoff = greatest(sample_bytes / size, F.min(sample_key)).alias("cutoff")
    ranked = (
        rows.groupBy("lang")
        .agg(cutoff, size.alias("size"))
        .orderBy(desc("size"), "lang")
    )
    languages = ranked.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")
    indexed = ({"language": i, **row.asDict()} for i, row in enumerate(languages))
    cutoffs = create_local_dataframe(
        spark, indexed, "lang string, language int, cutoff double"
    )
    sample = rows.join(F.broadcast(cutoffs), "lang").where(sample_key <= col("cutoff"))

    ngrams = _select_language_ngrams(
        repartition_for_parallelism(
            sample.select("language", "text").distinct(), "text"
        )
    )
    masks = _build_bloom_filters(ngrams, n_planes=(len(languages) + 7) // 8)
    fill_ratios = [(masks[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))]
    return LanguageModel(
        [row.lang for row in languages], masks, np.array(fill_ratios) ** HASH_FUNCTIONS
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` per row, based only on its text.

    The score is the fraction of the text's n-grams found in the predicted language, corrected for
    false positives. The margin is the difference between the top two scores. Ties go to the
    language with more training text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Texts are never truncated. Rows with a null id and duplicate rows are processed
    normally. Empty input produces empty output.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.masks, *_build_code_point_tables())
    )
    labels = np.array([*model.languages, UNDETERMINED])
    fp_rates = model.false_positive_rates
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks, *code_point_tables = broadcast.value
        for batch, texts in iter_text_slices(batches):
            normalized = _NormalizedTexts(texts, *code_point_tables)
            hits = np.zeros((len(texts), len(masks), 8))
            totals = np.zeros((len(texts), 1))
            for rows, hashes in normalized.grams():
                totals[:, 0] += np.diff(
                    np.searchsorted(rows, np.arange(len(texts) + 1))
                )
                slots = _hashes_to_slots(hashes)
                for plane, plane_masks in enumerate(masks):
                    hit_masks = np.bitwise_and.reduce(
                        [plane_masks[slot] for slot in slots]
                    )
                    histogram = np.bincount(
                        rows * 256 + hit_masks, minlength=len(texts) * 256
                    )
                    hits[:, plane] += histogram.reshape(-1, 256) @ byte_to_bits
            hit_rates = hits.reshape(len(texts), 8 * len(masks))[
                :, : len(fp_rates)
            ] / np.maximum(totals, 1)
            scores = (
                np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
                * normalized.has_letter[:, None]
            )
            scores = np.pad(scores, [(0, 0), (0, 2)])
            predicted = np.where(
                normalized.has_letter, scores.argmax(axis=1), len(fp_rates)
            )
            second_best, best = np.sort(scores)[:, -2:].T
            columns = [batch["doc_id"], labels[predicted], best, best - second_best]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "margin"])

    schema = "doc_id long, lang_pred string, score double, margin double"
    return documents.select(doc_id(), text_or_empty()).mapInArrow(predict, schema)


def _select_language_ngrams(sample: DataFrame) -> DataFrame:
    """Return the ``(language, gram)`` pairs whose frequency meets ``MIN_RELATIVE_RATE``."""
    code_point_tables = sample.sparkSession.sparkContext.broadcast(
        _build_code_point_tables()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            languages = batch["language"].to_numpy()
            for rows, hashes in _NormalizedTexts(
                texts, *code_point_tables.value
            ).grams():
                for language in np.unique(languages):
                    language_hashes = hashes[languages[rows] == language]
                    ngrams, counts = np.unique(language_hashes, return_counts=True)
                    columns = [
                        np.full(len(ngrams), language),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "gram", "n"])

    counts = materialize(
        sample.sortWithinPartitions("language")
        .mapInArrow(count_ngrams, "language int, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rate = col("n") / col("total")
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .where(rate >= MIN_RELATIVE_RATE * col("highest"))
    )


def _build_bloom_filters(ngrams: DataFrame, n_planes: int) -> np.ndarray:
    """Build the slot bitmasks, setting each language's bit in the slots its n-grams hash to."""

    def build_chunk(table: pa.Table) -> pa.Table:
        language = table["language"].to_numpy()
        slot = table["slot"].to_numpy()
        chunk = np.zeros((n_planes, SLOTS_PER_CHUNK), np.uint8)
        bit = (1 << (language % 8)).astype(np.uint8)
        np.bitwise_or.at(chunk, (language // 8, slot % SLOTS_PER_CHUNK), bit)
        return pa.table({"first": table["first"][:1], "masks": [chunk.tobytes()]})

    shifted = (shiftright("gram", SLOT_BITS * i) for i in range(HASH_FUNCTIONS))
    slots = array(*(pmod(bits, lit(1 << SLOT_BITS)) for bits in shifted))
    chunks = (
        ngrams.select("language", explode(slots).alias("slot"))
        .withColumn("first", col("slot") - col("slot") % SLOTS_PER_CHUNK)
        .groupBy("first")
        .applyInArrow(build_chunk, "first long, masks binary")
    )
    masks = np.zeros((n_planes, 1 << SLOT_BITS), np.uint8)
    for offset, packed in chunks.collect():
        chunk = np.frombuffer(packed, np.uint8).reshape(n_planes, SLOTS_PER_CHUNK)
        masks[:, offset : offset + SLOTS_PER_CHUNK] = chunk
    return masks


class _NormalizedTexts:
    """Space-padded texts as lowercase code points, with non-word runs collapsed to one space."""

    def __init__(self, texts: Texts, lowercase_map: np.ndarray, is_letter: np.ndarray):
        strings = [
            f" {text} " for text in texts.to_arrow().view(pa.string()).to_pylist()
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(text) for text in strings], np.int64)
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), lengths_to_offsets(lengths)[:-1]
        )
        code_points = lowercase_map.take(code_points)
        rows = np.repeat(np.arange(len(strings)), lengths)
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[lengths_to_offsets(lengths)[:-1]] = True
        self.points = code_points[keep_mask]
        self.rows = rows[keep_mask]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hashes of all n-grams, one pair of arrays per n-gram size."""
        hashes = np.ones(len(self.points) + 1, np.uint64)
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = hashes[:-1] * GOLDEN_GAMMA + self.points[size - 1 :]
            if size in NGRAM_SIZES:
                rows = self.rows[size - 1 :]
                is_valid = (
                    self.points != SPACE
                    if size == 1
                    else rows == self.rows[: len(rows)]
                )
                yield rows[is_valid], mix64(hashes[is_valid])


def _hashes_to_slots(hashes: np.ndarray) -> list[np.ndarray]:
    slot_mask = (1 << SLOT_BITS) - 1
    return [
        (hashes.view(np.int64) >> (SLOT_BITS * i)) & slot_mask
        for i in range(HASH_FUNCTIONS)
    ]


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map each code point to its lowercase form (a space if non-word) and to an is-letter flag."""
    characters = list(map(chr, range(sys.maxunicode + 1)))
    lowercase = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, lowercase), np.uint32), np.array(
        [c.isalpha() for c in characters]
    )
