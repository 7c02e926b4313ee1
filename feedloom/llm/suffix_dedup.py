"""Byte-level exact substring deduplication across documents using suffix arrays.

Suffixes are partitioned so that those with a common prefix are co-located (see ``repeats``). Each
partition is sorted by bucket-pointer refinement; see Schürmann and Stoye, "An incomplex algorithm
for fast suffix array construction" (2007).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.arrays import change_mask, find_runs
from feedloom.llm.blocks import BLOCK_BYTES
from feedloom.llm.repeats import (
    HOT_PIECES,
    SPANS_TYPE,
    RepeatSearch,
    group_spans_by_row,
)
from feedloom.llm.texts import Texts

# Suffixes are initially bucketed by a prefix of this many bytes, the width of one machine word.
Q_GRAM = 8

# Adjacent buckets are refined in vectorised batches of about this many suffixes.
SUFFIXES_PER_BATCH = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_pieces: int = HOT_PIECES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte
    ranges, and the remaining bytes as ``kept``, which is binary because a span may split a
    multi-byte character. Matches are found in the original input and never cross document
    boundaries; substrings repeated only within one document are kept. ``block_bytes`` and
    ``hot_pieces`` affect the execution plan but not the result.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest text. Empty input produces
    empty output.
    """
    search = RepeatSearch(
        tokens=lambda texts: texts,
        classify=_assign_prefix_ids,
        window=min_bytes,
        minimiser=max(min_bytes // 2 - 1, 1),
        within_documents=False,
        block_bytes=block_bytes,
        hot_pieces=hot_pieces,
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return search.apply(documents, _remove_byte_spans, schema)


def build_suffix_array(texts: Texts, depth: int) -> np.ndarray:
    """Return the suffix positions of ``texts.data``, sorted by at least the first ``depth`` bytes.

    A suffix's *pointer* is the start index of its bucket. Buckets are split by the pointers of the
    suffixes one q-gram ahead, then two, and so on. Each split updates the pointers immediately,
    so deeper levels and later buckets sort by keys that already represent longer prefixes.
    """
    q_grams = texts.octets().byteswap()
    suffixes = np.argsort(q_grams)
    # Pointers past the end of the text sort first.
    pointers = np.full(len(suffixes) + depth, -1, np.int32)

    def split_buckets(indices: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
        """Update the bucket pointers and return the indices still in non-singleton buckets."""
        pointers[suffixes[indices]] = np.maximum.accumulate(
            np.where(is_bucket_start, indices, 0)
        )
        return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    unsorted = split_buckets(np.arange(len(suffixes)), change_mask(q_grams[suffixes]))
    batch_starts = np.flatnonzero(
        change_mask(pointers[suffixes[unsorted]] // SUFFIXES_PER_BATCH)
    )
    for start, end in pairwise([*batch_starts, len(unsorted)]):
        indices, offset = unsorted[start:end], Q_GRAM
        while len(indices) and offset < depth:
            positions = suffixes[indices]
            keys = (pointers[positions].astype(np.int64) << 32) + pointers[
                positions + offset
            ]
            order = np.argsort(keys)
            suffixes[indices] = positions[order]
            indices, offset = (
                split_buckets(indices, change_mask(keys[order])),
                offset + Q_GRAM,
            )
    return suffixes


def _assign_prefix_ids(texts: Texts, firsts: np.ndarray, length: int) -> np.ndarray:
    """Assign ids to the suffixes at ``firsts`` by prefix. Sorting makes equal prefixes adjacent."""
    position_to_index = np.full(len(texts.data), -1, np.int32)
    position_to_index[firsts] = np.arange(len(firsts))
    order = position_to_index[build_suffix_array(texts, length)]
    order = order[order >= 0]
    prefixes = np.ndarray(
        len(texts.data) - length + 1, f"S{length}", texts.data, strides=1
    )
    prefix_ids = np.empty(len(firsts), np.int64)
    prefix_ids[order] = np.cumsum(change_mask(prefixes[firsts[order]])) - 1
    return prefix_ids


def _remove_byte_spans(
    doc_ids: np.ndarray, texts: Texts, repeated: np.ndarray
) -> pa.Table:
    starts, ends = find_runs(repeated, texts.offsets)
    deduped_texts = texts.without(starts, ends)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(texts.offsets),
            "n_removed": np.diff(texts.offsets - deduped_texts.offsets),
            "spans": group_spans_by_row(starts, ends, texts.offsets),
            "kept": deduped_texts.to_arrow(),
        }
    )
