"""Word-level exact substring deduplication using super-k-mer partitioning.

The partitioning (see ``repeats``) follows k-mer counters, with words instead of bases; see
Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    positions_to_rows,
    find_runs,
)
from feedloom.llm.blocks import BLOCK_BYTES
from feedloom.llm.repeats import (
    HOT_PIECES,
    SPANS_TYPE,
    RepeatSearch,
    group_spans_by_row,
)
from feedloom.llm.texts import Texts, Words


def remove_repeated_words(
    documents: DataFrame,
    window_words: int = 20,
    block_bytes: int = BLOCK_BYTES,
    hot_pieces: int = HOT_PIECES,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Words are compared
    exactly, ignoring whitespace, and windows are matched against the original input. Returns
    ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as half-open ranges of
    word indices, and the remaining ``text``. Whitespace after a removed word is also removed.
    ``block_bytes`` and ``hot_pieces`` affect the execution plan but not the result.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the lexicographically greatest text. Empty input produces
    empty output.
    """
    search = RepeatSearch(
        tokens=Words.between_spaces,
        classify=_assign_window_ids,
        window=window_words,
        minimiser=max(window_words // 4, 1),
        within_documents=True,
        block_bytes=block_bytes,
        hot_pieces=hot_pieces,
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    deduped_df = search.apply(documents, _remove_word_spans, schema)
    return deduped_df.withColumn("text", col("text").cast("string"))


def _assign_window_ids(words: Words, firsts: np.ndarray, length: int) -> np.ndarray:
    """Assign ids to a bucket's windows by sorting them as strings of dictionary-encoded words."""
    codes = words.to_arrow().dictionary_encode().indices.to_numpy()
    width = codes.itemsize
    windows = np.ndarray(
        len(codes) - length + 1, f"S{length * width}", codes, strides=width
    )
    windows = windows[firsts]
    order = np.argsort(windows, kind="stable")
    window_ids = np.empty(len(firsts), np.int64)
    window_ids[order] = np.cumsum(change_mask(windows[order])) - 1
    return window_ids


def _remove_word_spans(
    doc_ids: np.ndarray, texts: Texts, repeated: np.ndarray
) -> pa.Table:
    words = Words.between_spaces(texts)
    is_removed = repeated[words.starts]
    run_starts, run_ends = find_runs(is_removed, words.offsets)
    text_ends = texts.offsets[positions_to_rows(words.offsets, run_starts) + 1]
    next_word_starts = np.append(words.starts, len(texts.data))[run_ends]
    deduped_texts = texts.without(
        words.starts[run_starts], np.minimum(next_word_starts, text_ends)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
            "spans": group_spans_by_row(run_starts, run_ends, words.offsets),
            "text": deduped_texts.to_arrow(),
        }
    )
