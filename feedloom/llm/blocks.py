"""Partitioning of documents into blocks, and corpus-wide key frequency counts for each block.

Texts are shuffled into blocks once; every later step reuses that shuffle output.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from feedloom.llm.parcels import Parcels

BLOCK_BYTES = 4 * 1024 * 1024

# Per-row size on top of the text, so that large numbers of empty texts are still split into blocks.
ROW_OVERHEAD_BYTES = 32

KEY_COUNT_SHUFFLE = Parcels(fingerprint=np.uint32, tally=np.uint16)
MAGNITUDE_SHUFFLE = Parcels(magnitude=np.uint8)


def estimate_row_bytes() -> Column:
    return octet_length("text").cast("long") + ROW_OVERHEAD_BYTES


def count_blocks(df: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed to hold the ``text`` column."""
    return max(
        math.ceil((df.agg(F.sum(estimate_row_bytes())).first()[0] or 0) / block_bytes),
        1,
    )


def assign_block(n_blocks: int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(n_blocks)).cast("int").alias("block")


class KeyFrequencyCounter:
    """Computes the corpus-wide frequency of each block's keys, which are 64-bit hashes.

    A frequency is returned as a *magnitude*, the bit length of the count: 1 for a unique key.
    Counts are pre-aggregated by block, so a hot key costs one record per block. Keys are shuffled as
    32-bit fingerprints within their bucket; rare collisions can overcount, but never undercount.
    """

    def __init__(self, n_blocks: int):
        self.n_buckets = n_blocks
        self._reports = KEY_COUNT_SHUFFLE.among(n_blocks)
        self._answers = MAGNITUDE_SHUFFLE.among(n_blocks)

    def take(
        self, blocks_df: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Count keys across all blocks and return their magnitudes, grouped by destination block."""

        def count_block_keys(block: pa.Table) -> pa.Table:
            codes, counts = np.unique(
                self._codes(extract_keys(block)), return_counts=True
            )
            capped_counts = np.minimum(counts, np.iinfo(np.uint16).max)
            block_id = block["block"][0].as_py()
            return self._reports.pack(
                block_id, codes >> 32, fingerprint=codes, tally=capped_counts
            )

        def merge_counts(bucket: pa.Table) -> pa.Table:
            partial_counts = self._reports.unpack(bucket)
            key_indices = np.unique(partial_counts["fingerprint"], return_inverse=True)[
                1
            ]
            magnitude = np.frexp(np.bincount(key_indices, partial_counts["tally"]))[1][
                key_indices
            ]
            bucket_id = bucket["target"][0].as_py()
            return self._answers.pack(
                bucket_id, partial_counts["origin"], magnitude=magnitude
            )

        counts_df = blocks_df.groupBy("block").applyInArrow(
            count_block_keys, self._reports.schema
        )
        magnitudes_df = self._reports.deliver(counts_df).applyInArrow(
            merge_counts, self._answers.schema
        )
        return self._answers.deliver(magnitudes_df)

    def magnitudes(self, keys: np.ndarray, magnitude_table: pa.Table) -> np.ndarray:
        """Look up each key's magnitude. ``keys`` must be the full set counted for the block."""
        key_indices = np.unique(self._codes(keys), return_inverse=True)[1]
        return self._answers.unpack(magnitude_table)["magnitude"][key_indices]

    def _codes(self, keys: np.ndarray) -> np.ndarray:
        bucket = ((keys >> 32) * np.uint64(self.n_buckets)) >> 32
        return (bucket << 32) | (keys & 0xFFFFFFFF)
