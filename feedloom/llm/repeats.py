"""Find every text window that also occurs earlier in a corpus.

A window's *minimiser* is the smallest hash among its shorter n-grams, so equal windows have equal
minimisers. Consecutive windows sharing a minimiser form a *piece* (a super-k-mer), which is shuffled
as one string to the minimiser's bucket. Windows are then compared by content; hashes are used only
for partitioning. Three optimisations reduce bucket size and skew:

- A piece with a unique minimiser is not shuffled.
- Pieces are deduplicated within each block: only the earliest is shuffled, and the others are marked
  as duplicates in full. A two-stage shuffle repeats this across the blocks that each relay serves.
- Pieces with a hot minimiser are split into single windows, each partitioned by its own hash.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.arrays import (
    change_mask,
    spans_to_mask,
    merge_spans,
    mix64,
    lengths_to_offsets,
    positions_to_rows,
    find_runs,
    sliding_minimum,
    window_starts,
)
from feedloom.llm.blocks import KeyFrequencyCounter, assign_block, count_blocks
from feedloom.llm.columns import doc_id, text_bytes
from feedloom.llm.parcels import Parcels, Records, TwoStageShuffle
from feedloom.llm.texts import Texts, Words

HOT_PIECES = 1 << 16
BUCKETS_PER_BLOCK = 2

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Positions are byte offsets within the block. `settled` marks a known duplicate, sent without text.
PIECE_SHUFFLE = Parcels(
    doc_id=np.int64, start=np.int32, length=np.int32, settled=np.bool_, text=Texts
)
SPAN_SHUFFLE = Parcels(start=np.int32, length=np.int32)


@dataclass(frozen=True)
class Pieces:
    """Document substrings. ``places`` packs the block id (upper 32 bits) and the byte offset."""

    doc_ids: np.ndarray
    places: np.ndarray
    texts: Texts

    def where(self, mask: np.ndarray) -> "Pieces":
        rows = np.flatnonzero(mask)
        return Pieces(self.doc_ids[rows], self.places[rows], self.texts.take(rows))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map byte positions in ``texts`` to document ids and encoded positions."""
        rows = positions_to_rows(self.texts.offsets, positions)
        return (
            self.doc_ids[rows],
            self.places[rows] + positions - self.texts.offsets[rows],
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Pieces":
        return Pieces(*self.locate(starts), self.texts.cut(starts, ends))

    def spans(self) -> np.ndarray:
        """Return the encoded start and end positions of the pieces as a two-row array."""
        return np.stack([self.places, self.places + np.diff(self.texts.offsets)])


@dataclass(frozen=True)
class RepeatSearch:
    """Configurable search for duplicate windows.

    ``tokens`` splits texts into bytes or words, the unit of ``window`` and ``minimiser``.
    ``classify(tokens, firsts, window)`` assigns ids to the windows starting at ``firsts``; two
    windows share an id if and only if they are equal. A window is earlier than another if its
    document has a smaller id or, with ``within_documents``, it starts earlier in the same document.
    """

    tokens: Callable[[Texts], Texts | Words]
    classify: Callable[[Texts | Words, np.ndarray, int], np.ndarray]
    window: int
    minimiser: int
    within_documents: bool
    block_bytes: int
    hot_pieces: int

    def __post_init__(self):
        if not 1 <= self.minimiser <= self.window:
            raise ValueError(
                "A window needs at least one token, and room for its minimiser"
            )

    def apply(
        self,
        documents: DataFrame,
        build_output: Callable[[np.ndarray, Texts, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``build_output`` with each block's document ids, texts and duplicate byte mask."""
        texts_df = documents.select(doc_id(), text_bytes()).dropna(subset="doc_id")
        n_blocks = count_blocks(texts_df, self.block_bytes)
        blocks_df = texts_df.select("*", assign_block(n_blocks, "doc_id"))
        counter = KeyFrequencyCounter(n_blocks)
        piece_shuffle, span_shuffle = (
            shuffle.among(n_blocks * BUCKETS_PER_BLOCK)
            for shuffle in (PIECE_SHUFFLE, SPAN_SHUFFLE)
        )

        def partition_pieces(block: pa.Table, frequencies: pa.Table) -> pa.Table:
            return self._send(block, frequencies, counter, piece_shuffle)

        def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
            starts, ends = self._judge(piece_shuffle.unpack(bucket))
            bucket_id = bucket["target"][0].as_py()
            return span_shuffle.pack(
                bucket_id, starts >> 32, start=starts & 0xFFFFFFFF, length=ends - starts
            )

        def remove_duplicates(block: pa.Table, packed_spans: pa.Table) -> pa.Table:
            docs = _read_sorted_documents(block)
            spans = span_shuffle.unpack(packed_spans)
            duplicate_spans = merge_spans(
                spans["start"], spans["start"] + spans["length"]
            )
            return build_output(
                docs.doc_ids,
                docs.texts,
                spans_to_mask(*duplicate_spans, len(docs.texts.data)),
            )

        by_block = blocks_df.groupBy("block")
        frequencies = counter.take(blocks_df, self._rival_keys)
        pieces_df = by_block.cogroup(frequencies).applyInArrow(
            partition_pieces, piece_shuffle.schema
        )
        spans_df = piece_shuffle.deliver(pieces_df, self._settle_copies).applyInArrow(
            find_duplicate_spans, span_shuffle.schema
        )
        return by_block.cogroup(span_shuffle.deliver(spans_df)).applyInArrow(
            remove_duplicates, schema
        )

    def _runs(self, texts: Texts, minimiser_length: int) -> list[np.ndarray]:
        """Return the key and byte range of each run of windows that share a minimiser."""
        runs = []
        for first_row, batch in texts.slices():
            tokens = self.tokens(batch)
            base_offset = texts.offsets[first_row]
            ngram_hashes = tokens.grams(minimiser_length)
            minimisers = sliding_minimum(
                ngram_hashes, self.window - minimiser_length + 1
            )
            is_run_start = change_mask(minimisers)
            if self.within_documents:
                # Use one run per minimiser occurrence so duplicates inside a run are not missed.
                is_run_start[1:] |= (minimisers == ngram_hashes[: len(minimisers)])[:-1]
            text_starts = tokens.offsets[:-1]
            ends = tokens.offsets[1:]
            is_full_window = spans_to_mask(
                text_starts,
                np.maximum(ends - self.window + 1, text_starts),
                tokens.offsets[-1],
            )
            run_starts, run_ends = find_runs(
                is_full_window, np.append(np.flatnonzero(is_run_start), text_starts)
            )
            starts, ends = tokens.byte_spans(run_starts, run_ends + self.window - 1)
            runs.append(
                (
                    mix64(minimisers[run_starts]),
                    base_offset + starts,
                    base_offset + ends,
                )
            )
        return [np.concatenate(column) for column in zip(*runs)]

    def _rival_keys(self, block: pa.Table) -> np.ndarray:
        """Return each piece's key, deduplicated per document unless ``within_documents`` is set."""
        texts = _read_sorted_documents(block).texts
        keys, starts, _ = self._runs(texts, self.minimiser)
        if self.within_documents:
            return keys
        order = np.argsort(keys, kind="stable")
        return keys[order][
            change_mask(keys[order])
            | change_mask(positions_to_rows(texts.offsets, starts)[order])
        ]

    def _send(
        self,
        block: pa.Table,
        frequencies: pa.Table,
        counter: KeyFrequencyCounter,
        piece_shuffle: Parcels | TwoStageShuffle,
    ) -> pa.Table:
        """Partition a block's candidate duplicate pieces into buckets."""
        block_id = block["block"][0].as_py()
        docs = _read_sorted_documents(block)
        keys, starts, ends = self._runs(docs.texts, self.minimiser)
        magnitudes = counter.magnitudes(keys, frequencies)
        is_candidate = magnitudes > 1
        keys, pieces = keys[is_candidate], docs.cut(
            starts[is_candidate], ends[is_candidate]
        )
        is_hot = magnitudes[is_candidate] >= self.hot_pieces.bit_length()
        is_duplicate = self._copies(pieces)

        hot_key_pieces = pieces.where(is_hot & ~is_duplicate)
        window_keys, starts, ends = self._runs(hot_key_pieces.texts, self.window)
        windows = hot_key_pieces.cut(starts, ends)
        is_duplicate_window = self._copies(windows)

        def pack(
            keys: np.ndarray, pieces: Pieces, lengths: np.ndarray | None = None
        ) -> pa.Table:
            return piece_shuffle.pack(
                block_id,
                keys % (counter.n_buckets * BUCKETS_PER_BLOCK),
                doc_id=pieces.doc_ids,
                start=pieces.places,
                length=np.diff(pieces.texts.offsets) if lengths is None else lengths,
                settled=np.full(len(keys), lengths is not None),
                text=pieces.texts,
            )

        duplicate_spans = np.hstack(
            [pieces.spans()[:, is_duplicate], windows.spans()[:, is_duplicate_window]]
        )
        starts, ends = merge_spans(*duplicate_spans)
        is_regular = ~is_hot & ~is_duplicate
        packed_tables = [
            pack(keys[is_regular], pieces.where(is_regular)),
            pack(
                window_keys[~is_duplicate_window], windows.where(~is_duplicate_window)
            ),
            pack(
                np.full(len(starts), block_id), docs.cut(starts, starts), ends - starts
            ),
        ]
        return pa.concat_tables(packed_tables)

    def _settle_copies(
        self, targets: np.ndarray, records: Records
    ) -> tuple[np.ndarray, Records]:
        """Mark duplicate pieces, drop their text and repartition them by origin block."""
        texts = records["text"]
        is_duplicate = self._copies(
            Pieces(records["doc_id"], _encode_positions(records), texts)
        )
        is_known_duplicate = records["settled"] | is_duplicate
        starts = texts.offsets[:-1]
        texts = texts.cut(
            starts, np.where(is_known_duplicate, starts, texts.offsets[1:])
        )
        targets = np.where(is_known_duplicate, records["origin"], targets)
        return targets, records | {"settled": is_known_duplicate, "text": texts}

    def _judge(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded start and end positions of the duplicate spans in a bucket."""
        positions = _encode_positions(records)
        is_known_duplicate = records["settled"]
        lengths = records["length"]
        texts = Texts(records["text"], lengths_to_offsets(lengths[~is_known_duplicate]))
        pieces = Pieces(
            records["doc_id"][~is_known_duplicate],
            positions[~is_known_duplicate],
            texts,
        )
        is_duplicate = self._copies(pieces)
        duplicate_spans = [
            np.stack([positions, positions + lengths])[:, is_known_duplicate],
            pieces.spans()[:, is_duplicate],
            self._repeated_windows(pieces.where(~is_duplicate)),
        ]
        return merge_spans(*np.hstack(duplicate_spans))

    def _repeated_windows(self, pieces: Pieces) -> np.ndarray:
        tokens = self.tokens(pieces.texts)
        start_indices = window_starts(tokens.offsets, self.window)
        if not len(start_indices):
            return np.zeros((2, 0), np.int64)
        starts, ends = tokens.byte_spans(start_indices, start_indices + self.window)
        doc_ids, positions = pieces.locate(starts)
        is_duplicate = self._later(
            self.classify(tokens, start_indices, self.window), doc_ids, positions
        )
        return np.stack([positions, positions + ends - starts])[:, is_duplicate]

    def _copies(self, pieces: Pieces) -> np.ndarray:
        """Return a mask of the pieces that duplicate an earlier piece."""
        content_ids = pieces.texts.to_arrow().dictionary_encode().indices.to_numpy()
        return self._later(content_ids, pieces.doc_ids, pieces.places)

    def _later(
        self, content_ids: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the occurrences whose content id also occurs earlier."""
        rank = doc_ids
        if self.within_documents:
            rank = (np.unique(doc_ids, return_inverse=True)[1] << 32) + (
                positions & 0xFFFFFFFF
            )
        min_rank = np.full(len(rank), np.iinfo(np.int64).max)
        np.minimum.at(min_rank, content_ids, rank)
        return rank > min_rank[content_ids]


def group_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans by row, with positions relative to the start of the row."""
    row_starts = offsets[positions_to_rows(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _encode_positions(records: Records) -> np.ndarray:
    return (records["origin"].astype(np.int64) << 32) + records["start"]


def _read_sorted_documents(block: pa.Table) -> Pieces:
    """Return a block's documents in a deterministic order, deduplicated by id."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.filter(change_mask(block["doc_id"].to_numpy()))
    texts = Texts.of(block["text"])
    return Pieces(block["doc_id"].to_numpy(), texts.offsets[:-1], texts)
