"""Byte- and word-level array views of a task's texts, with n-gram hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    combine_hashes,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
)

# Hash texts in slices of roughly this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 128 * 1024

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts stored in one contiguous buffer and tokenized as bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def take(self, indices: np.ndarray) -> Self:
        return self.of(self.to_arrow().take(indices))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract each byte range as a separate text. Ranges may overlap."""
        views = pa.LargeListViewArray.from_arrays(
            starts, ends - starts, pa.array(self.data)
        )
        return Texts(views.flatten().to_numpy(), lengths_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        keep_mask = ~spans_to_mask(starts, ends, len(self.data))
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def slices(self) -> Iterator[tuple[int, Self]]:
        """Yield ``(start_row, texts)`` slices of about ``SLICE_BYTES``, never splitting a text."""
        start_rows = np.flatnonzero(
            change_mask(
                lengths_to_offsets(np.diff(self.offsets) + 8)[:-1] // SLICE_BYTES
            )
        )
        for start, stop in pairwise([0, *start_rows[1:], len(self)]):
            offsets = self.offsets[start : stop + 1]
            yield start, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lower_ascii(self) -> Self:
        is_upper = (self.data - ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 at each byte offset, zero-padding the buffer's end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)

    def grams(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` bytes, including those that cross text boundaries."""
        hashes = mix64(self.octets() & LOW_BYTE_MASKS[min(size, 8)])
        chunk_offsets = [*range(0, size - 8, 8), max(size - 8, 0)]
        return combine_hashes(hashes, chunk_offsets)[
            : max(len(self.data) - size + 1, 0)
        ]

    def byte_spans(
        self, token_starts: np.ndarray, token_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return token_starts, token_stops


@dataclass(frozen=True)
class Words:
    """Word tokens stored as byte ranges into ``texts``. ``offsets`` is measured in words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Texts) -> Self:
        """Tokenize on ASCII whitespace: space, and tab through carriage return."""
        word_mask = (texts.data != 0x20) & ((texts.data - 0x09) > 4)
        return cls(texts, *find_runs(word_mask, texts.offsets))

    @classmethod
    def plain(cls, texts: Texts) -> Self:
        """Tokenize into lowercase words without punctuation, preserving character positions."""
        texts = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.string())))
        data = texts.data
        word_mask = ((data - ord("a")) < 26) | ((data - ord("0")) < 10) | (data >= 0x80)
        # In UTF-8, Latin-1 symbols start with C2; general and CJK punctuation with E2 80 and E3 80.
        symbol_idx = np.flatnonzero(data == 0xC2)
        punct_idx = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
        word_mask[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        return cls(texts, *find_runs(word_mask, texts.offsets))

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        octets = self.texts.octets()
        lengths = self.ends - self.starts
        hashes = mix64(octets[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * expand_ranges(np.ones_like(long_words), extra_chunks)
        chunks = (
            octets[self.starts[word_idx] + chunk_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return mix64(hashes + GOLDEN_GAMMA * lengths.view(np.uint64))

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self.texts.data[
            spans_to_mask(self.starts, self.ends, len(self.texts.data))
        ]
        return Texts(word_bytes, lengths_to_offsets(self.ends - self.starts)).to_arrow()

    def grams(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        return combine_hashes(self.hashes, range(size))

    def byte_spans(
        self, token_starts: np.ndarray, token_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[token_starts], self.ends[token_stops - 1]

    def of_text(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at index ``row``."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def character_span(
        self, row: int, token_start: int, token_stop: int
    ) -> tuple[int, int]:
        """Convert a word range in one text to start and end code point offsets in that text."""
        span = self.byte_spans(
            self.offsets[row] + token_start, self.offsets[row] + token_stop
        )
        byte_offsets = np.array([self.texts.offsets[row], *span])
        text_start, start, end = byte_offsets - np.searchsorted(
            self._continuation_bytes, byte_offsets
        )
        return int(start - text_start), int(end - text_start)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.texts.data & 0xC0) == 0x80)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split record batches into slices and yield each with a view of its ``text`` column."""
    for batch in batches:
        for start_row, texts in Texts.of(batch["text"]).slices():
            yield batch.slice(start_row, len(texts)), texts
