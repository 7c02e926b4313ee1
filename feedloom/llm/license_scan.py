"""Detect license texts and notices in documents.

Templates are indexed by their winnowed fingerprints; see Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting" (2003). Every n-gram of a document is
looked up, so a shared run of ``NGRAM_WORDS + WINNOW_WIDTH - 1`` words always produces a hit. Where
enough hits fall on nearby diagonals, the template is matched to the text by banded alignment. The
scan runs in a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer
from pyspark.sql.pandas.types import from_arrow_schema

from feedloom.llm.alignment import align, find_seed_bands
from feedloom.llm.arrays import change_mask, expand_ranges, positions_to_rows
from feedloom.llm.columns import doc_id, text_or_empty
from feedloom.llm.license_templates import Template, standard_templates
from feedloom.llm.texts import Texts, Words, iter_text_slices

NGRAM_WORDS = 3
WINNOW_WIDTH = 4

# Short notices need all their fingerprints, so the window grows by one per this many n-grams.
NGRAMS_PER_WIDTH = 8

# Minimum fraction of a template's fingerprints that a candidate must contain.
MIN_FINGERPRINT_SHARE = 0.2

# Maximum offset in words, in either direction, between an alignment and its fingerprint hits.
MAX_DRIFT = 64

# The templates are serialized with every task. Exceeding this total size is an error.
MAX_TEMPLATE_CHARS = 16 * 1024 * 1024

PREFILTER_SLOTS = 1 << 18

MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "kind": pa.string(),
        "coverage": pa.float64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
    }
)
SCAN_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return one row per license match, or one row with null match columns if a document has none.

    The columns are ``doc_id``, ``license_id``, ``kind``, ``coverage`` (the fraction of template
    words matched), and ``span_start`` and ``span_end`` (a half-open range in code points). Case,
    punctuation and comment markers are ignored. When matches overlap, the highest-scoring one is
    reported, with ties going to the earlier template. A match must cover ``min_coverage`` of the
    template or of its opening, so a truncated license is still detected, with low coverage.

    Null text is treated as empty, and texts are never truncated. Rows with a null id and duplicate
    rows are scanned normally. Empty input produces empty output.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield pa.record_batch(
                [batch["doc_id"], index.matches(Words.plain(texts))], SCAN_RESULT_SCHEMA
            )

    texts = documents.select(doc_id(), text_or_empty())
    scanned = texts.mapInArrow(scan, from_arrow_schema(SCAN_RESULT_SCHEMA))
    return scanned.select("doc_id", inline_outer("matches"))


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each sliding window's minimum, capping ``width`` at the input size."""
    windows = sliding_window_view(hashes, min(width, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"The templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
            )
        self.templates = list(templates)
        self.min_coverage = min_coverage
        self.patterns = []
        self.key_words = []
        self.min_hits = []
        postings = []
        self.opening_words = []
        for template_idx, template in enumerate(templates):
            words = _tokenize(template.text)
            ngrams = words.grams(NGRAM_WORDS)
            opening = _tokenize(template.opening or template.text).hashes
            if len(opening) < NGRAM_WORDS:
                raise ValueError(f"A template of {template.license_id} is too short")
            if not np.array_equal(opening, words.hashes[: len(opening)]):
                raise ValueError(
                    f"A template of {template.license_id} lacks its opening"
                )
            opening_positions = _select_fingerprint_positions(
                ngrams[: len(opening) - NGRAM_WORDS + 1]
            )
            positions = np.union1d(
                opening_positions, _select_fingerprint_positions(ngrams)
            )
            postings.append(
                (ngrams[positions], np.full(len(positions), template_idx), positions)
            )
            self.patterns.append(words.hashes)
            self.key_words.append(set(_tokenize(template.key_words).hashes.tolist()))
            self.min_hits.append(
                math.ceil(MIN_FINGERPRINT_SHARE * len(opening_positions))
            )
            self.opening_words.append(len(opening))
        columns = [np.concatenate(column) for column in zip(*postings)]
        self.fingerprints, self.owners, self.places = (
            c[np.argsort(columns[0])] for c in columns
        )
        self.sieve = np.zeros(PREFILTER_SLOTS, bool)
        self.sieve[self.fingerprints % PREFILTER_SLOTS] = True

    def matches(self, words: Words) -> list[list[tuple]]:
        """Return the non-overlapping matches for each text, ordered by position."""
        matches_by_row = [[] for _ in range(len(words.texts))]
        is_matched = np.zeros(len(words.starts), bool)
        for _, template_idx, row, start, end, coverage in sorted(
            self._alignments(words)
        ):
            span_matched = is_matched[words.offsets[row] :][start:end]
            if not span_matched.any():
                span_matched[:] = True
                license_id, kind, *_ = self.templates[template_idx]
                span = words.character_span(row, start, end)
                matches_by_row[row].append((license_id, kind, coverage, *span))
        return [
            sorted(matches, key=lambda match: match[-1]) for matches in matches_by_row
        ]

    def _alignments(self, words: Words) -> Iterator[tuple]:
        """Yield alignments that pass the coverage and keyword checks, as tuples that sort best first."""
        for row, template_idx, diagonals in self._candidates(words):
            pattern = self.patterns[template_idx]
            opening_words = self.opening_words[template_idx]
            text = words.of_text(row)
            drift = min(len(pattern) // 3, MAX_DRIFT)
            for low, high in find_seed_bands(
                diagonals, self.min_hits[template_idx], drift
            ):
                pending_ranges = [(0, len(text))]
                while pending_ranges:
                    start, end = pending_ranges.pop()
                    score, pattern_indices, text_indices = align(
                        pattern, text[start:end], low - start, high - start
                    )
                    if not score:
                        continue
                    coverage = len(pattern_indices) / len(pattern)
                    opening_coverage = (
                        np.count_nonzero(pattern_indices < opening_words)
                        / opening_words
                    )
                    has_key_words = self.key_words[template_idx].issubset(
                        pattern[pattern_indices].tolist()
                    )
                    match_start = start + text_indices[0]
                    match_end = start + text_indices[-1] + 1
                    if (
                        max(coverage, opening_coverage) >= self.min_coverage
                        and has_key_words
                    ):
                        yield -score, template_idx, row, match_start, match_end, coverage
                    # A band that fits the full template may also contain an opening on either side.
                    if (
                        len(pattern) > opening_words
                        and score >= self.min_coverage * opening_words
                    ):
                        pending_ranges += [(start, match_start), (match_end, end)]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(row, template index, hit diagonals)`` for pairs with enough fingerprint hits."""
        ngrams = words.grams(NGRAM_WORDS)
        positions = np.flatnonzero(self.sieve[ngrams % PREFILTER_SLOTS])
        starts = np.searchsorted(self.fingerprints, ngrams[positions])
        counts = (
            np.searchsorted(self.fingerprints, ngrams[positions], side="right") - starts
        )
        positions = np.repeat(positions, counts)
        postings = expand_ranges(starts, counts)
        rows = positions_to_rows(words.offsets, positions)
        diagonals = positions - words.offsets[rows] - self.places[postings]
        pair_keys = rows * len(self.templates) + self.owners[postings]
        order = np.argsort(pair_keys)
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(pair_keys[order])), len(order)]
        ):
            row, template_idx = divmod(
                int(pair_keys[order[start]]), len(self.templates)
            )
            if end - start >= self.min_hits[template_idx]:
                yield row, template_idx, diagonals[order[start:end]]


def _select_fingerprint_positions(ngrams: np.ndarray) -> np.ndarray:
    return winnow(ngrams, min(1 + len(ngrams) // NGRAMS_PER_WIDTH, WINNOW_WIDTH))


def _tokenize(text: str) -> Words:
    return Words.plain(Texts.of(pa.array([text])))
