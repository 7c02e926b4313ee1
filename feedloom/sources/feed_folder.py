"""Read delimited feeds of any size from a folder, using multiple tasks per file.

Because fields may contain line breaks, a task that starts mid-file cannot tell whether it is inside
quotes. The first pass therefore scans each byte range under both quote states. A window over the
results (one small row per range) resolves the actual state, which gives the offset and record
number of each range's first record. The second pass reads only complete records.
See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    when,
    zeroifnull,
)

from feedloom.operators.tasks import flat_map_rows, repartition_for_parallelism
from feedloom.sources.delimited import read_first_record, read_parts, record_pattern
from feedloom.sources.encodings import (
    SAMPLE_BYTES,
    detect_feed_encodings,
    normalize_encoding_name,
)
from feedloom.sources.files import (
    RANGE_BYTES,
    split_into_byte_ranges,
    list_files,
    read_bytes,
    read_ranges,
)
from feedloom.sources.layouts import PIPE_LAYOUT, SEMICOLON_LAYOUT, FeedLayout

_CODE_UNITS = {"UTF-16LE": "<u2", "UTF-16BE": ">u2"}
_LOOKAHEAD_BYTES = 64 * 1024

_SCAN_RESULT_SCHEMA = "struct<first_record long, records long, ends_quoted boolean>"


def read_semicolon_feed(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read raw records from the first supplier's semicolon-delimited file or folder."""
    return read_feed_files(list_files(spark, [path]), SEMICOLON_LAYOUT, encoding)


def read_pipe_feed(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read raw records from the second supplier's pipe-delimited file or folder."""
    return read_feed_files(list_files(spark, [path]), PIPE_LAYOUT, encoding)


def read_feed_files(
    listing_df: DataFrame,
    layout: FeedLayout,
    encoding: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read numbered raw records from listed files, detecting each file's encoding unless given."""
    if range_bytes < 4 or range_bytes % 2:
        raise ValueError("range_bytes must be even and at least 4")
    files_df = detect_feed_encodings(
        _with_leading_bytes(listing_df.where(col("size_bytes") > 0))
    )
    if encoding:
        files_df = files_df.withColumn(
            "encoding", lit(normalize_encoding_name(encoding))
        )
    scans_df = flat_map_rows(
        repartition_for_parallelism(
            split_into_byte_ranges(files_df.drop("file_bytes"), range_bytes),
            "file_id",
            "start",
        ),
        partial(_scan_both_quote_states, layout.separator),
        inputs=["file_path", "encoding", "size_bytes", "bom_bytes", "start", "end"],
        adds=f"if_outside {_SCAN_RESULT_SCHEMA}, if_quoted {_SCAN_RESULT_SCHEMA}",
    )
    return read_parts(
        read_ranges(_resolve_record_boundaries(scans_df), "part_bytes"), layout
    )


def read_header(listing_df: DataFrame, separator: str) -> list[str]:
    """Return the first record of the first non-empty file in the listing."""
    first_file_df = listing_df.where(col("size_bytes") > 0).orderBy("file_id").limit(1)
    if not (file := first_file_df.first()):
        raise FileNotFoundError("There is no file with a header to read")
    n_bytes = SAMPLE_BYTES + 1
    while True:
        record = read_first_record(
            _with_leading_bytes(first_file_df, n_bytes), separator
        ).first()
        if record.has_end or n_bytes >= file.size_bytes:
            return record.fields
        n_bytes *= 4


def _with_leading_bytes(
    listing_df: DataFrame, n_bytes: int = SAMPLE_BYTES + 1
) -> DataFrame:
    """Add the first ``n_bytes`` of each file as ``file_bytes``.

    The default reads one extra byte to detect whether the file extends past the sample.
    """
    ranges_df = listing_df.withColumns({"start": lit(0), "end": lit(n_bytes)})
    return read_ranges(ranges_df, "file_bytes")


def _resolve_record_boundaries(scans_df: DataFrame) -> DataFrame:
    """Select the scan matching each range's quote state and align ranges to record boundaries.

    A range either preserves the quote state, flips it, or resets it to a value independent of its
    initial state. The current state is therefore the last reset value plus later flips, modulo 2.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    from_outside = col("if_outside.ends_quoted")
    from_quoted = col("if_quoted.ends_quoted")
    reset_state = when(
        from_outside == from_quoted, from_outside.cast("int") - col("flips")
    )
    state = zeroifnull(last(reset_state, ignorenulls=True).over(file_window)) + col(
        "flips"
    )
    starts_quoted = lag("ends_quoted", default=False).over(file_window)
    selected_scan = when(starts_quoted, col("if_quoted")).otherwise(col("if_outside"))
    first_offset = col("reading.first_record")
    record_count = col("reading.records")
    return (
        scans_df.withColumn(
            "flips", count_if(from_outside & ~from_quoted).over(file_window)
        )
        .withColumn("ends_quoted", state % 2 == 1)
        .withColumn("reading", selected_scan)
        .where(first_offset.isNotNull())
        .select(
            "file_id",
            "listing_no",
            "file_path",
            "encoding",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
            coalesce(lead(first_offset).over(file_window), "size_bytes").alias("end"),
            first_offset,
        )
        .withColumnRenamed("first_record", "start")
    )


@dataclass(frozen=True)
class _TextFile:
    """File reader that maps each code unit to one byte, enough to locate quotes and line breaks."""

    path: str
    size: int
    unit: np.dtype

    def read(self, start: int, end: int) -> bytes:
        content = read_bytes(self.path, start, end)
        content += b"\xff" * (len(content) % self.unit.itemsize)
        return np.minimum(np.frombuffer(content, self.unit), 255).astype("u1").tobytes()

    def line_start(self, offset: int) -> int:
        """Return the first position from ``offset`` that follows a line feed, or the file size."""
        width = self.unit.itemsize
        for start in range(offset - width, self.size, _LOOKAHEAD_BYTES):
            line_feed = self.read(start, start + _LOOKAHEAD_BYTES).find(b"\n")
            if line_feed >= 0:
                return start + (line_feed + 1) * width
        return self.size


def _scan_both_quote_states(
    separator: str,
    path: str,
    encoding: str,
    size: int,
    bom_bytes: int,
    start: int,
    end: int,
) -> Iterator[tuple]:
    """Scan the lines that start in a range under both initial states: unquoted and quoted.

    The scan is skipped if the range covers the entire file, since no later range depends on it.
    """
    if end - start == size:
        yield (bom_bytes, 0, False), None
        return
    file = _TextFile(path, size, np.dtype(_CODE_UNITS.get(encoding, "u1")))
    scan_start = file.line_start(start) if start else bom_bytes
    lines = file.read(scan_start, file.line_start(end))
    pattern = re.compile(record_pattern(separator).encode())

    def scan(opening_quote: bytes) -> tuple:
        # The appended line feed is captured as part of a record only if a quote is still open.
        text = opening_quote + lines + b"\n"
        spans = [match.span(1) for match in pattern.finditer(text)]
        ends_quoted = bool(spans) and spans[-1][1] == len(text)
        range_spans = spans[1:] if opening_quote else spans
        offset = (
            scan_start + (range_spans[0][0] - len(opening_quote)) * file.unit.itemsize
            if range_spans
            else None
        )
        return offset, len(range_spans), ends_quoted

    yield scan(b""), scan(b'"')
