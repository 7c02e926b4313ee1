"""Parse headerless delimited files into numbered records and fields.

Spark's CSV source is unsuitable here: it supports one encoding per scan, cannot number records,
and reads each file in a single task when multiline quoted fields are enabled.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from feedloom.operators.groups import evaluate_once
from feedloom.sources.encodings import (
    LATIN_1,
    decode_text,
    detect_feed_encodings,
    normalize_encoding_name,
)
from feedloom.sources.layouts import FeedLayout

BLOCK_BYTES = 512 * 1024

_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Regex templates that match an ASCII character in raw UTF-16 bytes.
_UTF16_CHAR_PATTERNS = {"UTF-16LE": r"(?:{}\x00)", "UTF-16BE": r"(?:\x00{})"}


def record_pattern(separator: str, char_template: str | None = None) -> str:
    """Build a regex that skips empty lines and captures one record without its line terminator.

    A quote opens only at the start of a field; an unclosed quote extends to the end of the text.
    The pattern never backtracks and behaves the same in Java and Python. Pass a ``char_template``
    from ``_UTF16_CHAR_PATTERNS`` to match undecoded UTF-16 byte pairs.
    """

    def negated_class(characters: str) -> str:
        if not char_template:
            return f"[^{characters}]"
        return rf"(?:(?!{char_template.format(f'[{characters}]')})[\s\S]{{2}})"

    escaped = re.escape(separator)
    quote, delimiter, cr, lf = map(
        (char_template or "{}").format, ('"', escaped, r"\r", r"\n")
    )
    quoted_char = negated_class('"')
    unquoted_char = negated_class(rf"{escaped}\r\n")
    quoted = rf"{quote}(?:{quoted_char}++|{quote}{quote})*+{quote}?+"
    field = rf"(?:{quoted})?+(?:{unquoted_char}++|{cr}(?!{lf}))*+"
    return rf"(?:{cr}?{lf})*+(?=[\s\S])({field}(?:{delimiter}{field})*+)"


def read_delimited(
    files_df: DataFrame,
    layout: FeedLayout,
    block_bytes: int = BLOCK_BYTES,
    encoding: str | None = None,
) -> DataFrame:
    """Parse records from the ``file_bytes`` column of landed files; see ``read_parts``.

    The encoding is detected per file unless ``encoding`` is specified.
    """
    parts_df = detect_feed_encodings(files_df).select(
        "file_id",
        "listing_no",
        (
            lit(normalize_encoding_name(encoding)).alias("encoding")
            if encoding
            else "encoding"
        ),
        lit(0).cast("long").alias("records_before"),
        _strip_byte_order_mark().alias("part_bytes"),
    )
    return read_parts(parts_df, layout, block_bytes)


def read_first_record(files_df: DataFrame, separator: str) -> DataFrame:
    """Return the ``fields`` of the first record in each file's ``file_bytes``.

    ``has_end`` indicates whether the record is followed by a line terminator.
    """
    text = decode_text(_strip_byte_order_mark(), col("encoding")).alias("text")
    record = regexp_extract("text", record_pattern(separator), 1).alias("record")
    is_terminated = (
        col("text").rlike(rf"\A{record_pattern(separator)}\r?\n").alias("has_end")
    )
    fields = _split_fields(col("record"), separator).alias("fields")
    records_df = (
        detect_feed_encodings(files_df).select(text).select(record, is_terminated)
    )
    return records_df.select(fields, "has_end")


def read_parts(
    parts_df: DataFrame, layout: FeedLayout, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per record, with raw string fields and a 1-based ``record_no`` per file.

    A part is a contiguous sequence of complete records. Its task only splits the bytes into blocks
    at record boundaries. Decoding, parsing and cleaning are distributed across the cluster.
    """
    parts_df = evaluate_once(parts_df, read_as=col("encoding"))
    # Wrap the bytes in an array to fetch them once; a column reference is fetched for every block.
    nested_blocks = transform(
        array("part_bytes"),
        lambda content: _split_into_blocks(
            content, col("read_as"), layout.separator, block_bytes
        ),
    )
    block_start = (col("records_before") + col("skipped")).alias("block_start")
    blocks_df = parts_df.select("*", inline(nested_blocks[0])).select(
        "file_id", "listing_no", "read_as", block_start, "block"
    )
    text = decode_text(col("block"), col("read_as"))
    matches = regexp_extract_all(text, lit(record_pattern(layout.separator)), 1)
    records_df = blocks_df.repartition("file_id", "block_start").select(
        "file_id",
        "listing_no",
        "block_start",
        posexplode(matches).alias("index", "record"),
    )
    return records_df.select(
        "file_id",
        (col("block_start") + col("index") + 1).alias("record_no"),
        "listing_no",
        _split_fields(col("record"), layout.separator).alias("fields"),
    ).select(
        "file_id",
        "record_no",
        "listing_no",
        *(get("fields", index).alias(name) for index, name in enumerate(layout.fields)),
    )


def _split_into_blocks(
    content: Column, encoding: Column, separator: str, block_bytes: int
) -> Column:
    """Split raw bytes into record-aligned blocks, with ``skipped`` counting the preceding records.

    Each byte range is scanned for its last record boundary, where the next scan resumes. A record
    that extends past its range is rescanned only once twice as many bytes are available.
    """

    def terminated_record_pattern(char_template: str | None) -> str:
        cr, lf = map((char_template or "{}").format, (r"\r", r"\n"))
        return rf"\G{record_pattern(separator, char_template)}{cr}?{lf}"

    pattern = lit(terminated_record_pattern(None))
    for name, char_template in _UTF16_CHAR_PATTERNS.items():
        pattern = when(
            encoding == name, terminated_record_pattern(char_template)
        ).otherwise(pattern)

    def make_boundary(
        start: Column, records_before: Column, pending_bytes: Column
    ) -> Column:
        fields = {
            "start": start,
            "skipped": records_before,
            "unfinished": pending_bytes,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan_range(boundaries: Column, end: Column) -> Column:
        last = element_at(boundaries, -1)
        scan_bytes = end - last.start

        def boundary_after(records: Column) -> Column:
            length = F.length(array_join(records, ""))
            return make_boundary(
                last.start + length, last.skipped + F.size(records), scan_bytes - length
            )

        text = decode(substring(content, last.start + 1, scan_bytes), LATIN_1)
        next_boundary = transform(
            array(regexp_extract_all(text, pattern, 0)), boundary_after
        )
        should_scan = scan_bytes - last.unfinished >= greatest(last.unfinished, lit(1))
        return when(should_scan, concat(boundaries, next_boundary)).otherwise(
            boundaries
        )

    def slice_blocks(boundaries: Column) -> Column:
        def make_block(boundary: Column, end: Column) -> Column:
            block = substring(
                content, boundary.start + 1, coalesce(end, size) - boundary.start
            )
            return struct(boundary.skipped.alias("skipped"), block.alias("block"))

        return zip_with(
            boundaries, F.slice(boundaries.start, 2, F.size(boundaries)), make_block
        )

    size = F.length(content)
    range_ends = sequence(lit(0), greatest(size - 1, lit(0)), lit(block_bytes))
    return aggregate(
        range_ends, array(make_boundary(*[lit(0)] * 3)), scan_range, slice_blocks
    )


def _strip_byte_order_mark() -> Column:
    return substring("file_bytes", col("bom_bytes") + 1, F.length("file_bytes"))


def _split_fields(record: Column, separator: str) -> Column:
    escaped = re.escape(separator)
    field = rf'\G((?:"{_QUOTED_TEXT}")?+[^{escaped}]*+){escaped}'
    quoted_fields = regexp_extract_all(concat(record, lit(separator)), lit(field), 1)
    unquoted_fields = transform(quoted_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, escaped))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
