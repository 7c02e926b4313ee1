"""Detect the encoding of supplier files and decode them without failing on invalid bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    is_valid_utf8,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    unhex,
    when,
)

SAMPLE_BYTES = 100_000

BYTE_ORDER_MARKS = {
    "UTF-8": b"\xef\xbb\xbf",
    "UTF-16LE": b"\xff\xfe",
    "UTF-16BE": b"\xfe\xff",
}
LATIN_1 = "ISO-8859-1"
WINDOWS_1252 = "windows-1252"

# The only bytes in which windows-1252 differs from ISO-8859-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))

# Hex pattern for a valid UTF-8 sequence prefix that is missing at least its last byte.
_TRUNCATED_UTF8_CHAR = (
    "(?:C[2-9A-F]|[DE].|F[0-4]"
    "|E0[AB].|E[1-9A-CEF][89AB].|ED[89]."
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?)$"
)

# Per byte order, a pattern for one valid UTF-16 character and the replacement character, in hex.
_UTF16 = {
    "UTF-16LE": ("(?!..D[89A-F])....|..D[89AB]..D[C-F]", "FDFF"),
    "UTF-16BE": ("(?!D[89A-F])....|D[89AB]..D[C-F]..", "FFFD"),
}


def detect_feed_encodings(
    files_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Add ``encoding``, ``bom_bytes`` and ``sampled_bytes`` based on a prefix of ``file_bytes``.

    A byte order mark takes precedence. Otherwise, use UTF-8 if the sample is valid UTF-8, ignoring
    a character truncated by the sample boundary, and fall back to ISO-8859-1.
    """
    content = col("file_bytes")
    sample_tail = F.hex(substring(content, sample_bytes - 2, 3))
    truncated_bytes = length(
        unhex(regexp_extract(sample_tail, _TRUNCATED_UTF8_CHAR, 0))
    )
    sample = when(
        length(content) > sample_bytes,
        substring(content, 1, sample_bytes - truncated_bytes),
    ).otherwise(content)

    encoding = when(is_valid_utf8(sample.cast("string")), "UTF-8").otherwise(LATIN_1)
    bom_bytes = lit(0)
    for name, bom in BYTE_ORDER_MARKS.items():
        has_bom = substring(content, 1, len(bom)) == lit(bom)
        encoding = when(has_bom, name).otherwise(encoding)
        bom_bytes = when(has_bom, len(bom)).otherwise(bom_bytes)
    sampled_bytes = least(length(content), lit(sample_bytes)).cast("long")
    return files_df.withColumns(
        {"encoding": encoding, "bom_bytes": bom_bytes, "sampled_bytes": sampled_bytes}
    )


def normalize_encoding_name(name: str) -> str:
    """Return the canonical name of a supported encoding, matching case-insensitively."""
    for canonical_name in (*BYTE_ORDER_MARKS, LATIN_1, WINDOWS_1252):
        if name.lower() == canonical_name.lower():
            return canonical_name
    raise ValueError(f"Unsupported encoding: {name}")


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes with the given encoding, replacing invalid sequences with U+FFFD."""
    text = when(encoding == "UTF-8", make_valid_utf8(content.cast("string")))
    for name, (char_pattern, replacement) in _UTF16.items():
        # Spark's decode fails on a lone surrogate or an odd trailing byte, so replace those first.
        invalid_pattern = rf"\G((?:{char_pattern})*+)(?:....|..)"
        sanitized = unhex(
            regexp_replace(F.hex(content), invalid_pattern, f"$1{replacement}")
        )
        text = text.when(encoding == name, decode(sanitized, name))
    latin1 = decode(content, LATIN_1)
    char_mapping = (
        _WINDOWS_BYTES.decode(name, "replace") for name in (LATIN_1, WINDOWS_1252)
    )
    return text.when(
        encoding == WINDOWS_1252, translate(latin1, *char_mapping)
    ).otherwise(latin1)


def is_lossy(content: Column, encoding: Column, text: Column) -> Column:
    """Return whether ``decode_text`` replaced any invalid bytes when producing ``text``."""
    lossy = when(~text.contains("\ufffd"), False)
    for name in BYTE_ORDER_MARKS:
        lossy = lossy.when(encoding == name, encode(text, name) != content)
    return lossy.otherwise(True)
