"""Pure-Python reference implementations of the readers and cleaning rules, used to verify Spark results."""

import codecs
import csv
import io
import math
import zipfile
from xml.etree import ElementTree

from feedloom.functions.text import NULL_TOKENS, WHITE_SPACE
from feedloom.sources.layouts import CATALOG_TAGS, LAYOUTS


def product_id(text: str | None) -> str | None:
    stripped = (text or "").removesuffix(".0").strip(WHITE_SPACE)
    return stripped.zfill(9) if stripped else None


def number(text: str | None) -> float | None:
    stripped = (text or "").strip(WHITE_SPACE)
    try:
        value = float(stripped)
    except ValueError:
        return None
    return (
        value
        if set(stripped) <= set("0123456789+-.eE") and math.isfinite(value)
        else None
    )


def quantity(text: str | None) -> int:
    value = number(text) or 0
    return int(value) if abs(value) < 1e15 else 0


def clean_field(source: str, name: str, text: str | None):
    if source != "catalog" and text in NULL_TOKENS:
        text = None
    if name == "product_id":
        return product_id(text)
    if name.endswith("qty"):
        return quantity(text)
    if source == "source_a" and name.endswith("price"):
        return number(text and text.replace(",", "."))
    if name.endswith(("price", "rate")):
        return number(text)
    if name not in ("description", "supplier", "ean"):
        return text
    stripped = (text or "").strip(WHITE_SPACE)
    default = "UNKNOWN" if name == "ean" and source != "catalog" else None
    return default if stripped in ("", "nan") else stripped


def detect_encoding(content: bytes, sample_bytes: int = 100_000) -> tuple[str, int]:
    """Return the detected encoding and the length of the byte order mark."""
    for encoding in ("UTF-8", "UTF-16LE", "UTF-16BE"):
        if content.startswith(bom := "\ufeff".encode(encoding)):
            return encoding, len(bom)
    try:
        decoder = codecs.getincrementaldecoder("utf-8")()
        decoder.decode(content[:sample_bytes], final=len(content) <= sample_bytes)
    except UnicodeDecodeError:
        return "ISO-8859-1", 0
    return "UTF-8", 0


def parse_records(content: bytes | None, separator: str) -> list[list[str]]:
    encoding, bom_length = detect_encoding(content or b"")
    text = (content or b"")[bom_length:].decode(encoding, errors="replace")
    csv.field_size_limit(2**30)
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]


def read_zip_member(content: bytes | None) -> tuple[str, bytes | None]:
    if content is None:
        return "absent", None
    try:
        return "ok", zipfile.ZipFile(io.BytesIO(content)).read("product_catalog.xml")
    except KeyError:
        return "no_member", None
    except zipfile.BadZipFile:
        return "bad_archive", None


def parse_products(content: bytes | None) -> list[list[str | None]]:
    try:
        root = ElementTree.fromstring(read_zip_member(content)[1] or b"")
    except ElementTree.ParseError:
        return []
    return [
        list(map(child.findtext, CATALOG_TAGS.values()))
        for child in root.iterfind("Product")
    ]


def standardize_records(files: list[dict], source: str) -> list[dict]:
    """Parse and clean a source's landed files, numbering the records within each file."""
    layout = LAYOUTS.get(source)
    field_names = layout.fields if layout else CATALOG_TAGS
    rows = []
    for file in (file for file in files if file["source_name"] == source):
        content = file["file_bytes"]
        records = (
            parse_records(content, layout.separator)
            if layout
            else parse_products(content)
        )
        for record_no, record in enumerate(records, start=1):
            raw_values = dict(zip(field_names, record))
            metadata = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "listing_no": file["listing_no"],
            }
            rows.append(
                metadata
                | {
                    n: clean_field(source, n, raw_values.get(n))
                    for n in field_names
                    if "unused" not in n
                }
            )
    return rows
