"""Parse the catalog's zipped XML export in parallel, even when there are few archives.

A ZIP member must be decompressed sequentially, but decompression is much cheaper than parsing. The
decompressing task therefore only divides the document, between children of the root, into *splits*
that are small standalone documents. The document is well-formed if and only if all its splits are.
A child too large for a split is stream-parsed by that task, and splitting resumes at the next one.
"""

import codecs
import re
from collections import deque
from collections.abc import Generator, Iterator
from functools import partial
from itertools import chain
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_and, col, get, posexplode

from feedloom.operators.groups import first_per_key
from feedloom.operators.tasks import flat_map_rows, repartition_for_parallelism
from feedloom.session import materialize
from feedloom.sources.archives import (
    CATALOG_MEMBER,
    CHUNK_BYTES,
    USABLE,
    UnusableFileError,
    select_archives,
    iter_member_chunks,
)
from feedloom.sources.layouts import CATALOG_TAGS

PRODUCT_TAG = "Product"
MALFORMED = "malformed_xml"

# Maximum multiple of the target size that a split can reach while buffering an unclosed element.
SPLIT_GROWTH_FACTOR = 16

_SPLITS_PER_BATCH = 32

# Leading bytes that identify encodings that are not ASCII-compatible (XML 1.0, appendix F).
_UTF16_PREFIXES = {
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_UP_TO_ROOT = re.compile(
    rf"""(?:[^<]++ | <!--.*?--> | <\?.*?\?> | <!(?!--)(?:[^>\["']++|{_QUOTED})*+[>\[])*+
        <(?P<root>[^\s!?/>]++)(?:[^>"']++|{_QUOTED})*+>""",
    re.DOTALL | re.VERBOSE,
)
_NON_ELEMENT_MARKUP = re.compile(
    r"<(?:!\[CDATA\[.*?(?:\]\]>|\Z)|!--.*?(?:-->|\Z)|\?.*?(?:\?>|\Z))", re.DOTALL
)
_EMPTY_TAG = re.compile(rf"""<(?:[^<>/"']++|{_QUOTED})++/>""")


def parse_xml_catalogs(
    files_df: DataFrame, member: str = CATALOG_MEMBER, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse landed or listed archives into one row per split.

    The result is materialized for reuse by ``check_xml_catalogs`` and ``read_xml_catalog``.
    """
    raw_splits_df = flat_map_rows(
        select_archives(files_df),
        partial(_split_archive, member, piece_bytes),
        inputs=["archive"],
        adds="piece_no long, status string, detail string, document string, "
        "products array<array<string>>",
        drops=["archive"],
        rows_per_batch=_SPLITS_PER_BATCH,
    )
    input_cols = ["status", "detail", "document", "products"]
    splits_df = flat_map_rows(
        repartition_for_parallelism(raw_splits_df, "file_id", "piece_no"),
        _parse_split,
        inputs=input_cols,
        adds="status string, detail string, products array<array<string>>",
        drops=input_cols,
        rows_per_batch=_SPLITS_PER_BATCH,
    )
    return materialize(splits_df)


def check_xml_catalogs(splits_df: DataFrame) -> DataFrame:
    """Return each archive's ``status`` and error detail.

    The statuses are those of ``read_zip_members``, plus ``malformed_xml``.
    """
    statuses_df = splits_df.drop("products").withColumn(
        "is_usable", col("status") == USABLE
    )
    file_status_df = first_per_key(statuses_df, ["file_id"], ["is_usable", "piece_no"])
    return file_status_df.drop("is_usable", "piece_no")


def read_xml_catalog(splits_df: DataFrame) -> DataFrame:
    """Extract catalog fields as raw strings from each ``Product`` directly under the root.

    Archives that fail ``check_xml_catalogs`` produce no rows.
    """
    document = Window.partitionBy("file_id")
    count = col("count")
    counts_df = splits_df.select(
        "file_id", "piece_no", array_size("products").alias("count")
    )
    offsets_df = counts_df.withColumns(
        {
            "records_before": F.sum(count).over(document.orderBy("piece_no")) - count,
            "is_whole": bool_and(count.isNotNull()).over(document),
        }
    )
    # Without the hint, Spark estimates the splits' size from the file listing and broadcasts them.
    return (
        splits_df.join(
            offsets_df.where("is_whole").hint("shuffle_hash"), ["file_id", "piece_no"]
        )
        .select("*", posexplode("products").alias("index", "texts"))
        .select(
            "file_id",
            (col("records_before") + col("index") + 1).alias("record_no"),
            "listing_no",
            *(
                get("texts", index).alias(name)
                for index, name in enumerate(CATALOG_TAGS)
            ),
        )
    )


def _split_archive(
    member: str, piece_bytes: int, archive: bytes | str | None
) -> Iterator[tuple]:
    """Yield splits numbered from 1. Archive and encoding errors are reported as split 0."""
    try:
        text_chunks = _decode_chunks(iter_member_chunks(archive, member, piece_bytes))
        for split_no, split in enumerate(
            _split_document(text_chunks, SPLIT_GROWTH_FACTOR * piece_bytes), start=1
        ):
            yield split_no, USABLE, None, *split
    except UnusableFileError as error:
        yield 0, *error.args, None, None


def _parse_split(
    status: str, detail: str | None, document: str | None, products: list | None
) -> Iterator[tuple]:
    try:
        if document is not None:
            elements = ElementTree.fromstring(document).findall(PRODUCT_TAG)
            products = [
                list(map(element.findtext, CATALOG_TAGS.values()))
                for element in elements
            ]
    except ElementTree.ParseError as error:
        status, detail = MALFORMED, _format_parse_error(error)
    yield status, detail, products


def _decode_chunks(chunks: Iterator[bytes]) -> Iterator[str]:
    head = next(chunks, b"")
    declared = _DECLARED_ENCODING.match(head)
    encoding = (
        declared[1].decode() if declared else _UTF16_PREFIXES.get(head[:2], "utf-8-sig")
    )
    try:
        # Unlike iterdecode below, bytes.decode rejects non-text codecs such as zlib.
        head.decode(encoding, errors="ignore")
        yield from codecs.iterdecode(chain([head], chunks), encoding)
    except (UnicodeError, LookupError) as error:
        raise UnusableFileError(MALFORMED, str(error)) from error


def _split_document(
    text_chunks: Iterator[str], max_length: int
) -> Iterator[tuple[str | None, list | None]]:
    """Yield each split as an XML document, or as its products if it had to be stream-parsed.

    Each document is wrapped in the original prolog and root start tag, and a matching end tag.
    """
    header, buffer, min_length = None, "", 0
    while (text := next(text_chunks, None)) is not None:
        buffer += text
        if len(buffer) < min_length:
            continue
        if not header and (header := _UP_TO_ROOT.match(buffer)):
            buffer = buffer[header.end() :]
        elif header and (boundary := _find_last_boundary(buffer)):
            yield f"{header[0]}{buffer[:boundary]}</{header['root']}>", None
            buffer = buffer[boundary:]
        elif len(buffer) > max_length:
            unparsed = yield from _stream_child(
                header and header[0], chain([buffer], text_chunks)
            )
            if not unparsed:
                return
            buffer = ""
            text_chunks = chain(unparsed, text_chunks)
        min_length = 2 * len(buffer)
    yield header[0] + buffer if header else buffer, None


def _stream_child(
    header: str | None, text_chunks: Iterator[str]
) -> Generator[tuple[None, list], None, list[str]]:
    """Stream-parse the root's content and yield product batches until a second child starts.

    Returns the buffered chunks from that child onward, or an empty list at the end of the document.
    Splitting requires a ``header``; without one, ``text_chunks`` is the entire document and is
    parsed to the end.
    """
    header_bytes = (header or "").encode()
    collector = _ProductCollector()
    # (Start byte offset, chunk) pairs that the parser has not fully consumed.
    buffered, n_bytes = deque(), len(header_bytes)

    def handle_start(tag: str, attributes: dict) -> None:
        if (
            collector.depth == 1
            and header
            and (offset := parser.CurrentByteIndex) > len(header_bytes)
        ):
            chunk_start, chunk = next(
                entry for entry in reversed(buffered) if entry[0] <= offset
            )
            # An element expanded from an entity has no literal tag to split at.
            if chunk.startswith(b"<", offset - chunk_start):
                raise _NextChildReached(offset)
        collector.start(tag, attributes)

    def reject_undefined_entity(text: str) -> None:
        if text.startswith("&"):
            raise UnusableFileError(MALFORMED, f"undefined entity {text}")

    parser = expat.ParserCreate("utf-8", namespace_separator="}")
    parser.StartElementHandler, parser.EndElementHandler = handle_start, collector.end
    parser.CharacterDataHandler, parser.DefaultHandlerExpand = (
        collector.data,
        reject_undefined_entity,
    )
    unparsed = []
    try:
        parser.Parse(header_bytes)
        for chunk in map(str.encode, text_chunks):
            buffered.append((n_bytes, chunk))
            n_bytes += len(chunk)
            parser.Parse(chunk)
            while len(buffered) > 1 and buffered[1][0] <= parser.CurrentByteIndex:
                buffered.popleft()
            if collector.products:
                yield None, collector.products
                collector.products = []
        parser.Parse(b"", True)
    except _NextChildReached as next_child:
        unparsed = [
            chunk[max(next_child.args[0] - start, 0) :].decode()
            for start, chunk in buffered
        ]
    except expat.ExpatError as error:
        raise UnusableFileError(MALFORMED, _format_parse_error(error)) from error
    finally:
        # Break the handler-parser reference cycle, which would keep their buffers alive.
        parser.StartElementHandler = None
    yield None, collector.products
    return unparsed


class _NextChildReached(Exception):
    """Raised to stop the parser, with the byte offset of the root's next child."""


class _ProductCollector:
    """Parser target that collects the leading text of each field's first occurrence per product."""

    def __init__(self):
        self.products: list[list[str | None]] = []
        self.depth = 0
        self._fields: dict[str, list[str]] | None = None
        self._text: list[str] | None = None

    def start(self, tag: str, attributes: dict) -> None:
        self.depth += 1
        self._text = None
        if self.depth == 2 and tag == PRODUCT_TAG:
            self._fields = {}
        elif self.depth == 3 and self._fields is not None and tag not in self._fields:
            if tag in CATALOG_TAGS.values():
                self._text = self._fields[tag] = []

    def data(self, text: str) -> None:
        if self._text is not None:
            self._text.append(text)

    def end(self, tag: str) -> None:
        if self.depth == 2 and self._fields is not None:
            text_by_tag = {name: "".join(parts) for name, parts in self._fields.items()}
            self.products.append(list(map(text_by_tag.get, CATALOG_TAGS.values())))
            self._fields = None
        self.depth -= 1
        self._text = None


def _format_parse_error(error: ElementTree.ParseError | expat.ExpatError) -> str:
    return str(error).partition(": line")[0]


def _find_last_boundary(content: str) -> int:
    """Return the offset of the last tag at depth zero in the root's content, or 0 if none exists.

    Outside CDATA, comments and processing instructions, every ``<`` starts a tag, so depth can be
    computed by counting tags. Each of those sections is masked as a self-closing tag.
    """
    masked = _NON_ELEMENT_MARKUP.sub(lambda match: "<_/>".ljust(len(match[0])), content)
    candidates = {
        masked.rfind("<", 0, match.start()) for match in re.finditer("/>", masked)
    }
    self_closing = {
        start for start in candidates if start >= 0 and _EMPTY_TAG.match(masked, start)
    }
    depth = masked.count("<") - 2 * masked.count("</") - len(self_closing)
    offset = len(masked)
    while (offset := masked.rfind("<", 0, offset)) > 0:
        if offset not in self_closing:
            depth += 1 if masked.startswith("</", offset) else -1
        if depth == 0:
            return offset
    return 0
