"""Transcode supplier files for tools that only support UTF-8."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, substring, when

from feedloom.operators.groups import evaluate_once, union_all
from feedloom.sinks.tables import VersionedTable
from feedloom.sources.encodings import (
    LATIN_1,
    WINDOWS_1252,
    decode_text,
    detect_feed_encodings,
    is_lossy,
    normalize_encoding_name,
)
from feedloom.sources.files import list_files, read_whole_files
from feedloom.sources.layouts import FEEDS


def transcode_files(
    files: DataFrame,
    fallback: str = WINDOWS_1252,
    by_source: Mapping[str, str] | None = None,
) -> DataFrame:
    """Transcode each file to ``utf8_bytes`` without a BOM and flag ``lossy`` conversions.

    Files with null content are skipped. Files that have no BOM and are not valid UTF-8 are decoded
    with the ``fallback`` encoding. ``by_source`` overrides the detected encoding per source.
    """
    encoding = when(col("encoding") == LATIN_1, normalize_encoding_name(fallback))
    encoding = encoding.otherwise(col("encoding"))
    for source, override in (by_source or {}).items():
        encoding = when(
            col("source_name") == source, normalize_encoding_name(override)
        ).otherwise(encoding)
    detected = detect_feed_encodings(files.where(col("file_bytes").isNotNull()))
    content = substring("file_bytes", col("bom_bytes") + 1, length("file_bytes"))
    resolved = evaluate_once(detected, read_as=encoding, content=content)
    decoded = evaluate_once(resolved, text=decode_text(col("content"), col("read_as")))
    return decoded.select(
        "file_id",
        "listing_no",
        "file_path",
        col("read_as").alias("encoding"),
        is_lossy(col("content"), col("read_as"), col("text")).alias("lossy"),
        col("text").cast("binary").alias("utf8_bytes"),
    )


def feed_files_in(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``source_a`` and ``source_b`` subdirectories using the landed files schema."""
    return union_all(
        read_whole_files(list_files(spark, [f"{input_dir}/{feed}"])).withColumns(
            {
                "source_name": lit(feed),
                "file_id": col("file_id") * len(FEEDS) + feed_index,
            }
        )
        for feed_index, feed in enumerate(FEEDS)
    )


class TranscodedFileStore:
    """Stores the output of ``transcode_files``, partitioned by ``listing_no``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._table = VersionedTable(spark, table_path, partition_by=["listing_no"])

    def store(self, transcoded_files: DataFrame) -> None:
        """Overwrite the table with ``transcoded_files``."""
        self._table.replace(transcoded_files)

    def find(self, listing_no: int, file_path: str) -> DataFrame:
        """Look up a transcoded file by listing number and path."""
        predicate = (col("listing_no") == listing_no) & (col("file_path") == file_path)
        return self._table.read().where(predicate)

    def report(self) -> DataFrame:
        """List every transcoded file with its size and SHA-256 checksum instead of its bytes."""
        size = length("utf8_bytes").cast("long")
        digest = sha2("utf8_bytes", 256)
        with_metadata = self._table.read().withColumns(
            {"utf8_size": size, "utf8_sha256": digest}
        )
        return with_metadata.drop("utf8_bytes")
