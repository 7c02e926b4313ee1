"""List, read and hash files in a folder.

Spark's file sources skip empty files and names that start with an underscore, both of which occur
in drop folders. Tasks therefore list and read files through Arrow's file systems.
"""

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
)

from feedloom.operators.groups import union_all
from feedloom.operators.ordering import with_position, with_running_totals
from feedloom.operators.tasks import flat_map_rows, repartition_for_parallelism
from feedloom.session import create_local_dataframe, materialize

RANGE_BYTES = 32 * 1024 * 1024

# Hadoop metadata files: checksums and the job success marker.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS")

_URI = re.compile(r"[a-z][a-z0-9+.-]+:/")

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes long, is_folder boolean"
)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and a path within it."""
    if not _URI.match(path):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list the paths as one row per file, with ``file_id`` assigned in path order.

    Missing paths are included with a null modification time and size. Folders are listed
    breadth-first, so a task holds at most one folder's entries at a time. The result is a snapshot.
    """
    pending_df = create_local_dataframe(
        spark, ({"path": _qualify_path(path)} for path in paths), "path string"
    )
    level_dfs = []
    while True:
        entries_df = materialize(
            flat_map_rows(
                pending_df, _list_entries, ["path"], _ENTRY_SCHEMA, drops=["path"]
            )
        )
        level_dfs.append(entries_df.where(~col("is_folder")))
        folders_df = entries_df.where("is_folder").select(
            col("file_path").alias("path")
        )
        if folders_df.isEmpty():
            break
        pending_df = repartition_for_parallelism(folders_df, "path")
    ordered_df = with_position(
        union_all(level_dfs).dropDuplicates(["file_path"]), ["file_path"]
    )
    numbered_df = with_running_totals(ordered_df, [], ["position"], {"file_id": lit(1)})
    listing_no = lit(1).alias("listing_no")
    return materialize(
        numbered_df.select(
            "file_id", listing_no, "file_path", "modified_at", "size_bytes"
        )
    )


def split_into_byte_ranges(
    listing_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split each existing file into ``[start, end)`` byte ranges. An empty file gets one range."""
    size = col("size_bytes")
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(range_bytes))
    return (
        listing_df.where(size.isNotNull())
        .withColumn("start", explode(starts))
        .withColumn("end", least(col("start") + range_bytes, size))
    )


def read_ranges(ranges_df: DataFrame, output_col: str) -> DataFrame:
    """Read bytes ``[start, end)`` of ``file_path`` into ``output_col``; null if ``end`` is null."""
    input_cols = ["file_path", "start", "end"]
    return flat_map_rows(
        repartition_for_parallelism(ranges_df, *input_cols),
        _read_range,
        input_cols,
        adds=f"{output_col} binary",
        rows_per_batch=1,
    )


def read_whole_files(listing_df: DataFrame) -> DataFrame:
    """Add ``file_bytes`` so the listing matches the schema of the ``landed_files`` table."""
    ranges_df = listing_df.withColumns({"start": lit(0), "end": col("size_bytes")})
    return read_ranges(ranges_df, "file_bytes").drop("start", "end")


def read_bytes(path: str, start: int, end: int) -> bytes:
    """Read bytes ``[start, end)`` from a file, stopping early at EOF."""
    file_system, location = locate(path)
    with file_system.open_input_file(location) as file:
        return file.read_at(end - start, start)


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return the existence, size, modification time and SHA-256 of each expected file.

    Files are streamed, so they can be any size.
    """
    listing_df = repartition_for_parallelism(list_files(spark, paths), "file_id")
    hashed_df = flat_map_rows(
        listing_df, _hash_file, ["file_path", "size_bytes"], adds="sha256 string"
    )
    return hashed_df.select(
        "file_id",
        "listing_no",
        "file_path",
        col("size_bytes").isNotNull().alias("file_exists"),
        "size_bytes",
        unix_seconds("modified_at").alias("modified_utc"),
        "sha256",
    )


def _read_range(path: str, start: int, end: int | None) -> Iterator[tuple]:
    yield (None if end is None else read_bytes(path, start, end),)


def _hash_file(path: str, size: int | None) -> Iterator[tuple]:
    if size is None:
        yield (None,)
        return
    file_system, location = locate(path)
    with file_system.open_input_file(location) as file:
        yield (hashlib.file_digest(file, "sha256").hexdigest(),)


def _qualify_path(path: str) -> str:
    """Return an absolute path or URI that resolves identically in every task."""
    file_system, location = locate(path.rstrip("/"))
    return location if file_system.type_name == "local" else path.rstrip("/")


def _list_entries(path: str) -> Iterator[tuple]:
    """Yield a folder's immediate children, or the path itself if it is not a folder."""
    file_system, location = locate(path)
    info = file_system.get_file_info(location)
    if info.type != fs.FileType.Directory:
        yield path, info.mtime, info.size, False
        return
    for entry in file_system.get_file_info(fs.FileSelector(location)):
        is_folder = entry.type == fs.FileType.Directory
        if (
            is_folder
            or entry.is_file
            and not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        ):
            yield path + entry.path.removeprefix(
                location
            ), entry.mtime, entry.size, is_folder
