"""Extract one member from each ZIP archive without failing the job on bad archives."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedloom.operators.tasks import flat_map_rows, repartition_for_parallelism
from feedloom.sources.files import locate

CATALOG_MEMBER = "product_catalog.xml"
USABLE = "ok"

CHUNK_BYTES = 512 * 1024

# Exceptions raised when reading a corrupt, encrypted or unsupported archive.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    OverflowError,
    ValueError,
)
_DAMAGED_BZIP2 = "Invalid data stream"


class UnusableFileError(Exception):
    """Raised when a file cannot be processed, with its status and the reason as arguments."""


def read_zip_members(
    files_df: DataFrame, member: str = CATALOG_MEMBER, with_bytes: bool = True
) -> DataFrame:
    """Return each archive's ``status`` and, if ``ok``, the member's size, hash and bytes.

    The other statuses are ``absent``, ``bad_archive`` and ``no_member``. If ``with_bytes`` is
    false, the member is never fully loaded into memory, so it can be any size.
    """
    return flat_map_rows(
        select_archives(files_df),
        partial(_extract_member, member, with_bytes),
        inputs=["archive"],
        adds="status string, member_size long, member_sha256 string, member_bytes binary",
        drops=["archive"],
        rows_per_batch=1 if with_bytes else 1_000,
    )


def select_archives(files_df: DataFrame) -> DataFrame:
    """Select each file's ID, listing number, path and ``archive`` (null for a missing file).

    ``archive`` holds the bytes for landed files, or the path for a listing from ``list_files``.
    """
    archive = when(col("size_bytes").isNotNull(), col("file_path"))
    if "file_bytes" in files_df.columns:
        archive = col("file_bytes")
    archives_df = files_df.select(
        "file_id", "listing_no", "file_path", archive.alias("archive")
    )
    return repartition_for_parallelism(archives_df, "file_id")


def iter_member_chunks(
    archive: bytes | str | None, member: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Stream a member in chunks. A bad checksum raises ``UnusableFileError`` only at the end."""
    if archive is None:
        raise UnusableFileError("absent", "the file is missing")
    if isinstance(archive, bytes):
        source = io.BytesIO(archive)
    else:
        file_system, location = locate(archive)
        source = file_system.open_input_file(location)
    try:
        with source, zipfile.ZipFile(source) as zip_file, zip_file.open(
            member
        ) as stream:
            yield from iter(partial(stream.read, chunk_bytes), b"")
    except KeyError as error:
        raise UnusableFileError(
            "no_member", f"the archive holds no {member}"
        ) from error
    except (*_ARCHIVE_ERRORS, OSError) as error:
        if isinstance(error, OSError) and str(error) != _DAMAGED_BZIP2:
            # This is a file system error, not a corrupt archive. Re-raise so the task is retried.
            raise
        raise UnusableFileError("bad_archive", str(error)) from error


def _extract_member(
    member: str, with_bytes: bool, archive: bytes | str | None
) -> Iterator[tuple]:
    size = 0
    digest = hashlib.sha256()
    buffer = io.BytesIO()
    try:
        for chunk in iter_member_chunks(archive, member):
            size += len(chunk)
            digest.update(chunk)
            if with_bytes:
                buffer.write(chunk)
        result = (
            USABLE,
            size,
            digest.hexdigest(),
            buffer.getvalue() if with_bytes else None,
        )
    except UnusableFileError as error:
        result = error.args[0], None, None, None
    yield result
