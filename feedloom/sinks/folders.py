"""Output folders on any Hadoop file system, published by a commit marker once fully written.

Spark empties a folder before overwriting it, so a failed job would lose the last successful output.
Instead, every write goes to a new folder and no folder is renamed, which is also safe on object
stores. Each root supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import SparkSession

MARKERS_FOLDER = "_commits"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def names_from_last(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Lazily yield the names in a folder that match a glob pattern, in descending order."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_fs_and_path(spark, path)
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop.FileUtil.rename(fs, hadoop.Path(temp_path), hadoop_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedFolders:
    """Tracks folders that did not exist when claimed and are therefore safe to delete."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._claimed: set[str] = set()

    def claim(self, folder: str) -> str:
        """Register a folder before writing to it, raising if it already exists."""
        fs, hadoop_path = _get_fs_and_path(self.spark, folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        self._claimed.add(folder)
        return folder

    def remove_all_but(self, folder_to_keep: str | None) -> None:
        """Delete all claimed folders except ``folder_to_keep``."""
        for folder in self._claimed - {folder_to_keep}:
            fs, hadoop_path = _get_fs_and_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            self._claimed.remove(folder)


@dataclass(frozen=True)
class Commit:
    """A committed folder: a full snapshot replacing earlier commits if ``whole``, else a delta."""

    number: int
    whole: bool
    folder: str


class CommitLog:
    """A log of the numbered, committed folders under one root.

    Each has an empty marker file of the same name in ``_commits``, so one listing finds them all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @contextmanager
    def commit(self, whole: bool, number: int | None = None) -> Iterator[Commit]:
        """Yield a commit with a new output folder and write its marker if the block succeeds."""
        if number is None:
            number = self.next_number()
        name = f"commit={_format_commit_label(number, whole)}-{uuid.uuid4().hex[:12]}"
        yield Commit(number, whole, f"{self.root}/{name}")
        write_text(self.spark, f"{self.root}/{MARKERS_FOLDER}/{name}", "")

    def find(self, whole: bool, number: int) -> Commit | None:
        """Return the completed commit with the given type and number, if any."""
        return next(
            self._newest_first(f"{_format_commit_label(number, whole)}-*"), None
        )

    def latest(self) -> Commit | None:
        """Return the commit with the highest number, if any."""
        return next(self._newest_first(), None)

    def next_number(self) -> int:
        """Return the next commit number, or 1 if the log is empty."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def current(self) -> list[Commit]:
        """Return the active commits: the latest full snapshot and all later deltas."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            if commit.whole:
                break
        return commits[::-1]

    def superseded(self) -> list[str]:
        """Return folders committed before the latest snapshot, for a retention job to expire."""
        snapshot_and_older = dropwhile(
            lambda commit: not commit.whole, self._newest_first()
        )
        return [commit.folder for commit in snapshot_and_older][1:]

    def _newest_first(self, pattern: str = "*") -> Iterator[Commit]:
        markers_folder = f"{self.root}/{MARKERS_FOLDER}"
        for name in names_from_last(self.spark, markers_folder, f"commit={pattern}"):
            number, commit_type, _ = name.removeprefix("commit=").split("-")
            yield Commit(int(number), commit_type == "whole", f"{self.root}/{name}")


def _format_commit_label(number: int, whole: bool) -> str:
    """Format a label that sorts by number, with a snapshot after a delta of the same number."""
    return f"{number:012d}-{'whole' if whole else 'part'}"
