"""Shared storage: scratch space, checkpoints and versioned outputs with atomic commits.

An output folder contains numbered commit folders, plus a marker under ``_commits`` for each completed
commit. Readers only see commits that have a marker. A failed job leaves the previous result readable,
and a rerun replaces it atomically. Jobs never delete earlier output: the folder's owner is responsible
for expiring superseded commits. Concurrent writes to the same output are not supported.
"""

from __future__ import annotations

import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TWO_LEVEL_LISTS_SETTING = "spark.sql.parquet.writeLegacyFormat"
URI_SCHEME = re.compile(r"[a-zA-Z][\w+.-]+:/")


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted path or URI to a file system and a path within it."""
    if not URI_SCHEME.match(location) or location.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub(r"^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def qualify_location(location: str | os.PathLike) -> str:
    """Return a fully qualified URI that resolves to the same location in Spark and in every task.

    Like Spark's readers, this resolves paths without a scheme against Hadoop's default file system.
    """
    location = os.fspath(location)
    if URI_SCHEME.match(location):
        return location.rstrip("/")
    working_dir = urlsplit(_hadoop_working_directory())
    if working_dir.scheme == "file":
        return f"file:{os.path.abspath(location)}"
    return f"{working_dir.scheme}://{working_dir.netloc}{posixpath.normpath(posixpath.join(working_dir.path, location))}"


def _hadoop_working_directory() -> str:
    sc = SparkContext._active_spark_context
    if sc is None:
        return "file:"
    file_system = sc._jvm.org.apache.hadoop.fs.FileSystem.get(
        sc._jsc.hadoopConfiguration()
    )
    return file_system.getWorkingDirectory().toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="patchscout-")
    if urlsplit(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique workspace path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary workspace and delete it on exit."""
    location = new_workspace(spark, name)
    file_system, path = resolve_file_system(location)
    file_system.create_dir(path)
    try:
        yield location
    finally:
        file_system.delete_dir(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def make_file_writer(
    folder: str, subfolder: str
) -> Callable[[str, Iterable[bytes]], None]:
    """Create ``<folder>/<subfolder>`` and return a function that tasks can use to write files to it.

    Each file is written to ``<folder>/_staging`` and moved to its final path only once it is complete.
    """
    file_system, path = resolve_file_system(qualify_location(folder))
    file_system.create_dir(f"{path}/{subfolder}")
    file_system.create_dir(f"{path}/_staging")

    def write_file(name: str, chunks: Iterable[bytes]) -> None:
        staging_path = f"{path}/_staging/{uuid.uuid4().hex}"
        with file_system.open_output_stream(staging_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(staging_path, f"{path}/{subfolder}/{name}")

    return write_file


class Commit(NamedTuple):
    """Metadata for one commit: its sequence number, operation label and data folder."""

    number: int
    label: str
    folder: str


class VersionedOutput:
    """An output folder that is updated through atomic commits."""

    def __init__(self, location: str | os.PathLike):
        self.location = qualify_location(location)
        self._system, self._path = resolve_file_system(self.location)

    def _names(self, path: str) -> list[str]:
        return [
            entry.base_name
            for entry in self._system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        ]

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        matches = (
            re.fullmatch(r"(\d+)-(.+)-[0-9a-f]+", name)
            for name in self._names(f"{self._path}/_commits")
        )
        return sorted(
            Commit(int(match[1]), match[2], f"{self.location}/{match[0]}")
            for match in matches
            if match
        )

    def current(self) -> str:
        """Return the folder of the latest completed commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.location}")
        return commits[-1].folder

    def superseded(self) -> list[str]:
        """List the folders of full snapshots (``run`` commits) replaced by a later one, for the owner to expire."""
        return [commit.folder for commit in self.commits() if commit.label == "run"][
            :-1
        ]

    def is_unused(self) -> bool:
        """Return whether the location is missing or is an empty folder."""
        return not (
            self._system.get_file_info(self._path).is_file or self._names(self._path)
        )

    @contextmanager
    def commit(self, label: str = "run", overwrite: bool = True) -> Iterator[Commit]:
        """Yield a new commit to write to. It becomes visible only if the block exits without an exception."""
        if not (overwrite or self.is_unused()):
            raise FileExistsError(
                f"{self.location} already holds data; ask to overwrite it to replace that"
            )
        number = max((commit.number for commit in self.commits()), default=0) + 1
        name = f"{number:08d}-{label}-{uuid.uuid4().hex[:12]}"
        yield Commit(number, label, f"{self.location}/{name}")
        self._system.create_dir(f"{self._path}/_commits")
        self._system.open_output_stream(
            f"{self._path}/_commits/{name}", compression=None
        ).close()


@contextmanager
def two_level_lists(spark: SparkSession) -> Iterator[None]:
    """Temporarily write arrays of non-nullable elements as one repeated Parquet field instead of a group per element.

    This legacy encoding is cheaper to write and reads back identically. Spark exposes it only as a
    session config, not as a writer option.
    """
    previous_value = spark.conf.get(TWO_LEVEL_LISTS_SETTING)
    spark.conf.set(TWO_LEVEL_LISTS_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(TWO_LEVEL_LISTS_SETTING, previous_value)


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``df`` as Parquet with the given writer ``options`` and read it back. The folder must not exist yet."""
    df.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_table(
    df: DataFrame, output: str | None, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Commit ``df`` as the latest version of ``output`` (a new workspace if unset) and read it back."""
    with VersionedOutput(
        output or new_workspace(df.sparkSession, "table")
    ).commit() as commit:
        return write_parquet(df, commit.folder, partition_by, **options)


def read_table(spark: SparkSession, output: str, part: str = "") -> DataFrame:
    """Read the latest version of an output. ``part`` selects one table from a multi-table commit."""
    return spark.read.parquet(f"{VersionedOutput(output).current()}/{part}")
