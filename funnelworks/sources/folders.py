"""Hadoop file system helpers and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)

# Subdirectories this process allocated with `fresh_name`. A `Folder` never deletes anything outside them.
_own_folders: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="funnelworks-", ignore_cleanup_errors=True
    )


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active `scratch_folder`, or under the shared root if there is none."""
    return f"{_scratch_dir.get() or get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    Results are read lazily, so they must be written out or consumed within the block.
    """
    path = make_temp_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    token = _scratch_dir.set(path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        fs.delete(hadoop_path, True)


def materialise(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, to reuse it or truncate a long lineage.

    The copy survives executor loss. Unlike a checkpoint, it also gives the planner accurate size statistics.
    """
    path = make_temp_path(df.sparkSession, "intermediate")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """Directory operations and small text file I/O under one path, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files, self._location = _get_fs_and_path(spark, self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path, as required by the catalog."""
        return self._files.makeQualified(self._location).toString()

    def _at(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        """Return whether `name` is an existing subdirectory."""
        return (
            self.has(name) and self._files.getFileStatus(self._at(name)).isDirectory()
        )

    def count_files(self, subdir: str) -> int:
        """Count the files in a subdirectory recursively."""
        return self._files.getContentSummary(self._at(subdir)).getFileCount()

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._files.mkdirs(self._at(subdir))

    def fresh_name(self, prefix: str) -> str:
        """Allocate a unique subdirectory name that the caller can write to and later `discard`."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _own_folders.add(f"{self.path}/{name}")
        return name

    def discard(self, subdir: str) -> None:
        """Delete a subdirectory only if this process allocated it, or its top-level parent, with `fresh_name`."""
        if f"{self.path}/{subdir.partition('/')[0]}" in _own_folders:
            self._files.delete(self._at(subdir), True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
