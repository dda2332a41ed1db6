"""Versioned output tables with atomic commits."""

import json
from collections.abc import Container
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull, spark_partition_id
from pyspark.sql.types import StructField, StructType

from funnelworks.sources.folders import Folder
from funnelworks.sources.sizing import session_settings

# A `copied` write skips the shuffle if its output files would average at least this many rows.
MIN_FILE_ROWS = 2_000

_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# A task falls back to sorting by partition once this many files are open, so writing two partitions never sorts.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}


@dataclass(frozen=True)
class Since:
    """A partition filter that matches all dates on or after `first`."""

    first: date

    def __contains__(self, partition: date) -> bool:
        return partition >= self.first


class Table:
    """A Parquet table, optionally partitioned by date, with a manifest of its active directories.

    Overwriting Parquet in place loses data if the job fails midway, and can't empty a partition.
    Instead, each write goes to a new directory and is committed by a numbered manifest file under
    `_versions`. The manifest also stores the writer's `progress`, so data and progress are committed
    atomically. Replaced directories remain until `clear_retired`. Concurrent writers are not supported.

    Rows are shuffled by the partition column before writing. Pass `copied` when they come straight from files and
    are cheap to scan first; the shuffle is then skipped unless that would produce small files. Pass `divided` when
    the input files are already partitioned by the table's date column, which skips both the scan and the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._spark = spark
        self._root = Folder(spark, path)
        versions = [
            name.removesuffix(".json")
            for name in self._root.names("_versions")
            if name.endswith(".json")
        ]
        self._version = max(map(int, versions), default=0)

    @property
    def progress(self) -> Any:
        """The most recently committed `progress` value, or None if no write has set one."""
        return self._current()["progress"]

    def folders(self) -> list[str]:
        """Return the paths of the active data directories."""
        return [f"{self._root.path}/{folder}" for folder in self._current()["folders"]]

    def partitions(self) -> list[date]:
        """Return the partition date of each active directory. A partition appended to n times is listed n times."""
        return [_parse_partition_date(folder) for folder in self.folders()]

    def read(self, partitions: Container[date] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or the given partitions. Later writes don't affect the result."""
        return self._read(
            [
                path
                for path in self.folders()
                if partitions is None or _parse_partition_date(path) in partitions
            ]
        )

    def read_last_written(self) -> tuple[DataFrame, DataFrame]:
        """Read the `last_written` partitions as a pair: rows added by the latest write, and pre-existing rows."""
        partitions = set(self.last_written())
        paths = {
            path for path in self.folders() if _parse_partition_date(path) in partitions
        }
        added_paths = {
            f"{self._root.path}/{folder}" for folder in self._current()["added"]
        }
        return self._read(sorted(added_paths)), self._read(sorted(paths - added_paths))

    def append(self, df: DataFrame, progress: Any = None, copied: bool = False) -> None:
        """Append rows without modifying existing data."""
        added = self._write(df, copied)
        manifest = self._current()
        self._publish(manifest, manifest["folders"], added, progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Container[date] | None = None,
        progress: Any = None,
        copied: bool = False,
        divided: bool = False,
    ) -> None:
        """Overwrite the whole table or the given partitions. A target partition with no new rows is emptied."""
        added = self._write(df, copied, divided)
        manifest = self._current()
        retained = []
        if partitions is not None:
            if out_of_range := [
                folder
                for folder in added
                if _parse_partition_date(folder) not in partitions
            ]:
                raise ValueError(
                    f"rows lie outside the partitions being replaced: {out_of_range}"
                )
            retained = [
                folder
                for folder in manifest["folders"]
                if _parse_partition_date(folder) not in partitions
            ]
        self._publish(manifest, retained, added, progress)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: Container[date] | None = None,
        progress: Any = None,
    ) -> None:
        """Replace the rows matching `condition` in the given partitions with `df`, keeping all other rows."""
        retained_df = self.read(partitions).filter(~condition.eqNullSafe(True))
        self.replace(
            df.selectExpr(*self.schema.names).union(retained_df), partitions, progress
        )

    def replace_setting_aside(
        self, df: DataFrame, side_column: str, side_table: "Table"
    ) -> None:
        """Overwrite this table, which must be unpartitioned, and `side_table` in one pass over an expensive input.

        Where the struct `side_column` is non-null, it goes to `side_table` and the row is left out of this table. Each
        output gets its own directory: the main one is moved into this table, and only the side output is read again.
        """
        staging_dir = self._root.fresh_name("write=w")
        write_dir = self._root.fresh_name("write=w")
        staging_path = f"{self._root.path}/{staging_dir}"
        df = df.to(
            StructType([*self.schema, StructField(side_column, side_table.schema)])
        )
        with session_settings(self._spark, _CONCURRENT_WRITERS_CONF):
            writer = df.withColumn("is_aside", isnotnull(side_column)).write.options(
                **_COMPRESSION_OPTIONS
            )
            writer.parquet(staging_path, partitionBy="is_aside")
        self._root.make(f"{staging_dir}/is_aside=false")
        self._root.rename(f"{staging_dir}/is_aside=false", write_dir)
        side_table.replace(
            self._spark.read.schema(df.schema)
            .parquet(staging_path)
            .select(f"{side_column}.*")
        )
        self._publish(self._current(), [], [write_dir], None)
        self._root.discard(staging_dir)

    def last_written(self) -> list[date]:
        """Return the partitions that received rows in the latest write."""
        return (
            [_parse_partition_date(folder) for folder in self._current()["added"]]
            if self.partition_by
            else []
        )

    def retired_folders(self) -> list[str]:
        """Return paths of replaced or uncommitted data, for a retention job to delete while no job is running."""
        active = set(self._current()["folders"])
        write_dirs = [name for name in self._root.names() if name.startswith("write=")]
        return [
            f"{self._root.path}/{f}"
            for write_dir in write_dirs
            for f in self._folders_of(write_dir)
            if f not in active
        ]

    def clear_retired(self) -> list[str]:
        """Delete the `retired_folders` written by this process and return the remaining retired paths.

        This invalidates DataFrames read from the table before their rows were replaced.
        """
        for path in self.retired_folders():
            self._root.discard(path.removeprefix(f"{self._root.path}/"))
        return self.retired_folders()

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self.schema).limit(0)
        df = (
            self._spark.read.schema(self.schema)
            .option("basePath", self._root.path)
            .parquet(*paths)
        )
        return df.selectExpr(*self.schema.names)

    def _write(self, df: DataFrame, copied: bool, divided: bool = False) -> list[str]:
        write_dir = self._root.fresh_name("write=w")
        df = df.selectExpr(*self.schema.names).to(self.schema)
        if self.partition_by and not divided and not (copied and self._fills_files(df)):
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.options(**_COMPRESSION_OPTIONS).parquet(
            f"{self._root.path}/{write_dir}", partitionBy=self.partition_by
        )
        return self._folders_of(write_dir)

    def _fills_files(self, df: DataFrame) -> bool:
        rows_per_file_df = df.groupBy(spark_partition_id(), self.partition_by).count()
        return (rows_per_file_df.agg(avg("count")).first()[0] or 0) >= MIN_FILE_ROWS

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._root.names(write_dir)
            if name.startswith(f"{self.partition_by}=")
        ]

    def _current(self) -> dict:
        while self._root.has(_get_version_path(self._version + 1)):
            self._version += 1
        if self._version == 0:
            return {"folders": [], "added": [], "progress": None}
        return json.loads(self._root.read_text(_get_version_path(self._version)))

    def _publish(
        self, manifest: dict, retained: list[str], added: list[str], progress: Any
    ) -> None:
        progress = manifest["progress"] if progress is None else progress
        manifest_json = json.dumps(
            {"folders": retained + added, "added": added, "progress": progress},
            indent=1,
        )
        self._root.publish_text(_get_version_path(self._version + 1), manifest_json)


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
