"""Persistent digest indexes, stored as runs that are bucketed and sorted by digest.

Each batch is hash-partitioned to match the bucket count and sort-merge joined with the runs, so the index is
never shuffled, regardless of its size relative to the batch.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.folders import Folder, make_temp_path

_COLUMNS = "digest binary, owner bigint"


class DigestIndex:
    """Persistent mapping from each distinct `digest` to its `owner`, the id of the document that introduced it.

    Each batch is appended as a new run and committed by publishing a versioned manifest, so a failed write leaves
    the index unchanged. Adding a batch is idempotent. Concurrent writers are not supported.

    If `path` is omitted, a new index is created in the shared directory. The number of `buckets` is fixed by the
    first batch and defaults to the session's shuffle partitions; choose it based on the index's expected final size.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self._spark = spark
        self._root = Folder(spark, path or make_temp_path(spark, "index"))
        manifest_files = [
            name for name in self._root.names("_versions") if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._root.read_text(f"_versions/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self.buckets: int = (
            manifest.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.run_levels: dict[str, int] = manifest.get("run_levels", {})

    def entries(self) -> DataFrame:
        """Return all digests and their owners."""
        return self._read(list(self.run_levels))

    def add(self, batch: DataFrame) -> None:
        """Append the `(digest, owner)` rows whose digest is not yet indexed. The batch's digests must be distinct."""
        new_entries = batch.repartition(self.buckets, "digest")
        for existing_entries in self._tables():
            new_entries = new_entries.join(
                existing_entries.hint("merge"), "digest", "left_anti"
            )
        self._publish(self.run_levels | {self._write(new_entries): 0})

    def with_owners(self, digests: DataFrame) -> DataFrame:
        """Inner-join distinct digests with the index to add the `owner` column."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )

    def _tables(self) -> list[DataFrame]:
        return [self.entries()] if self.run_levels else []

    def _write(self, entries: DataFrame) -> str:
        run = self._root.fresh_name("run-")
        with self._table_name() as table:
            writer = (
                entries.select("digest", "owner")
                .write.bucketBy(self.buckets, "digest")
                .sortBy("digest")
            )
            writer.saveAsTable(table, format="parquet", path=f"{self._root.uri}/{run}")
        return run

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self._spark.range(0).selectExpr(
                "binary(NULL) AS digest", "id AS owner"
            )
        location = f"{self._root.uri}/{{{','.join(runs)}}}".replace("'", r"\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_COLUMNS}) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog, so runs are temporarily registered as external tables.
        Dropping the table leaves its data files in place.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _publish(self, run_levels: dict[str, int]) -> None:
        version = self._version + 1
        manifest = {
            "version": version,
            "buckets": self.buckets,
            "run_levels": run_levels,
        }
        self._root.publish_text(
            f"_versions/{version:010d}.json", json.dumps(manifest, indent=1)
        )
        self._version, self.run_levels = version, run_levels


class LevelledIndex(DigestIndex):
    """LSM-style index for many batches: once a level has `fan_in` runs, they are compacted into one at the next level.

    Each batch is anti-joined against every run in turn. Both the run count and write amplification are logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, path, buckets)
        self.fan_in = fan_in

    def add(self, batch: DataFrame) -> None:
        """Append a batch's new digests as a level-0 run, then compact any full levels."""
        super().add(batch)
        while full_levels := [
            level
            for level, n in Counter(self.run_levels.values()).items()
            if n >= self.fan_in
        ]:
            self._compact(min(full_levels))

    def retired_runs(self) -> list[str]:
        """Return the paths of unreferenced runs left by earlier jobs. They are safe to delete while no job is active."""
        runs = [name for name in self._root.names() if name.startswith("run-")]
        return [
            f"{self._root.path}/{run}" for run in runs if run not in self.run_levels
        ]

    def _tables(self) -> list[DataFrame]:
        return [self._read([run]) for run in self.run_levels]

    def _compact(self, level: int) -> None:
        runs = [run for run, run_level in self.run_levels.items() if run_level == level]
        # Grouping by digest forces a bucketed scan with one task per bucket, so each bucket is written as one file.
        merged_run = self._write(self._read(runs).dropDuplicates(["digest"]))
        remaining_runs = {
            run: run_level
            for run, run_level in self.run_levels.items()
            if run_level != level
        }
        self._publish(remaining_runs | {merged_run: level + 1})
        for run in runs:
            self._root.discard(run)
