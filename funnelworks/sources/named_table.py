"""Tables registered in the catalog so that any SQL client can query them by name."""

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from funnelworks.sources.table import Table


class NamedTable(Table):
    """A date-partitioned table whose current version is exposed as the view `name` in the session catalog.

    Data directories are registered as partitions of the external table `<name>_files`, and the view selects the active
    ones. Each write therefore becomes visible atomically when the view is altered. If a writer fails just before that,
    readers see the previous version until the table is next opened, which refreshes the view.

    A new table is stored at `path`, by default in the session's warehouse. An existing table is resolved by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str | StructType,
        partition_by: str,
        path: str | None = None,
    ):
        self.name, self._files = name, f"{name}_files"
        if spark.catalog.tableExists(self._files):
            path = dict(spark.sql(f"SHOW TBLPROPERTIES {self._files}").collect())[
                "funnelworks.folder"
            ]
        elif spark.catalog.tableExists(name):
            raise ValueError(f"the name {name} is taken by something else")
        super().__init__(
            spark,
            path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}",
            schema,
            partition_by,
        )
        location = self._root.uri.replace("'", r"\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files} ({self.schema.toDDL()}, write string) USING parquet "
            f"PARTITIONED BY (write, {partition_by}) LOCATION '{location}' TBLPROPERTIES (funnelworks.folder '{location}')"
        )
        self._announce()

    def clear_retired(self) -> list[str]:
        """Drop retired partitions from the catalog, then run `Table.clear_retired`."""
        if retired := self.retired_folders():
            self._spark.sql(
                f"ALTER TABLE {self._files} DROP IF EXISTS {', '.join(map(self._partition, retired))}"
            )
        return super().clear_retired()

    def _publish(
        self, manifest: dict, retained: list[str], added: list[str], progress: Any
    ) -> None:
        super()._publish(manifest, retained, added, progress)
        self._announce()

    def _announce(self) -> None:
        folders = self.folders()
        if folders:
            self._spark.sql(
                f"ALTER TABLE {self._files} ADD IF NOT EXISTS {' '.join(map(self._partition, folders))}"
            )
        active_partitions = (
            ", ".join(
                f"'{write_id}/{day}'"
                for write_id, day in map(_parse_partition_values, folders)
            )
            or "NULL"
        )
        self._spark.sql(
            f"{'ALTER' if self._spark.catalog.tableExists(self.name) else 'CREATE'} VIEW {self.name} AS "
            f"SELECT {', '.join(self.schema.names)} FROM {self._files} "
            f"WHERE concat(write, '/', {self.partition_by}) IN ({active_partitions})"
        )

    def _partition(self, folder: str) -> str:
        write_id, day = _parse_partition_values(folder)
        return f"PARTITION (write = '{write_id}', {self.partition_by} = '{day}')"


def _parse_partition_values(folder: str) -> list[str]:
    return [segment.partition("=")[2] for segment in folder.split("/")[-2:]]
