"""Shared components of the streaming jobs: a resumable query and a journal of ingested rows."""

from abc import ABC, abstractmethod
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from funnelworks.sources.table import Table

# Number of batch directories a table or partition can accumulate before they are compacted into one.
MAX_FOLDERS = 24


class LiveTable(ABC):
    """Base class for a result maintained by a streaming query, with its tables and checkpoint under `target`.

    After a restart, Spark replays the last micro-batch with the same ID, so `apply` must be idempotent.
    """

    logs: tuple[str, ...] = ("lead_changes",)
    columns: tuple[str, ...] = ("id", "updated_at_dt", "status_id")
    output_mode = "append"

    def __init__(self, target: str):
        self.target = target

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build the writer, ready for a trigger and `start()`, for a stream of `logs` with `columns` and `log_name`."""
        return (
            self.prepare(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self.apply)
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Only projections and filters applied here are pushed down."""
        return df.select(*self.columns)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last applied micro-batch."""


def record(journal: Table, df: DataFrame, batch_id: int) -> list[date]:
    """Idempotently append a batch to a table partitioned by week or date, and return the affected partitions."""
    if journal.progress != batch_id:
        if partitions_to_compact := get_partitions_to_compact(journal):
            journal.replace(journal.read(partitions_to_compact), partitions_to_compact)
        journal.append(df, progress=batch_id)
        # Delete the replaced directories only after the append, because `df` may read from them.
        if partitions_to_compact:
            journal.clear_retired()
    return journal.last_written()


def get_partitions_to_compact(table: Table) -> list[date]:
    """Return the partitions that have at least `MAX_FOLDERS` directories."""
    return [
        partition
        for partition, n_folders in Counter(table.partitions()).items()
        if n_folders >= MAX_FOLDERS
    ]
