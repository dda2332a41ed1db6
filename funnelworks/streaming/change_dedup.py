"""Streaming deduplication of the change log, storing each change exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_date, to_json, unhex

from funnelworks.functions.columns import named_exprs
from funnelworks.sources.crm import CHANGE_COLUMNS, SCHEMAS
from funnelworks.sources.table import Table
from funnelworks.streaming.live_table import LiveTable, record


class DeduplicatedChanges(LiveTable):
    """Appends the changes in each batch that are not already in the table.

    Batches are anti-joined against the table itself, so executors hold no state and duplicates are detected however
    late they arrive. Duplicates share a change time, so only the SHA-256 digests for the batch's dates are read.
    """

    columns = (*CHANGE_COLUMNS, "ts_captured")

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(target)
        schema = f"{SCHEMAS['lead_changes']}, digest binary, change_date date"
        self.changes = Table(
            spark, f"{target}/changes", schema, partition_by="change_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Hashing JSON keeps null distinct from '' and avoids collisions across column boundaries.
        digest = unhex(sha2(to_json(struct(*CHANGE_COLUMNS)), 256))
        change_date = to_date("updated_at_dt")
        dates = {day for (day,) in batch_df.select(change_date).distinct().collect()}
        new_changes_df = (
            batch_df.groupBy(*CHANGE_COLUMNS)
            .agg(*named_exprs(ts_captured="min(ts_captured)"))
            .withColumns({"digest": digest, "change_date": change_date})
            .join(self.changes.read(dates), "digest", "left_anti")
        )
        record(self.changes, new_changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.changes.read().select(*self.columns)
