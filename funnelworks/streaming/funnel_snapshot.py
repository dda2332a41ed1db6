"""Incrementally maintained weekly snapshot table."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.text import parse_bigint
from funnelworks.operators.repeats import replicate_rows
from funnelworks.plans.snapshot.movements import (
    SnapshotScope,
    select_candidates_in_scope,
)
from funnelworks.plans.snapshot.rows import build_snapshot_rows
from funnelworks.plans.snapshot.store import SNAPSHOT_SCHEMA
from funnelworks.sources.crm import LOG_TABLES
from funnelworks.sources.folders import scratch_folder
from funnelworks.sources.sizing import tasks_sized_for
from funnelworks.sources.table import Table
from funnelworks.streaming.ledger import Ledger, filter_by_keys
from funnelworks.streaming.live_table import LiveTable, record

_JOURNAL_SCHEMA = """
    id string, pipeline_id string, is_new boolean, is_loss boolean, old_status_id string, status_id string,
    upd timestamp_ntz, created_at_dt timestamp_ntz, name string, custom_fields string, dt date
"""


class LiveSnapshot(LiveTable):
    """Journals the log rows that can affect the snapshot and recomputes the leads and weeks in each batch.

    A lead's snapshot rows for a week depend only on its log rows for that week, so all other rows are unchanged.
    """

    logs = LOG_TABLES
    columns = (
        *LiveTable.columns,
        "pipeline_id",
        "old_status_id",
        "created_at_dt",
        "name",
        "custom_fields",
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        cards: DataFrame,
        stages: DataFrame,
        scope: SnapshotScope,
    ):
        super().__init__(target)
        self.cards = cards
        self.stages = stages
        self.scope = scope
        self.journal = Table(
            spark, f"{target}/journal", _JOURNAL_SCHEMA, partition_by="dt"
        )
        self.snapshot = Ledger(
            spark, f"{target}/snapshot", SNAPSHOT_SCHEMA, partition_by="dt"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return select_candidates_in_scope(df, self.stages, self.scope)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if weeks := record(self.journal, batch_df.distinct(), batch_id):
            # Read the batch back from the journal, since each reuse of `batch_df` would rescan both logs.
            added_df, existing_df = self.journal.read_last_written()
            lead_id = parse_bigint("id").alias("lead_id")
            affected_keys_df = added_df.select("dt", lead_id)
            candidates_df = added_df.unionByName(
                filter_by_keys(existing_df.select("*", lead_id), affected_keys_df).drop(
                    "lead_id"
                )
            )
            # The added rows are aggregated map-side, so limit the input size of each task.
            with scratch_folder(batch_df.sparkSession), tasks_sized_for(added_df):
                snapshot_df = build_snapshot_rows(
                    candidates_df, self.cards, self.stages, self.scope
                )
                self.snapshot.revise(
                    self.snapshot.read(weeks, affected_keys_df), snapshot_df
                )

    def result(self) -> DataFrame:
        return replicate_rows(self.snapshot.read(), "copies")
