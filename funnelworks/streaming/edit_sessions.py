"""Incremental sessionisation of each lead's edits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import DAY_SECONDS, monday_of, week_start
from funnelworks.operators.spans import merge_spans
from funnelworks.sources.table import Since, Table
from funnelworks.streaming.ledger import Ledger, filter_by_keys
from funnelworks.streaming.live_table import LiveTable, record

_JOURNAL_SCHEMA = "id string, updated_at_dt timestamp_ntz, status_id string, batch_id bigint, week date"
_SESSION_SCHEMA = """
    id string, first_at timestamp_ntz, last_at timestamp_ntz, n_changes bigint, statuses array<string>, end_week date
"""


class EditSessions(LiveTable):
    """Merges each batch's previously unseen changes into the existing sessions of the affected leads.

    A gap of more than `max_gap` seconds ends a session. Sessions are partitioned by end week; those that
    ended too long before the batch's earliest change to be affected by it are pruned from the read.
    """

    def __init__(self, spark: SparkSession, target: str, max_gap: int):
        super().__init__(target)
        self.max_gap = max_gap
        self.journal = Table(
            spark, f"{target}/journal", _JOURNAL_SCHEMA, partition_by="week"
        )
        self.sessions = Ledger(
            spark, f"{target}/sessions", _SESSION_SCHEMA, partition_by="end_week"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.distinct().withColumns(
            {"batch_id": lit(batch_id), "week": week_start("updated_at_dt")}
        )
        weeks = record(self.journal, changes_df, batch_id)
        if not weeks or self.sessions.entries.progress == batch_id:
            return
        lead_ids_df = (
            self.journal.read(weeks).filter(col("batch_id") == batch_id).select("id")
        )
        new_changes_df = (
            filter_by_keys(self.journal.read(weeks), lead_ids_df)
            .groupBy(*self.columns)
            .agg(*named_exprs(first_batch="min(batch_id)"))
            .filter(col("first_batch") == batch_id)
            .select(
                "id",
                *named_exprs(
                    first_at="updated_at_dt",
                    last_at="updated_at_dt",
                    n_changes="1L",
                    statuses="array(status_id)",
                ),
            )
        )
        affected_partitions = Since(
            monday_of(min(weeks) - timedelta(days=self.max_gap // DAY_SECONDS + 1))
        )
        existing_df = self.sessions.read(affected_partitions, lead_ids_df)
        merged_df = merge_spans(
            existing_df.select(new_changes_df.columns).union(new_changes_df),
            self.max_gap,
            *named_exprs(
                n_changes="sum(n_changes)",
                statuses="array_distinct(flatten(collect_set(statuses)))",
            ),
        )
        self.sessions.revise(
            existing_df,
            merged_df.withColumn("end_week", week_start("last_at")),
            progress=batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "id",
            *named_exprs(session_start="first_at", session_end="last_at"),
            "n_changes",
            *named_exprs(n_statuses="CAST(size(statuses) AS bigint)"),
        )
