"""Incrementally maintained hourly counts of entries into each stage."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import hour_start, seconds_between, week_start
from funnelworks.operators.ladders import STAGE_KEY, get_stage_names
from funnelworks.sources.folders import materialise, scratch_folder
from funnelworks.sources.table import Table
from funnelworks.streaming.ledger import Ledger, filter_by_keys
from funnelworks.streaming.live_table import LiveTable, record

_ENTRY_SCHEMA = """
    id string, pipeline_id string, status_id string, updated_at_dt timestamp_ntz, ts_captured timestamp_ntz, week date
"""
_COUNT_SCHEMA = """
    hour_start timestamp_ntz, pipeline_id string, status_id string, status_name string,
    n_on_time bigint, n_late bigint, week date
"""


class HourlyEntries(LiveTable):
    """Counts distinct stage entries, marking one as late if its first delivery took more than `max_delay` seconds.

    Late entries are also written to a separate table. Lateness is computed from event time and capture time,
    so it doesn't depend on batch boundaries. Each batch recomputes only the hours and stages it contains.
    """

    logs = ("status_transitions",)
    columns = (*LiveTable.columns, "pipeline_id", "ts_captured")

    def __init__(
        self, spark: SparkSession, target: str, stages: DataFrame, max_delay: int
    ):
        super().__init__(target)
        self.stages, self.max_delay = stages, max_delay
        self.journal = Table(
            spark, f"{target}/journal", _ENTRY_SCHEMA, partition_by="week"
        )
        self.counts = Ledger(
            spark, f"{target}/counts", _COUNT_SCHEMA, partition_by="week"
        )
        self.late = Ledger(spark, f"{target}/late", _ENTRY_SCHEMA, partition_by="week")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.fillna("", "pipeline_id")
        weeks = record(self.journal, _get_first_deliveries(batch_df), batch_id)
        if not weeks:
            return
        hour = hour_start("updated_at_dt").alias("hour_start")
        entry_key = ["id", *STAGE_KEY, "updated_at_dt"]
        affected_keys_df = batch_df.select(hour, *STAGE_KEY)
        is_late = seconds_between("updated_at_dt", "ts_captured") > self.max_delay
        with scratch_folder(batch_df.sparkSession):
            deliveries_df = filter_by_keys(
                self.journal.read(weeks).select("*", hour), affected_keys_df
            )
            entries_df = materialise(
                _get_first_deliveries(deliveries_df).withColumn("is_late", is_late)
            )
            counts_df = (
                entries_df.groupBy("week", hour, *STAGE_KEY)
                .agg(
                    *named_exprs(
                        n_on_time="count_if(NOT is_late)", n_late="count_if(is_late)"
                    )
                )
                .join(get_stage_names(self.stages), STAGE_KEY, "left")
                .fillna("", "status_name")
            )
            self.counts.revise(self.counts.read(weeks, affected_keys_df), counts_df)
            self.late.revise(
                self.late.read(weeks, entries_df.select(entry_key)),
                entries_df.filter("is_late"),
            )

    def result(self) -> DataFrame:
        return self.counts.read().drop("week", "copies")


def _get_first_deliveries(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id", *STAGE_KEY, "updated_at_dt")
        .agg(*named_exprs(ts_captured="min(ts_captured)"))
        .withColumn("week", week_start("updated_at_dt"))
    )
