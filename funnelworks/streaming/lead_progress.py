"""Streaming aggregation of each lead's current and furthest stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from funnelworks.functions.statuses import is_lost
from funnelworks.functions.times import epoch_seconds
from funnelworks.operators.ladders import join_ladder
from funnelworks.operators.states import encode_state_order
from funnelworks.sources.table import Table
from funnelworks.streaming.live_table import MAX_FOLDERS, LiveTable

_UPDATE_SCHEMA = """
    id string, funnel_id bigint, status_id string, last_change_at timestamp_ntz, furthest_position int,
    furthest_at timestamp_ntz, ever_lost boolean, batch_id bigint
"""

# Exceeds the number of seconds between any two timestamps.
_ALL_SECONDS = 2**39


class LeadProgress(LiveTable):
    """A streaming aggregation with one state row per lead and funnel.

    After each micro-batch, the changed leads are appended to `updates` with the batch ID for downstream
    consumers. The work per batch therefore scales with the batch size rather than the full history.
    """

    columns = (*LiveTable.columns, "pipeline_id")
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str, stages: DataFrame):
        super().__init__(target)
        self.stages = stages
        self.updates = Table(spark, f"{target}/updates", _UPDATE_SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        non_lost_position = when(~is_lost(), col("position"))
        furthest_sort_key = non_lost_position * _ALL_SECONDS - epoch_seconds(
            "updated_at_dt"
        )
        return (
            join_ladder(df, self.stages, "funnel_id", "position")
            .groupBy("id", "funnel_id")
            .agg(
                max_by("status_id", encode_state_order(stage_no="position")).alias(
                    "status_id"
                ),
                F.max("updated_at_dt").alias("last_change_at"),
                coalesce(F.max(non_lost_position), lit(0)).alias("furthest_position"),
                max_by("updated_at_dt", furthest_sort_key).alias("furthest_at"),
                bool_or(is_lost()).alias("ever_lost"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.updates.progress == batch_id:
            # This batch is already written, but Spark commits the aggregation state only if it is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if len(self.updates.folders()) >= MAX_FOLDERS:
            self.updates.replace(self._latest_updates())
            self.updates.clear_retired()
        self.updates.append(
            batch_df.withColumn("batch_id", lit(batch_id)), progress=batch_id
        )

    def result(self) -> DataFrame:
        return self._latest_updates().drop("batch_id")

    def _latest_updates(self) -> DataFrame:
        updates_df = self.updates.read()
        latest = max_by(struct(*updates_df.drop("id", "funnel_id").columns), "batch_id")
        return (
            updates_df.groupBy("id", "funnel_id")
            .agg(latest.alias("latest"))
            .select("id", "funnel_id", "latest.*")
        )
