"""Incrementally maintained inactivity alerts for open leads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, make_dt_interval, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import is_closed
from funnelworks.functions.times import DAY_SECONDS, epoch_seconds, week_start
from funnelworks.operators.spans import merge_spans
from funnelworks.sources.table import Since
from funnelworks.streaming.ledger import Ledger
from funnelworks.streaming.live_table import LiveTable

_ACTIVITY_PERIOD_SCHEMA = """
    id string, first_at timestamp_ntz, last_at timestamp_ntz, closed_at timestamp_ntz,
    resumed_at timestamp_ntz, settled_week date
"""
_LEAD_OPEN_CONDITION = "NOT closed_at <=> last_at"


class IdleAlerts(LiveTable):
    """Stores each lead's activity periods and alerts on the gap after any period that leaves the lead open.

    No gap within a period exceeds `idle_days`. An alert is raised once the maximum event time across all leads passes
    its alert time, resolved when the next period starts, and retracted if a late row merges the two periods.

    Periods are partitioned by the last week whose changes can still affect them, and a batch updates only those of
    its own leads. It also stores the maximum event time, which raises other leads' alerts without rewriting their rows.
    """

    def __init__(self, spark: SparkSession, target: str, idle_days: int):
        super().__init__(target)
        self.idle_days = idle_days
        self.spells = Ledger(
            spark,
            f"{target}/spells",
            _ACTIVITY_PERIOD_SCHEMA,
            partition_by="settled_week",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        closed_at = when(is_closed(), col("updated_at_dt")).alias("closed_at")
        return df.select(
            "id",
            *named_exprs(first_at="updated_at_dt", last_at="updated_at_dt"),
            closed_at,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_week, batch_max_time = batch_df.agg(
            week_start(F.min("first_at")), epoch_seconds(F.max("last_at"))
        ).first()
        if first_week is None:
            return
        max_event_time = max(
            ts
            for ts in (batch_max_time, self.spells.entries.progress)
            if ts is not None
        )
        existing_df = self.spells.read(Since(first_week), batch_df.select("id"))
        periods_df = merge_spans(
            existing_df.select(*batch_df.columns).union(batch_df),
            self.idle_days * DAY_SECONDS,
            *named_exprs(closed_at="max(closed_at)"),
        )
        settled_at = expr(f"IF({_LEAD_OPEN_CONDITION}, resumed_at, last_at)")
        periods_df = periods_df.withColumn(
            "resumed_at",
            expr("lead(first_at) OVER (PARTITION BY id ORDER BY first_at)"),
        )
        periods_df = periods_df.withColumn(
            "settled_week", coalesce(week_start(settled_at), lit(date.max))
        )
        self.spells.revise(existing_df, periods_df, progress=max_event_time)

    def result(self) -> DataFrame:
        return (
            self.spells.read()
            .withColumn(
                "alert_at", col("last_at") + make_dt_interval(lit(self.idle_days))
            )
            .filter(
                expr(_LEAD_OPEN_CONDITION)
                & (epoch_seconds("alert_at") < lit(self.spells.entries.progress))
            )
            .selectExpr("id", "last_at AS idle_since", "alert_at", "resumed_at")
        )
