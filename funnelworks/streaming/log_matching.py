"""Streaming reconciliation of transitions against the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from funnelworks.functions.times import week_start
from funnelworks.sources.crm import LOG_TABLES
from funnelworks.sources.table import Table
from funnelworks.streaming.ledger import Ledger, filter_by_keys
from funnelworks.streaming.live_table import LiveTable, record

_DELIVERY_SCHEMA = "id string, updated_at_dt timestamp_ntz, status_id string, ts_captured timestamp_ntz"


class LogMatching(LiveTable):
    """Confirms each delivered transition with the first matching change that arrived within `tolerance` seconds of it.

    Rows are partitioned by arrival week, and changes near a week boundary are written to both weeks. A batch therefore
    reads little more than the current week, and rematches only its own events. Transitions are written immediately
    and remain unconfirmed until a matching change arrives.
    """

    logs = LOG_TABLES
    columns = (*LiveTable.columns, "ts_captured")

    def __init__(self, spark: SparkSession, target: str, tolerance: int):
        super().__init__(target)
        self.tolerance = make_dt_interval(secs=lit(tolerance))
        confirmation_schema = "confirmed boolean, confirmed_at timestamp_ntz"
        self.journal = Table(
            spark,
            f"{target}/journal",
            f"{_DELIVERY_SCHEMA}, is_change boolean, week date",
            "week",
        )
        self.deliveries = Ledger(
            spark,
            f"{target}/deliveries",
            f"{_DELIVERY_SCHEMA}, {confirmation_schema}, week date",
            "week",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        arrival_ts = col("ts_captured")
        is_change = col("log_name") == "lead_changes"
        first_week = week_start(arrival_ts - self.tolerance)
        last_week = week_start(arrival_ts + self.tolerance)
        weeks_in_tolerance = sequence(first_week, last_week, expr("INTERVAL 7 DAYS"))
        weeks = when(is_change, weeks_in_tolerance).otherwise(
            array(week_start(arrival_ts))
        )
        return df.select(
            *self.columns, is_change.alias("is_change"), explode(weeks).alias("week")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if weeks := record(self.journal, batch_df.distinct(), batch_id):
            event_keys_df = batch_df.select("id", "updated_at_dt", "status_id", "week")
            matched_df = self._match(
                filter_by_keys(self.journal.read(weeks), event_keys_df)
            )
            self.deliveries.revise(
                self.deliveries.read(weeks, event_keys_df), matched_df
            )

    def result(self) -> DataFrame:
        return self.deliveries.read().drop("week", "copies")

    def _match(self, df: DataFrame) -> DataFrame:
        """Match with an as-of lookup, because a join would pair every delivery of an event with every other.

        Each transition is sorted among the changes at the start of its tolerance window and matched to the next one.
        """
        arrival_ts = col("ts_captured")
        is_change = col("is_change")
        sort_ts = when(is_change, arrival_ts).otherwise(arrival_ts - self.tolerance)
        desc_window = Window.partitionBy(
            "id", "updated_at_dt", "status_id", "week"
        ).orderBy(sort_ts.desc())
        return (
            df.withColumn(
                "next_change", F.min(when(is_change, arrival_ts)).over(desc_window)
            )
            .filter(~is_change)
            .distinct()
            .withColumn(
                "confirmed_at",
                when(
                    col("next_change") <= arrival_ts + self.tolerance,
                    col("next_change"),
                ),
            )
            .withColumn("confirmed", isnotnull("confirmed_at"))
        )
