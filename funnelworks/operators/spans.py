"""Sessionize lead activity into spans separated by inactivity gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import epoch_seconds, seconds_between


def merge_spans(spans: DataFrame, max_gap: int, *aggregates: Column) -> DataFrame:
    """Merge each `id`'s spans (`first_at`, `last_at`) that overlap or are at most `max_gap` seconds apart.

    A single event is a zero-length span. The `aggregates` merge the other columns and must accept their own
    output. Spans that start in the same `max_gap`-second bucket always belong together and are pre-aggregated
    before the shuffle, so the window sees one row per lead and bucket regardless of skew.
    """
    agg_exprs = [
        *named_exprs(first_at="min(first_at)", last_at="max(last_at)"),
        *aggregates,
    ]
    lead_window = Window.partitionBy("id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(
            "id", floor(epoch_seconds("first_at") / max(max_gap, 1)).alias("slot")
        )
        .agg(*agg_exprs)
        .withColumn(
            "after_pause", seconds_between(max_previous_end, "first_at") > max_gap
        )
        .withColumn("n_pauses", count_if("after_pause").over(lead_window))
        .groupBy("id", "n_pauses")
        .agg(*agg_exprs)
        .drop("n_pauses")
    )
