"""Streaming results with row-level updates, stored as a changelog of inserts and retractions."""

from collections.abc import Container
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from funnelworks.sources.table import Table
from funnelworks.streaming.live_table import get_partitions_to_compact


class Ledger:
    """A date-partitioned changelog table where each batch writes only changed rows, regardless of history size.

    Each record in `entries` has a `copies` count, negative for a retraction. A row's multiplicity is the sum of its
    counts. Partitions that accumulate many batches are compacted by summing their entries.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.entries = Table(spark, path, f"{schema}, copies bigint", partition_by)
        self._columns = self.entries.schema.names[:-1]

    def read(
        self,
        partitions: Container[date] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the distinct current rows with their `copies`, optionally filtered by `partitions` and `keys_df`."""
        entries_df = self.entries.read(partitions)
        return self._summed(
            entries_df if keys_df is None else filter_by_keys(entries_df, keys_df)
        )

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, progress: Any = None
    ) -> None:
        """Replace `old_df`, as returned by `read`, with `new_df`. If `new_df` lacks `copies`, it defaults to 1.

        Only the delta is written, so recomputing the same rows appends nothing.
        """
        if "copies" not in new_df.columns:
            new_df = new_df.withColumn("copies", lit(1))
        retractions_df = old_df.select(*self._columns, -col("copies"))
        self.entries.append(
            self._summed(new_df.select(*self._columns, "copies").union(retractions_df)),
            progress,
        )
        if partitions_to_compact := get_partitions_to_compact(self.entries):
            self.entries.replace(
                self.read(partitions_to_compact), partitions_to_compact
            )
            self.entries.clear_retired()

    def _summed(self, entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.groupBy(self._columns)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies <> 0")
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a null-safe left semi join on all columns of `keys_df`."""
    distinct_keys_df = keys_df.distinct().toDF(
        *(f"wanted_{name}" for name in keys_df.columns)
    )
    return df.join(
        distinct_keys_df,
        expr(" AND ".join(f"{name} <=> wanted_{name}" for name in keys_df.columns)),
        "left_semi",
    )
