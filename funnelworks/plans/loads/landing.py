"""Incrementally ingest a raw log, unchanged, into a landing table partitioned by change date."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from funnelworks.operators.repeats import replicate_rows
from funnelworks.sources.arrivals import get_changed_period_digests
from funnelworks.sources.sizing import tasks_sized_for
from funnelworks.sources.table import Table


def ingest_new_rows(
    table: Table, log: DataFrame, days_per_batch: int | None = None
) -> list[date]:
    """Append new log rows, optionally in batches of `days_per_batch` arrival days, and return the days processed.

    Each batch is committed together with its daily digests, so an interrupted load resumes where it stopped. If a
    previously ingested day has changed, only the rows missing from the table are added, including missing duplicates.
    Existing files are never modified.
    """
    log = log.withColumn("change_date", to_date("updated_at_dt"))
    arrival_date = to_date("ts_captured")
    ingested_digests = table.progress or {}
    pending_digests = get_changed_period_digests(log, arrival_date, ingested_digests)
    for days in batched(pending_digests, days_per_batch or len(pending_digests) or 1):
        reprocessed_days = [day for day in days if str(day) in ingested_digests]
        new_rows = log.filter(
            arrival_date.isin([day for day in days if day not in reprocessed_days])
        )
        if reprocessed_days:
            source_rows = log.filter(arrival_date.isin(reprocessed_days))
            change_dates = {
                day for (day,) in source_rows.select("change_date").distinct().collect()
            }
            new_rows = new_rows.unionByName(
                _except_all(
                    source_rows,
                    table.read(change_dates).filter(
                        arrival_date.isin(reprocessed_days)
                    ),
                )
            )
        ingested_digests |= {str(day): pending_digests[day] for day in days}
        with tasks_sized_for(log):
            table.append(
                new_rows, progress=ingested_digests, copied=not reprocessed_days
            )
    return list(pending_digests)


def _except_all(source_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Like `exceptAll`, but spreads the replication of heavily duplicated rows across tasks."""
    signed_rows = source_rows.withColumn("copies", lit(1)).unionByName(
        existing_rows.withColumn("copies", lit(-1))
    )
    return replicate_rows(
        signed_rows.groupBy(source_rows.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0"),
        "copies",
    )
