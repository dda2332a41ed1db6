"""Maintain a table of each lead's current state by incrementally merging in the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, trunc

from funnelworks.functions.columns import named_exprs
from funnelworks.operators.ladders import join_ladder
from funnelworks.sources.arrivals import get_changed_period_digests
from funnelworks.sources.folders import materialise
from funnelworks.sources.table import Table

# `sort` and `ts_captured` are stored to break ties with late-arriving rows updated in the same second.
STATE_SCHEMA = """
    id string, pipeline_id string, status_id string, name string, custom_fields string,
    updated_at_dt timestamp_ntz, first_change_at timestamp_ntz, sort bigint, ts_captured timestamp_ntz
"""

# Maximum number of batches the table can accumulate before it is compacted.
MAX_BATCHES = 12

_PRECEDENCE_COLUMNS = [
    "updated_at_dt",
    "sort",
    "ts_captured",
    "status_id",
    "pipeline_id",
    "name",
    "custom_fields",
]


def changes_to_states(
    changes: DataFrame, stages: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert each change to a state row as if it were the lead's only change, passing through `extra_columns`."""
    return join_ladder(changes, stages, "sort", how="left").selectExpr(
        "id", *_PRECEDENCE_COLUMNS, "updated_at_dt AS first_change_at", *extra_columns
    )


def get_current_states(table: Table) -> DataFrame:
    """Return the latest state per lead, merging on read because the table also holds superseded states."""
    return _merge_states(table.read(), "id").select(table.schema.names)


def merge_by_month(table: Table, changes: DataFrame, stages: DataFrame) -> list[str]:
    """Merge the change log one arrival month at a time, oldest first, and return the months merged.

    Each merge appends states only for the leads in its batch, and the table is periodically compacted to one row per
    lead. Each merge also records a digest of the month's rows. A month is skipped only if its digest is unchanged, so
    an interrupted load resumes where it stopped and a month whose rows have changed is merged again.
    """
    month = trunc(to_date("ts_captured"), "month")
    merged_digests = table.progress or {}
    pending_digests = get_changed_period_digests(changes, month, merged_digests)
    # Build all batches in a single scan of the log, each pre-aggregated to one row per lead.
    states = changes_to_states(
        changes.filter(month.isin(list(pending_digests))).withColumn("month", month),
        stages,
        "month",
    )
    batches = materialise(_merge_states(states, "month", "id"), partition_by="month")
    for month_start, digest in pending_digests.items():
        if len(table.folders()) >= MAX_BATCHES:
            table.replace(get_current_states(table))
        merged_digests[str(month_start)] = digest
        table.append(
            batches.filter(col("month") == month_start), progress=merged_digests
        )
    return [f"{month_start:%Y-%m}" for month_start in pending_digests]


def _merge_states(states: DataFrame, *keys: str) -> DataFrame:
    return (
        states.groupBy(*keys)
        .agg(
            *named_exprs(
                latest=f"max(struct({', '.join(_PRECEDENCE_COLUMNS)}))",
                first_change_at="min(first_change_at)",
            )
        )
        .select(*keys, "latest.*", "first_change_at")
    )
