"""Write the snapshot table, which is partitioned by week."""

from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from funnelworks.functions.text import parse_bigint
from funnelworks.operators.calendars import get_logged_weeks
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.plans.snapshot.rows import SNAPSHOT_COLUMNS, snapshot_rows
from funnelworks.sources.crm import CATALOG_PREFIX, Crm
from funnelworks.sources.folders import make_temp_path, materialise
from funnelworks.sources.named_table import NamedTable
from funnelworks.sources.table import Table

SNAPSHOT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SNAPSHOT_COLUMNS.items()
)


def get_snapshot_table(spark: SparkSession, target: str | None = None) -> Table:
    """Return the snapshot table at a path or `catalog:<name>`, defaulting to a new table in the shared directory."""
    if target and target.startswith(CATALOG_PREFIX):
        return NamedTable(
            spark,
            target.removeprefix(CATALOG_PREFIX),
            SNAPSHOT_SCHEMA,
            partition_by="dt",
        )
    return Table(
        spark,
        target or make_temp_path(spark, "snapshot"),
        SNAPSHOT_SCHEMA,
        partition_by="dt",
    )


def replace_weeks(
    table: Table,
    crm: Crm,
    scope: SnapshotScope,
    progress: Any = None,
    leads: DataFrame | None = None,
) -> None:
    """Recompute the scope's weeks and overwrite them for its funnel only. On failure, existing rows are unchanged.

    For an incremental update, pass the `id`s whose log rows or cards changed as `leads`; other leads' rows are kept.
    The snapshot identifies leads by numeric id, so all ids with the same numeric values and all non-numeric ids
    are recomputed.
    """
    in_scope = (
        lit(True) if scope.funnel_id is None else col("pipeline_id") == scope.funnel_id
    )
    if leads is None:
        table.replace_where(in_scope, snapshot_rows(crm, scope), scope.weeks, progress)
        return
    changed_crm = replace(
        crm,
        logs=with_changed_flag(crm.logs, parse_bigint("id"), leads).filter("changed"),
    )
    recomputed = materialise(snapshot_rows(changed_crm, scope).hint("rebalance", "dt"))
    existing = with_changed_flag(table.read(scope.weeks), col("lead_id"), leads)
    unchanged = existing.filter(~(in_scope & col("changed")).eqNullSafe(True))
    table.replace(
        recomputed.union(unchanged.select(*SNAPSHOT_COLUMNS)),
        scope.weeks,
        progress,
        divided=True,
    )


def with_changed_flag(df: DataFrame, numeric_id: Column, leads: DataFrame) -> DataFrame:
    """Add a `changed` flag that is true where `numeric_id` is null or matches the numeric value of an `id` in `leads`."""
    changed_ids = broadcast_if_small(
        leads.select(parse_bigint("id").alias("changed_no")).distinct()
    )
    joined = df.join(changed_ids, numeric_id == col("changed_no"), "left")
    return joined.withColumn(
        "changed", numeric_id.isNull() | isnotnull("changed_no")
    ).drop("changed_no")


def backfill(
    table: Table, crm: Crm, scope: SnapshotScope, weeks_per_write: int
) -> list[date]:
    """Write the weeks in scope that no earlier backfill of the funnel has completed, and return those weeks.

    Each batch scans the logs once and checkpoints its weeks, including empty ones, so an interruption loses at most
    `weeks_per_write` weeks of work. The latest week in the logs may still receive rows and is never marked complete.
    """
    logged_weeks = get_logged_weeks(crm.logs)
    funnel_key = str(scope.funnel_id)
    progress = table.progress or {}
    completed = {date.fromisoformat(week) for week in progress.get(funnel_key, [])}
    pending = [
        week
        for week in logged_weeks
        if week not in completed and (scope.weeks is None or week in scope.weeks)
    ]
    for start in range(0, len(pending), weeks_per_write):
        batch = pending[start : start + weeks_per_write]
        completed.update(week for week in batch if week != logged_weeks[-1])
        replace_weeks(
            table,
            crm,
            replace(scope, weeks=batch),
            progress | {funnel_key: sorted(map(str, completed))},
        )
    return pending
