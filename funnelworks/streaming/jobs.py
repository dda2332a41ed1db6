"""Streaming jobs that read from a source directory.

Each job stores its tables and checkpoint under `target` (by default a new path in the shared directory), processes all
available input, and returns the result. A single-file log is split into `batches` micro-batches. When rerun with the
same `target`, a job resumes from its checkpoint and processes only new log rows.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.snapshot.movements import MAIN_FUNNEL_ID, SnapshotScope
from funnelworks.sources.crm import read_table, read_tables
from funnelworks.sources.folders import make_temp_path
from funnelworks.streaming.change_dedup import DeduplicatedChanges
from funnelworks.streaming.edit_sessions import EditSessions
from funnelworks.streaming.feeds import run_stream
from funnelworks.streaming.funnel_snapshot import LiveSnapshot
from funnelworks.streaming.hourly_entries import HourlyEntries
from funnelworks.streaming.idle_alerts import IdleAlerts
from funnelworks.streaming.lead_progress import LeadProgress
from funnelworks.streaming.log_matching import LogMatching


def stream_funnel_snapshot(
    spark: SparkSession,
    source: str,
    *,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Maintain the snapshot table continuously instead of once a week.

    Late-arriving rows update their week, no matter how old. The result equals a backfill of the rows read so far.
    """
    cards, stages = read_tables(spark, source, "lead_cards", "funnel_stages")
    table = LiveSnapshot(
        spark,
        target or make_temp_path(spark, "live-snapshot"),
        cards,
        stages,
        SnapshotScope(funnel_id),
    )
    return run_stream(spark, source, table, batches)


def stream_change_dedup(
    spark: SparkSession, source: str, *, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Deduplicate an at-least-once change feed into a table that holds each change exactly once.

    Rows are duplicates if they differ only in arrival time.
    """
    return run_stream(
        spark,
        source,
        DeduplicatedChanges(spark, target or make_temp_path(spark, "landed-changes")),
        batches,
    )


def stream_lead_progress(
    spark: SparkSession, source: str, *, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Publish each lead's funnel progress to downstream systems as it changes.

    Returns one row per lead and funnel, with its current stage, its furthest stage, and whether it was ever lost.
    """
    stages = read_table(spark, source, "funnel_stages")
    table = LeadProgress(
        spark, target or make_temp_path(spark, "lead-progress"), stages
    )
    return run_stream(spark, source, table, batches)


def stream_hourly_stage_entries(
    spark: SparkSession,
    source: str,
    *,
    late_hours: int = 24,
    target: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Count hourly entries into each stage for a live chart.

    Returns one row per hour, funnel and status. Entries more than `late_hours` late are counted and stored separately.
    """
    stages = read_table(spark, source, "funnel_stages")
    table = HourlyEntries(
        spark,
        target or make_temp_path(spark, "hourly-entries"),
        stages,
        late_hours * 3600,
    )
    return run_stream(spark, source, table, batches)


def stream_log_matching(
    spark: SparkSession,
    source: str,
    *,
    tolerance_seconds: int = 3600,
    target: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Reconcile the transition feed with the change feed to detect delayed or missing changes.

    Returns one row per delivered transition, confirmed if a matching change arrived within `tolerance_seconds`.
    """
    table = LogMatching(
        spark, target or make_temp_path(spark, "log-matching"), tolerance_seconds
    )
    return run_stream(spark, source, table, batches)


def stream_edit_sessions(
    spark: SparkSession,
    source: str,
    *,
    gap_minutes: int = 30,
    target: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Sessionize lead changes to count interactions rather than individual saves.

    Returns one row per session: consecutive changes to a lead that are at most `gap_minutes` apart.
    """
    table = EditSessions(
        spark, target or make_temp_path(spark, "edit-sessions"), gap_minutes * 60
    )
    return run_stream(spark, source, table, batches)


def stream_idle_alerts(
    spark: SparkSession,
    source: str,
    *,
    idle_days: int = 7,
    target: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Alert on open leads with no recent activity.

    Returns one row per idle period longer than `idle_days`, with the time activity resumed, if it has.
    """
    table = IdleAlerts(spark, target or make_temp_path(spark, "idle-alerts"), idle_days)
    return run_stream(spark, source, table, batches)
