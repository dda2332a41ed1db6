"""Snapshot job entry points. Jobs that write rows take a table path or `catalog:<name>` as `target`."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelworks.functions.tags import TagRule
from funnelworks.functions.times import WEEK, arrived_in_week, reported_week
from funnelworks.operators.ladders import build_ladders
from funnelworks.operators.states import deduplicate_per_second
from funnelworks.plans.snapshot.movements import (
    MAIN_FUNNEL_ID,
    SnapshotScope,
    get_first_week_states,
    get_weekly_advances,
)
from funnelworks.plans.snapshot.rows import snapshot_rows
from funnelworks.plans.snapshot.schedule import append_runs, get_run_weeks
from funnelworks.plans.snapshot.store import (
    SNAPSHOT_SCHEMA,
    backfill,
    replace_weeks,
    get_snapshot_table,
)
from funnelworks.sources.crm import (
    CATALOG_PREFIX,
    LOG_TABLES,
    Crm,
    read_table,
    read_tables,
)
from funnelworks.sources.folders import make_temp_path
from funnelworks.sources.named_table import NamedTable

DEFAULT_RUN_DATE = "2024-01-15"


def weekly_funnel_snapshot(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int | None = MAIN_FUNNEL_ID,
    tag_rule: TagRule = TagRule.BOTH,
    landed_logs: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append last week's funnel rows to the snapshot table; this is the scheduled job.

    Covers Monday to Sunday of the week before `run_date` and returns the whole table. The job is not idempotent:
    a rerun duplicates the week, so use `snapshot_week_rerun` to overwrite it. If `landed_logs` is the target of
    `log_landing_by_date`, the week's seven date partitions are read from there, and only cards and stages from `source`.
    """
    week = reported_week(run_date)
    days = [week + timedelta(days=offset) for offset in range(7)]
    crm = (
        Crm.read_landed(spark, source, landed_logs, days)
        if landed_logs
        else Crm.read(spark, source)
    )
    table = get_snapshot_table(spark, target)
    table.append(
        snapshot_rows(crm, SnapshotScope(funnel_id, [week], tag_rule=tag_rule))
    )
    return table.read()


def snapshot_all_funnels(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Append last week's rows for all of the account's funnels in a single run.

    Each funnel uses its own stage order, and a lead that appears in two funnels is processed in each.
    """
    return weekly_funnel_snapshot(
        spark, source, run_date=run_date, funnel_id=None, target=target
    )


def snapshot_week_rerun(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
) -> DataFrame:
    """Recompute one week of one funnel and overwrite only those rows in the snapshot table.

    The overwrite is atomic and leaves other weeks and funnels unchanged. Returns the whole table.
    """
    scope = SnapshotScope(funnel_id, [reported_week(run_date)])
    table = get_snapshot_table(spark, target)
    replace_weeks(table, Crm.read(spark, source), scope)
    return table.read()


def snapshot_week_replace(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
) -> DataFrame:
    """Seed a table with two weeks as originally reported, then restate the second with late-arriving rows.

    A non-empty table gets only the restatement, which is equivalent to `snapshot_week_rerun`.
    """
    week = reported_week(run_date)
    crm = Crm.read(spark, source)
    table = get_snapshot_table(spark, target)
    if not table.partitions():
        replace_weeks(
            table,
            crm.where_logged(arrived_in_week()),
            SnapshotScope(funnel_id, [week - WEEK, week]),
        )
    replace_weeks(table, crm, SnapshotScope(funnel_id, [week]))
    return table.read()


def snapshot_catalog_publish(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
) -> DataFrame:
    """Publish the snapshot of all funnels as the catalog table `target`, for any SQL client to read.

    An empty table is seeded with every week as originally reported. One funnel's week is then recomputed from the
    full logs, and the data that this run replaced is deleted. If the source is a directory, its tables are first
    registered as temporary views. Returns the published table as queried through SQL.
    """
    scope = SnapshotScope(funnel_id, [reported_week(run_date)])
    temp_prefix = f"crm_{uuid.uuid4().hex}_"
    if not source.startswith(CATALOG_PREFIX):
        for name in (*LOG_TABLES, "lead_cards", "funnel_stages"):
            read_table(spark, source, name).createTempView(temp_prefix + name)
        source = CATALOG_PREFIX + temp_prefix
    name = target.removeprefix(CATALOG_PREFIX) if target else f"{temp_prefix}snapshot"
    path = None if target else make_temp_path(spark, "snapshot")
    crm = Crm.read(spark, source)
    table = NamedTable(spark, name, SNAPSHOT_SCHEMA, "dt", path)
    if not table.partitions():
        table.append(
            snapshot_rows(
                crm.where_logged(arrived_in_week()), SnapshotScope(funnel_id=None)
            )
        )
    replace_weeks(table, crm, scope)
    table.clear_retired()
    return spark.sql(f"SELECT * FROM {name}")


def snapshot_backfill(
    spark: SparkSession,
    source: str,
    *,
    funnel_id: int = MAIN_FUNNEL_ID,
    weeks_per_write: int = 26,
    target: str | None = None,
) -> DataFrame:
    """Backfill the snapshot table from the full log history.

    Given the `target` of an interrupted backfill, it resumes with the remaining weeks.
    """
    table = get_snapshot_table(spark, target)
    backfill(table, Crm.read(spark, source), SnapshotScope(funnel_id), weeks_per_write)
    return table.read()


def snapshot_scheduled_appends(
    spark: SparkSession,
    source: str,
    *,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
) -> DataFrame:
    """Replay all scheduled runs against one snapshot table.

    Returns one row per run, with the number of rows it wrote and the final row count of its week. A run with a
    malformed date writes nothing.
    """
    runs = read_table(spark, source, "job_runs")
    return append_runs(
        get_snapshot_table(spark, target),
        Crm.read(spark, source),
        runs,
        SnapshotScope(funnel_id),
    )


def new_lead_stages(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
) -> DataFrame:
    """Return a week's snapshot rows for the stages reached by leads created that week.

    One row per card and stage, up to the lead's latest non-lost stage.
    """
    return _build_snapshot_subset(
        spark,
        source,
        SnapshotScope(funnel_id, [reported_week(run_date)], is_new=True, is_loss=False),
    )


def new_lead_losses(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
) -> DataFrame:
    """Return a week's snapshot rows for leads lost in the week they were created.

    The rows include the custom fields, which contain the loss reason.
    """
    return _build_snapshot_subset(
        spark,
        source,
        SnapshotScope(funnel_id, [reported_week(run_date)], is_new=True, is_loss=True),
    )


def older_lead_stages(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
) -> DataFrame:
    """Return a week's snapshot rows for the stages reached by leads created in earlier weeks.

    One row per card and stage newly reached by advancing or reopening.
    """
    return _build_snapshot_subset(
        spark,
        source,
        SnapshotScope(
            funnel_id, [reported_week(run_date)], is_new=False, is_loss=False
        ),
    )


def older_lead_losses(
    spark: SparkSession,
    source: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    funnel_id: int = MAIN_FUNNEL_ID,
) -> DataFrame:
    """Return a week's snapshot rows for losses of leads created in earlier weeks.

    The rows include the custom fields, which contain the loss reason.
    """
    return _build_snapshot_subset(
        spark,
        source,
        SnapshotScope(funnel_id, [reported_week(run_date)], is_new=False, is_loss=True),
    )


def run_week_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return the reporting week of each scheduled run.

    One row per run, flagging malformed dates and weeks already covered by an earlier run.
    """
    return get_run_weeks(read_table(spark, source, "job_runs")).drop("started_at")


def stage_ladders(spark: SparkSession, source: str) -> DataFrame:
    """List each funnel's ladder, the stage order that all other jobs rely on.

    One row per stage with a numeric sort value, with its zero-based rank `rn` and the stages leading up to it.
    """
    stage_cols = ["funnel_id", "status_id", "status_name"]
    ladder_cols = ["ladder_size", "stages_passed"]
    ranked = build_ladders(
        read_table(spark, source, "funnel_stages"),
        *stage_cols,
        "position",
        *ladder_cols,
    )
    return ranked.selectExpr(*stage_cols, "position - 1 AS rn", *ladder_cols)


def same_second_collapse(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate updates made to a lead within the same second.

    One row per lead, funnel and second, keeping the most advanced stage.
    """
    return deduplicate_per_second(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def latest_open_state(spark: SparkSession, source: str) -> DataFrame:
    """Return the stage up to which each new lead is credited, before the card join and tag filter.

    One row per lead, funnel and week of creation.
    """
    return get_first_week_states(
        *read_tables(spark, source, "lead_changes", "funnel_stages")
    )


def latest_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the transitions credited to older leads, before the card join and tag filter.

    One row per week, lead, funnel and source stage, with the old and new ladder positions.
    """
    return get_weekly_advances(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def _build_snapshot_subset(
    spark: SparkSession, source: str, scope: SnapshotScope
) -> DataFrame:
    return snapshot_rows(Crm.read(spark, source), scope).drop(
        "type_funnel", "reson_refuse", "dt"
    )
