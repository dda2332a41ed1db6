"""Map scheduled runs to their reporting weeks and replay them against the snapshot table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import parse_run_date_column, week_start
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.plans.snapshot.rows import snapshot_rows
from funnelworks.sources.crm import Crm
from funnelworks.sources.folders import materialise
from funnelworks.sources.table import Table


def get_run_weeks(runs: DataFrame) -> DataFrame:
    """Return each run's reporting week (Monday to Sunday, null if its date is invalid) and flag reruns of a week."""
    return runs.withColumn(
        "week_start", date_sub(week_start(parse_run_date_column("ds")), 7)
    ).selectExpr(
        "run_id",
        "started_at",
        "week_start IS NOT NULL AS valid",
        "week_start",
        "date_add(week_start, 6) AS week_end",
        "week_start IS NOT NULL AND run_id > min(run_id) OVER (PARTITION BY week_start) AS is_rerun",
    )


def append_runs(
    table: Table, crm: Crm, runs: DataFrame, scope: SnapshotScope
) -> DataFrame:
    """Append every valid run's week to the table, and return each run's `rows_written` and its week's total `week_rows`.

    The logs are read once for all runs: a week that is run twice is computed once and appended twice.
    """
    run_weeks = get_run_weeks(runs).selectExpr("run_id", "week_start AS dt")
    weeks = [row.dt for row in run_weeks.select("dt").dropna().distinct().collect()]
    snapshot = materialise(snapshot_rows(crm, replace(scope, weeks=weeks)))
    table.append(snapshot.join(broadcast_if_small(run_weeks), "dt"))
    return (
        run_weeks.join(
            snapshot.groupBy("dt").agg(*named_exprs(written="count(*)")), "dt", "left"
        )
        .join(
            table.read(weeks).groupBy("dt").agg(*named_exprs(stored="count(*)")),
            "dt",
            "left",
        )
        .select(
            "run_id",
            "dt",
            *named_exprs(
                rows_written="coalesce(written, 0)", week_rows="coalesce(stored, 0)"
            )
        )
    )
