"""Ingestion audits for late-arriving rows, duplicate deliveries and high-volume leads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, element_at, expr, to_date

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import arrived_in_week, seconds_between, week_start
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.percentiles import histogram_percentiles
from funnelworks.plans.snapshot.schedule import get_run_weeks
from funnelworks.sources.crm import union_changes_and_transitions
from funnelworks.sources.folders import materialise


def profile_arrival_delays(changes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and counts of rows, distinct events and late events per log and change date.

    An event is late if it arrived after its week ended. Its delay is the seconds from the change to its first
    delivery, and is negative if the capture timestamp precedes the change.
    """
    group_keys = ["log_name", "change_date"]
    delay_histogram = materialise(
        union_changes_and_transitions(changes, transitions)
        .groupBy("log_name", "id", "updated_at_dt", "status_id")
        .agg(*named_exprs(ts_captured="min(ts_captured)", n_rows="count(*)"))
        .groupBy(
            "log_name",
            to_date("updated_at_dt").alias("change_date"),
            seconds_between("updated_at_dt", "ts_captured").alias("delay"),
        )
        .agg(
            *named_exprs(n_rows="sum(n_rows)", n_events="count(*)"),
            count_if(~arrived_in_week()).alias("n_after_week")
        )
    )
    totals = delay_histogram.groupBy(*group_keys).agg(
        *named_exprs(
            n_rows="sum(n_rows)",
            n_events="sum(n_events)",
            delay_max="max(delay)",
            n_after_week="sum(n_after_week)",
        )
    )
    return totals.join(
        histogram_percentiles(
            delay_histogram, group_keys, "delay", "n_events", [50, 99]
        ),
        group_keys,
    ).select(
        *group_keys,
        "n_rows",
        "n_events",
        *named_exprs(delay_p50="p50", delay_p99="p99"),
        "delay_max",
        "n_after_week"
    )


def compute_run_coverage(
    changes: DataFrame, transitions: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Return each logged week's valid run count, latest run start time and count of log rows that run missed."""
    runs_per_week = (
        get_run_weeks(job_runs)
        .groupBy(*named_exprs(dt="week_start"))
        .agg(*named_exprs(n="count(*)", last_run_at="max(started_at)"))
    )
    return (
        union_changes_and_transitions(changes, transitions)
        .withColumn("dt", week_start("updated_at_dt"))
        .join(broadcast_if_small(runs_per_week), "dt", "left")
        .groupBy("dt", *named_exprs(n_runs="coalesce(n, 0)"), "last_run_at")
        .agg(
            *named_exprs(
                n_rows="count(*)",
                n_rows_missed="count_if(last_run_at IS NULL OR ts_captured > last_run_at)",
            )
        )
    )


def find_noisy_leads(changes: DataFrame, min_percent: float) -> DataFrame:
    """Find leads with at least `min_percent` of a week's rows, returning their row count and the weekly total.

    Counts are exact. Partial aggregation reduces a hot key to one row per task before the shuffle, so no sketch is needed.
    """
    lead_weeks = changes.select(week_start("updated_at_dt").alias("dt"), "id")
    weekly_totals = (
        lead_weeks.groupBy("dt")
        .count()
        .agg(expr("map_from_entries(collect_list(struct(dt, count)))"))
        .scalar()
    )
    return (
        lead_weeks.groupBy("dt", "id")
        .agg(*named_exprs(est_rows="count(*)"))
        .select(
            "dt",
            "id",
            element_at(weekly_totals, col("dt")).alias("week_rows"),
            "est_rows",
        )
        .filter(col("est_rows") * 100 >= col("week_rows") * min_percent)
    )
