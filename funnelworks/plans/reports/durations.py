"""Lead duration reports: time in a stage, time to reach a stage, and time from loss to reopening."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import is_closed, is_lost, is_won
from funnelworks.functions.times import DAY_SECONDS, seconds_between
from funnelworks.operators.calendars import latest_change_time
from funnelworks.operators.ladders import STAGE_KEY, with_stage
from funnelworks.operators.percentiles import histogram_percentiles
from funnelworks.operators.states import (
    get_lead_states,
    get_current_stays,
    build_stage_stays,
)
from funnelworks.operators.timelines import with_neighbours
from funnelworks.sources.folders import materialise

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_dwell_times(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Count finished and unfinished stays per stage, with the exact mean, median and p90 duration of finished stays."""
    duration_histogram = materialise(
        build_stage_stays(changes, stages)
        .groupBy("stage_no", seconds_between("first_at", "next_at").alias("seconds"))
        .agg(*named_exprs(n="count(*)"))
    )
    totals = duration_histogram.groupBy("stage_no").agg(
        *named_exprs(
            n_finished="sum(IF(seconds IS NULL, 0, n))",
            n_unfinished="sum(IF(seconds IS NULL, n, 0))",
            all_seconds="CAST(sum(CAST(seconds AS decimal(16)) * n) AS double)",
        )
    )
    return (
        with_stage(totals, stages)
        .join(
            histogram_percentiles(
                duration_histogram, ["stage_no"], "seconds", "n", [50, 90]
            ),
            "stage_no",
            "left",
        )
        .select(
            "funnel_id",
            "status_id",
            "n_finished",
            "n_unfinished",
            *named_exprs(
                mean_seconds="try_divide(all_seconds, n_finished)",
                p50_seconds="p50",
                p90_seconds="p90",
            ),
        )
    )


def find_stalled_leads(
    changes: DataFrame, stages: DataFrame, cards: DataFrame, days: int
) -> DataFrame:
    """Return open leads in their current stage for more than `days` at the end of the log, with names from `cards`."""
    lead_names = cards.groupBy(*named_exprs(id="CAST(id AS string)")).agg(
        *named_exprs(name_lead="max(name)")
    )
    return (
        with_stage(get_current_stays(changes, stages), stages, "status_name")
        .filter(~is_closed())
        .withColumn("seconds", seconds_between("first_at", latest_change_time(changes)))
        .filter(col("seconds") > days * DAY_SECONDS)
        .join(lead_names, "id", "left")
        .select(
            "id",
            "funnel_id",
            "status_id",
            "status_name",
            *named_exprs(
                entered_at="first_at",
                last_saved_at="last_at",
                days_in_stage=f"CAST(seconds DIV {DAY_SECONDS} AS int)",
                name_lead="coalesce(name_lead, '')",
            ),
        )
    )


def find_reopenings(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Return one row per reopening of a lost lead, with the time it was lost and its next outcome."""
    phase = when(is_lost(), "lost").when(is_won(), "won").otherwise("open")
    states = with_stage(get_lead_states(changes, stages), stages).withColumn(
        "phase", phase
    )
    is_phase_start = expr(
        "NOT phase <=> previous.phase AND (phase <> 'open' OR previous.phase = 'lost')"
    )
    phases = with_neighbours(
        states, ["id"], "updated_at_dt", ["phase"], keep=is_phase_start
    )
    return (
        with_neighbours(
            phases,
            ["id"],
            "updated_at_dt",
            ["phase"],
            keep=expr("previous.phase = 'lost'"),
        )
        .withColumn(
            "closing",
            expr("IF(phase = 'won', struct(updated_at_dt, phase), following)"),
        )
        .select(
            "id",
            *named_exprs(reopened_at="updated_at_dt"),
            "funnel_id",
            "status_id",
            *named_exprs(lost_at="previous.updated_at_dt"),
            seconds_between("previous.updated_at_dt", "updated_at_dt").alias(
                "seconds_lost"
            ),
            *named_exprs(
                outcome="coalesce(closing.phase, 'open')",
                outcome_at="closing.updated_at_dt",
            ),
        )
    )


def summarize_entry_ages(transitions: DataFrame) -> DataFrame:
    """Summarize lead age in seconds on entry to each stage: exact count, min and max, and approximate quantiles."""
    return (
        transitions.fillna("", "pipeline_id")
        .filter("created_at_dt <= updated_at_dt")
        .select(
            "id",
            *STAGE_KEY,
            "updated_at_dt",
            seconds_between("created_at_dt", "updated_at_dt").alias("age"),
        )
        .distinct()
        .groupBy(*STAGE_KEY)
        .agg(
            *named_exprs(n_entries="count(*)", age_min="min(age)", age_max="max(age)"),
            percentile_approx("age", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "*",
            *named_exprs(
                age_p50="quantiles[0]", age_p90="quantiles[1]", age_p99="quantiles[2]"
            ),
        )
        .drop("quantiles")
    )
