"""Consistency checks within each log, between the logs and against the stage table.

The collected sets hold one lead's statuses in one second, so their size is bounded by the account's statuses.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from funnelworks.functions.columns import named_exprs
from funnelworks.operators.ladders import STAGE_KEY, join_ladder, get_stage_names
from funnelworks.operators.timelines import with_neighbours
from funnelworks.sources.crm import union_changes_and_transitions


def summarize_off_ladder_rows(
    changes: DataFrame, transitions: DataFrame, stages: DataFrame
) -> DataFrame:
    """Summarize rows that match no ladder stage by log, funnel and status, with the cause, counts and time range."""
    known_stages = get_stage_names(stages)
    known_ids = known_stages.agg(
        expr(
            "struct(collect_set(pipeline_id) AS funnels, collect_set(status_id) AS statuses)"
        )
    )
    problem_sql = """
        CASE WHEN NOT array_contains(known.funnels, pipeline_id) THEN 'unknown_funnel'
             WHEN NOT array_contains(known.statuses, status_id) THEN 'unknown_status'
             WHEN funnel_id IS NULL THEN 'foreign_status'
             ELSE 'unsorted_stage' END
    """
    return (
        join_ladder(
            union_changes_and_transitions(changes, transitions).fillna(
                "", "pipeline_id"
            ),
            stages,
            how="left_anti",
        )
        .groupBy("log_name", *STAGE_KEY)
        .agg(
            *named_exprs(n_rows="count(*)", n_leads="count(DISTINCT id)"),
            *named_exprs(first_at="min(updated_at_dt)", last_at="max(updated_at_dt)"),
        )
        .join(known_stages, STAGE_KEY, "left")
        .withColumn("known", known_ids.scalar())
        .select(
            "log_name",
            *STAGE_KEY,
            *named_exprs(problem=problem_sql),
            "n_rows",
            "n_leads",
            "first_at",
            "last_at",
        )
    )


def find_unmatched_events(changes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Find transitions missing from the change log and stage changes missing from the transition log.

    A saved status is a stage change if it is absent at the lead's previous timestamp in the change log.
    """
    statuses_per_second = (
        union_changes_and_transitions(changes, transitions)
        .groupBy("id", "updated_at_dt")
        .agg(
            *named_exprs(
                saved="collect_set(status_id) FILTER (WHERE log_name = 'lead_changes')",
                entered="collect_set(status_id) FILTER (WHERE log_name = 'status_transitions')",
            )
        )
        .select("*", *named_exprs(was_saved="size(saved) > 0"))
    )
    missing_changes = "array_except(entered, saved)"
    missing_transitions = "array_except(array_except(saved, previous.saved), entered)"
    has_mismatch = expr(
        f"size({missing_changes}) > 0 OR size({missing_transitions}) > 0"
    )
    return (
        with_neighbours(
            statuses_per_second,
            ["id", "was_saved"],
            "updated_at_dt",
            ["saved"],
            keep=has_mismatch,
        )
        .selectExpr(
            "*",
            f"stack(2, 'missing_change', {missing_changes}, 'missing_transition', {missing_transitions}) AS (problem, of)",
        )
        .selectExpr("id", "updated_at_dt", "explode(of) AS status_id", "problem")
    )


def find_chain_breaks(transitions: DataFrame) -> DataFrame:
    """Find transitions out of a stage that no other transition of the lead entered at the same or previous timestamp."""
    moves_per_second = (
        transitions.fillna("", "old_status_id")
        .groupBy("id", "updated_at_dt")
        .agg(*named_exprs(moves="collect_set(struct(old_status_id, status_id))"))
        .select("*", *named_exprs(entered="moves.status_id"))
    )
    breaks_sql = """
        filter(moves, move -> NOT array_contains(previous.entered, move.old_status_id)
                          AND NOT exists(moves, other -> other <> move AND other.status_id = move.old_status_id))
    """
    return with_neighbours(
        moves_per_second,
        ["id"],
        "updated_at_dt",
        ["entered"],
        keep=expr(f"size({breaks_sql}) > 0"),
    ).select(
        "id",
        "updated_at_dt",
        inline(expr(breaks_sql)),
        *named_exprs(
            previous_at="previous.updated_at_dt",
            previous_statuses="array_join(sort_array(array_distinct(previous.entered)), ',')",
        ),
    )
