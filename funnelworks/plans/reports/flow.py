"""Reports on lead movement between stages and funnels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import is_lost, is_won
from funnelworks.functions.times import week_start
from funnelworks.operators.calendars import explode_by_week
from funnelworks.operators.ladders import STAGE_KEY, get_stage_names, with_stage
from funnelworks.operators.moves import MOVE_KEY, get_ladder_moves, with_positions
from funnelworks.operators.states import get_lead_states
from funnelworks.operators.timelines import with_neighbours


def compute_entry_trend(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Count leads entering each stage for every week, with week-over-week change and a four-week moving average."""
    entries = (
        transitions.filter("NOT old_status_id <=> status_id")
        .groupBy(*STAGE_KEY, week_start("updated_at_dt").alias("dt"))
        .agg(*named_exprs(n_leads="count(DISTINCT id)"))
    )
    window_sql = "PARTITION BY funnel_id, status_id ORDER BY dt"
    return (
        explode_by_week(get_stage_names(stages), transitions, "dt")
        .join(entries, [*STAGE_KEY, "dt"], "left")
        .fillna(0, "n_leads")
        .withColumn("before", expr(f"lag(n_leads) OVER ({window_sql})"))
        .select(
            "funnel_id",
            "status_id",
            "dt",
            "n_leads",
            *named_exprs(
                week_change="n_leads - before",
                growth="try_divide(n_leads - before, before)",
                mean_4w=f"avg(n_leads) OVER ({window_sql} ROWS 3 PRECEDING)",
            ),
        )
    )


def build_transition_matrix(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Count moves and leads per funnel and stage pair, with each pair's share of the moves out of its source stage."""
    return (
        get_ladder_moves(transitions, stages)
        .groupBy(
            *named_exprs(funnel_id="CAST(pipeline_id AS bigint)"),
            "old_status_id",
            "status_id",
        )
        .agg(*named_exprs(n_moves="count(*)", n_leads="count(DISTINCT id)"))
        .select(
            "*",
            *named_exprs(
                share="n_moves / sum(n_moves) OVER (PARTITION BY funnel_id, old_status_id)"
            ),
        )
    )


def count_moves_by_kind(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Count moves, distinct leads and skipped stages per week, funnel and move kind."""
    moves = transitions.select(*MOVE_KEY).fillna("").distinct()
    move_kind = (
        when(expr("old_status_id = status_id"), "unchanged")
        .when(expr("old_position IS NULL OR position IS NULL"), "off_ladder")
        .when(is_lost(), "lost")
        .when(is_lost("old_status_id"), "reopened")
        .when(is_won(), "won")
        .when(expr("position < old_position"), "back")
        .when(expr("position = old_position + 1"), "step")
        .otherwise("skip")
    )
    stages_skipped_sql = "CASE WHEN move_kind IN ('skip', 'won') THEN greatest(position - old_position - 1, 0) ELSE 0 END"
    return (
        with_positions(moves, stages)
        .withColumn("move_kind", move_kind)
        .groupBy(week_start("updated_at_dt").alias("dt"), "pipeline_id", "move_kind")
        .agg(
            *named_exprs(
                n_moves="count(*)",
                n_leads="count(DISTINCT id)",
                stages_skipped=f"sum({stages_skipped_sql})",
            )
        )
    )


def count_funnel_transfers(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Count weekly transfers between funnels, the leads transferred, and those later won in the destination funnel."""
    states = with_stage(get_lead_states(changes, stages), stages).withColumn(
        "won", is_won()
    )
    is_won_or_transferred = expr("won OR funnel_id <> previous.funnel_id")
    transfer_keys = ["dt", "from_funnel", "to_funnel"]
    return (
        with_neighbours(
            states, ["id"], "updated_at_dt", ["funnel_id"], keep=is_won_or_transferred
        )
        .withColumn("dt", week_start("updated_at_dt"))
        .select(
            "*",
            *named_exprs(
                from_funnel="nullif(previous.funnel_id, funnel_id)",
                to_funnel="funnel_id",
            ),
        )
        .groupBy("id", *transfer_keys)
        .agg(
            *named_exprs(
                n="count(*)",
                first_at="min(updated_at_dt)",
                won_at="max(updated_at_dt) FILTER (WHERE won)",
            )
        )
        # At this point each lead has at most one row per week and funnel pair, so window partitions stay small.
        .withColumn(
            "last_won_at", expr("max(won_at) OVER (PARTITION BY id, to_funnel)")
        )
        .filter("from_funnel IS NOT NULL")
        .groupBy(*transfer_keys)
        .agg(
            *named_exprs(
                n_transfers="sum(n)",
                n_leads="count(*)",
                n_won_after="count_if(last_won_at >= first_at)",
            )
        )
    )
