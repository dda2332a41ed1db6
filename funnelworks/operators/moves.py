"""Derive lead moves between ladder stages from the transition log."""

from pyspark.sql import DataFrame

from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import STAGE_KEY, build_ladders

MOVE_KEY = ["id", "pipeline_id", "updated_at_dt", "old_status_id", "status_id"]
OLD_STAGE_KEY = ["pipeline_id", "old_status_id"]


def with_positions(moves: DataFrame, stages: DataFrame) -> DataFrame:
    """Add `old_position` and `position` for the old and new status, null if the status isn't on the funnel's ladder."""
    ladder = broadcast_if_small(build_ladders(stages, *STAGE_KEY, "position"))
    old_ladder = ladder.toDF(*OLD_STAGE_KEY, "old_position")
    return moves.join(old_ladder, OLD_STAGE_KEY, "left").join(ladder, STAGE_KEY, "left")


def get_ladder_moves(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Return the distinct moves between different stages of the same ladder, with the `MOVE_KEY` columns."""
    return (
        with_positions(transitions, stages)
        .filter("old_position <> position")
        .select(*MOVE_KEY)
        .distinct()
    )
