"""Reducing the logs to movements: what one lead did in one funnel and week.

A lead is new in the week of its creation and older afterwards. There are four kinds of movement:

- A new lead has passed every stage up to its latest that isn't lost, even those that it skipped.
- An older lead has newly reached the stages above the one that it left, up to where its last move out of that
  stage took it. A lead reopened from lost starts afresh.
- A new lead is lost, once for each title and text of custom fields with which it was saved as lost.
- An older lead is lost likewise.

New leads are read from the change log and older ones from the transition log. All kinds, funnels and weeks
are found with one scan of each log and one aggregation.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, max_by

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.statuses import LOST
from funnelworks.functions.tags import TagRule
from funnelworks.functions.text import parse_bigint
from funnelworks.functions.times import epoch_seconds, week_start
from funnelworks.operators.calendars import filter_by_weeks
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import (
    STAGE_KEY,
    build_ladders,
    get_progress_statuses,
    get_stage_names,
    with_progress_sort,
)
from funnelworks.operators.moves import OLD_STAGE_KEY, with_positions
from funnelworks.operators.states import decode_stage_no, encode_state_order
from funnelworks.sources.crm import union_logs

# The account's main sales funnel.
MAIN_FUNNEL_ID = 2289430

# More than twice the seconds between 1970 and any time.
_ALL_SECONDS = 10**12


@dataclass(frozen=True)
class SnapshotScope:
    """Which snapshot rows to make. `None` stands for every funnel of the stage table, every week, or both kinds."""

    funnel_id: int | None = MAIN_FUNNEL_ID
    weeks: Collection[date] | None = None
    is_new: bool | None = None
    is_loss: bool | None = None
    tag_rule: TagRule = TagRule.BOTH


def select_candidates(
    logs: DataFrame, with_texts: bool, per: Sequence[str] = ()
) -> DataFrame:
    """The rows of stacked logs that may decide a movement, with their week `dt` and the flags `is_new` and `is_loss`.

    Titles and custom fields make up most of the logs' bytes. They are kept for losses only, and without
    `with_texts` they aren't read at all, which leaves one loss per lead and week. The columns named in `per`
    are kept too.
    """
    is_loss = f"status_id = '{LOST}'"
    stage_left = "old_status_id" if "old_status_id" in logs.columns else "NULL"
    texts = {
        text: f"IF({is_loss} AND {with_texts}, coalesce({text}, ''), '')"
        for text in ("name", "custom_fields")
    }
    return (
        logs.select(
            "id",
            "pipeline_id",
            "status_id",
            "created_at_dt",
            *per,
            week_start("updated_at_dt").alias("dt"),
            week_start("created_at_dt").alias("first_week"),
            *named_exprs(
                upd="updated_at_dt",
                is_new="log_name = 'lead_changes'",
                is_loss=is_loss,
                **texts,
            ),
            *named_exprs(old_status_id=f"IF({is_loss}, status_id, {stage_left})"),
        )
        .filter("IF(is_new, first_week = dt, first_week < dt)")
        .drop("first_week")
    )


def select_candidates_in_scope(
    logs: DataFrame,
    stages: DataFrame,
    scope: SnapshotScope,
    with_texts: bool = True,
    per: Sequence[str] = (),
) -> DataFrame:
    """The `candidates` of the scope's weeks, funnels and kinds. The logs may be streaming."""
    if scope.weeks is not None:
        logs = filter_by_weeks(logs, scope.weeks)
    rows = select_candidates(logs, with_texts and scope.is_loss is not False, per)
    if scope.funnel_id is None:
        rows = rows.join(
            broadcast_if_small(get_stage_names(stages)), "pipeline_id", "left_semi"
        )
    else:
        rows = rows.filter(f"pipeline_id = '{scope.funnel_id:d}'")
    for flag, wanted in (("is_new", scope.is_new), ("is_loss", scope.is_loss)):
        if wanted is not None:
            rows = rows.filter(flag if wanted else f"NOT {flag}")
    return rows


def select_latest_candidates(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """Of the candidates for each movement the latest, and the ladder positions it covers: `above` < n <= `through`.

    Candidates compete if they agree in all columns but their status and times. Within one second the stage
    that is further on wins. For a new lead that is judged in any funnel, and statuses that are progress in none
    don't compete; for an older lead it is judged on its own ladder, off which the position is 0. The
    winner's `status_id` is given for new leads and losses.

    Times and stages compete as numbers, so this is a hash aggregate and no text is ever sorted.
    """
    movement = [
        name
        for name in rows.columns
        if name not in ("status_id", "upd", "created_at_dt")
    ]
    order = encode_state_order("upd", "rank")
    creation = coalesce(epoch_seconds("created_at_dt") + _ALL_SECONDS // 2, lit(0))
    statuses = broadcast_if_small(
        get_progress_statuses(stages).select("progress_no", "status_id")
    )
    return (
        with_progress_sort(with_positions(rows, stages), stages, "left")
        .filter("is_loss OR NOT is_new OR progress_no IS NOT NULL")
        .selectExpr("*", "coalesce(IF(is_new, progress_no, position), 0) AS rank")
        .groupBy(*movement, *named_exprs(old_position="coalesce(old_position, 0)"))
        .agg(
            F.max("upd").alias("upd"),
            decode_stage_no(F.max(order)).alias("rank"),
            max_by("position", order).alias("position"),
            max_by(
                "created_at_dt", order.cast("decimal(20)") * _ALL_SECONDS + creation
            ).alias("created_at_dt"),
        )
        .join(statuses, expr("is_new AND rank = progress_no"), "left")
        .selectExpr(
            *movement,
            f"IF(is_loss, '{LOST}', status_id) AS status_id",
            "upd",
            "created_at_dt",
            "old_position",
            f"IF(old_status_id = '{LOST}', 0, old_position) AS above",
            "IF(is_loss, 0, coalesce(position, 0)) AS through",
        )
    )


def build_movements(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """The `deciding_rows` that are losses or cover a stage, with `lead_id`, the id as a number."""
    return (
        select_latest_candidates(rows, stages)
        .filter("is_loss OR through > above")
        .withColumn("lead_id", parse_bigint("id"))
    )


def get_first_week_states(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """The stage up to which each new lead counts, in any funnel and week, even where that is off its ladder."""
    rows = select_candidates(union_logs({"lead_changes": changes}), with_texts=False)
    return select_latest_candidates(
        rows.filter("NOT is_loss AND pipeline_id IS NOT NULL"), stages
    ).select("id", "pipeline_id", "dt", "status_id", "created_at_dt", "upd")


def get_weekly_advances(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """The moves for which older leads count, in any funnel and week, with both positions and the stages held before."""
    rows = select_candidates(
        union_logs({"status_transitions": transitions}), with_texts=False
    )
    held = build_ladders(stages, *STAGE_KEY, "stages_passed").toDF(
        *OLD_STAGE_KEY, "stages_passed"
    )
    reached = build_ladders(stages, "pipeline_id", "position", "status_id").toDF(
        "pipeline_id", "through", "new_status_id"
    )
    return (
        build_movements(rows.filter("NOT is_loss").fillna("", "old_status_id"), stages)
        .join(broadcast_if_small(held), OLD_STAGE_KEY, "left")
        .join(broadcast_if_small(reached), ["pipeline_id", "through"])
        .selectExpr(
            "dt",
            "id",
            "pipeline_id",
            "old_status_id",
            "new_status_id",
            "upd",
            "old_position AS ind_old",
            "through AS ind_new",
            "coalesce(stages_passed, '') AS stages_before",
        )
    )
