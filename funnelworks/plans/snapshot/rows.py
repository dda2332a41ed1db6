"""Expand movements into snapshot rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import extract_raw_reason
from funnelworks.functions.statuses import LOST
from funnelworks.functions.text import parse_bigint
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import STAGE_KEY, build_ladders
from funnelworks.operators.repeats import replicate_rows
from funnelworks.plans.snapshot.cards import with_card_counts, with_card_texts
from funnelworks.plans.snapshot.movements import (
    SnapshotScope,
    select_candidates_in_scope,
    build_movements,
)
from funnelworks.sources.crm import Crm

# Dashboards depend on these column names: `voronka` is the stage and `reson_refuse` is the loss reason.
SNAPSHOT_COLUMNS = {
    "old_status_id": "string",
    "lead_id": "bigint",
    "pipeline_id": "bigint",
    "upd": "timestamp_ntz",
    "created_at_dt": "timestamp_ntz",
    "voronka": "bigint",
    "status_name": "string",
    "name_lead": "string",
    "tags": "string",
    "custom_fields": "string",
    "type_funnel": "string",
    "reson_refuse": "string",
    "dt": "date",
}

# Labels on snapshot rows: the stage name of every loss ("closed and not realised"), and the two funnel types.
LOST_STATUS_NAME = "Закрыто и не реализовано"
NEW_LEADS_FUNNEL_TYPE = "down_funnel"
OLDER_LEADS_FUNNEL_TYPE = "up_funnel"


def snapshot_rows(crm: Crm, scope: SnapshotScope) -> DataFrame:
    """Build the snapshot for the scope's funnels and weeks, with the `SNAPSHOT_COLUMNS` schema."""
    candidates = select_candidates_in_scope(crm.logs, crm.stages, scope)
    return replicate_rows(
        build_snapshot_rows(candidates, crm.cards, crm.stages, scope), "copies"
    )


def build_snapshot_rows(
    candidates: DataFrame, cards: DataFrame, stages: DataFrame, scope: SnapshotScope
) -> DataFrame:
    """Build snapshot rows and their `copies` counts from candidates. Rows fan out by stage only after the card joins."""
    enriched_movements = with_card_texts(
        build_movements(candidates, stages), cards, scope
    )
    return _explode_by_stage(enriched_movements, stages).selectExpr(
        *SNAPSHOT_COLUMNS, "copies"
    )


def snapshot_tally(
    crm: Crm, scope: SnapshotScope, with_texts: bool = True, per: Sequence[str] = ()
) -> DataFrame:
    """Build one funnel's snapshot for count-only reports, with duplicates as a count and no card names or tags.

    See `cards.with_card_counts` for the columns `n_rows`, `n_cards` and `website_tags`. Reports that count
    distinct leads should disable `with_texts`. `per` lists additional log columns to group by; a separate
    snapshot is computed for each group.
    """
    if scope.funnel_id is None:
        raise ValueError("a tally covers one funnel; the scope must name it")
    movements = build_movements(
        select_candidates_in_scope(crm.logs, crm.stages, scope, with_texts, per),
        crm.stages,
    )
    return _explode_by_stage(
        with_card_counts(movements, crm.cards, scope), crm.stages
    ).selectExpr(
        "dt",
        "type_funnel",
        "voronka",
        "lead_id",
        "old_status_id",
        "custom_fields",
        "reson_refuse",
        "n_rows",
        "n_cards",
        "website_tags",
        *per,
    )


def _explode_by_stage(movements: DataFrame, stages: DataFrame) -> DataFrame:
    """Expand each movement to one row per covered ladder position, or one row for a loss, and add the snapshot labels."""
    stage_lookup = build_ladders(stages, *STAGE_KEY, "position", "status_name").select(
        *named_exprs(rung_funnel="pipeline_id"),
        parse_bigint("status_id").alias("voronka"),
        "position",
        "status_name",
    )
    join_condition = expr(
        "pipeline_id = rung_funnel AND position > above AND position <= through"
    )
    return movements.join(
        broadcast_if_small(stage_lookup), join_condition, "left"
    ).withColumns(
        {
            "old_status_id": expr("IF(is_new, status_id, old_status_id)"),
            "pipeline_id": expr("try_cast(pipeline_id AS bigint)"),
            "voronka": expr(f"IF(is_loss, {LOST}, voronka)"),
            "status_name": expr(f"IF(is_loss, '{LOST_STATUS_NAME}', status_name)"),
            "type_funnel": expr(
                f"IF(is_new, '{NEW_LEADS_FUNNEL_TYPE}', '{OLDER_LEADS_FUNNEL_TYPE}')"
            ),
            "reson_refuse": extract_raw_reason(),
        }
    )
