"""Reports on lost leads by reason and stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import compact_fields, stated_reason
from funnelworks.functions.statuses import is_lost
from funnelworks.functions.text import normalize_label
from funnelworks.operators.ladders import get_stage_names
from funnelworks.operators.rankings import rank_top_items


def rank_refusal_reasons(snapshot: DataFrame, top_n: int) -> DataFrame:
    """Rank the most frequent reasons per week and funnel type, with each one's share of leads that have a reason."""
    reasons = snapshot.withColumn("reason", normalize_label("reson_refuse")).filter(
        "reason <> '' AND lead_id IS NOT NULL"
    )
    ranking = rank_top_items(
        reasons, ["dt", "type_funnel"], "reason", count_distinct("lead_id"), top_n
    )
    return ranking.withColumnsRenamed({"rank": "reason_rank", "n": "n_leads"})


def count_losses_by_stage(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Count losses by funnel, previous stage and stated reason, with each reason's share of that stage's losses."""
    stage_keys = ["pipeline_id", "old_status_id"]
    losses_by_reason = (
        transitions.fillna("", stage_keys)
        .filter(is_lost() & ~is_lost("old_status_id"))
        .withColumn("fields", compact_fields())
        .withColumn("reason", stated_reason("fields"))
        .groupBy(*stage_keys, "id", "updated_at_dt")
        .agg(*named_exprs(reason="max(reason)"))
        .groupBy(*stage_keys, "reason")
        .agg(*named_exprs(n_losses="count(*)", n_leads="count(DISTINCT id)"))
    )
    losses_by_stage = losses_by_reason.groupBy(*stage_keys).agg(
        *named_exprs(stage_losses="sum(n_losses)")
    )
    return (
        losses_by_reason.join(losses_by_stage, stage_keys)
        .join(
            get_stage_names(stages).withColumnRenamed("status_id", "old_status_id"),
            stage_keys,
            "left",
        )
        .fillna("", "status_name")
        .selectExpr(
            *stage_keys,
            "reason",
            "status_name",
            "n_losses",
            "n_leads",
            "n_losses / stage_losses AS share_of_stage"
        )
    )
