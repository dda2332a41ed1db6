"""Audit how duplicates, late-arriving rows, the tag rule and faulty cards affect snapshot totals."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.tags import TagRule
from funnelworks.functions.times import arrived_in_week
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.plans.snapshot.rows import snapshot_tally
from funnelworks.sources.crm import Crm

_GROUP_KEY = ["dt", "type_funnel", "voronka"]


def find_double_counts(crm: Crm, funnel_id: int) -> DataFrame:
    """Find leads with multiple snapshot rows for the same week and stage, with a count for each possible cause."""
    return (
        snapshot_tally(crm, SnapshotScope(funnel_id))
        .dropna(subset=["lead_id", "voronka"])
        .groupBy(*_GROUP_KEY, "lead_id")
        .agg(
            *named_exprs(
                n_rows="sum(n_rows)",
                n_old_statuses="count(DISTINCT old_status_id) + CAST(bool_or(old_status_id IS NULL) AS int)",
                n_field_versions="count(DISTINCT custom_fields)",
                n_cards="max(n_cards)",
            )
        )
        .filter("n_rows > 1")
    )


def compute_restatement(crm: Crm, funnel_id: int) -> DataFrame:
    """Compare lead counts per week and stage from rows that arrived within their week against counts from all rows."""
    is_final_flags = when(arrived_in_week(), lit([True, False])).otherwise(lit([True]))
    versioned_crm = replace(
        crm, logs=crm.logs.withColumn("is_final", explode(is_final_flags))
    )
    return (
        snapshot_tally(
            versioned_crm, SnapshotScope(funnel_id), with_texts=False, per=["is_final"]
        )
        .dropna(subset=["lead_id", "voronka"])
        .groupBy(*_GROUP_KEY, "lead_id")
        .agg(*named_exprs(on_time="bool_or(NOT is_final)", final="bool_or(is_final)"))
        .groupBy(*_GROUP_KEY)
        .agg(
            *named_exprs(
                leads_on_time="count_if(on_time)",
                leads_final="count_if(final)",
                leads_added="count_if(NOT on_time)",
                leads_removed="count_if(NOT final)",
            )
        )
    )


def count_leads_by_tag_rule(crm: Crm, funnel_id: int) -> DataFrame:
    """Count leads per week and stage under each tag rule. Rules only remove leads, so all three share one snapshot."""
    rules = {
        "leads_no_rule": TagRule.NEVER,
        "leads_both_rule": TagRule.BOTH,
        "leads_either_rule": TagRule.EITHER,
    }
    count_exprs = {
        name: f"count(lead_id) FILTER (WHERE website_tags < {rule.value})"
        for name, rule in rules.items()
    }
    return (
        snapshot_tally(
            crm, SnapshotScope(funnel_id, tag_rule=TagRule.NEVER), with_texts=False
        )
        .groupBy(*_GROUP_KEY, "lead_id")
        .agg(*named_exprs(website_tags="min(website_tags)"))
        .groupBy(*_GROUP_KEY)
        .agg(*named_exprs(**count_exprs))
    )


def find_card_problems(
    changes: DataFrame, transitions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Find logged lead and funnel pairs with no card, multiple cards or a card in another funnel."""
    log_columns = ["id", "coalesce(pipeline_id, '') AS pipeline_id", "updated_at_dt"]
    cards = cards.select(
        *named_exprs(
            id="CAST(id AS string)",
            pipeline_id="CAST(pipeline_id AS string)",
            name="coalesce(name, '')",
        )
    )
    lead_funnel_stats = (
        changes.selectExpr(*log_columns)
        .union(transitions.selectExpr(*log_columns))
        .unionByName(cards, allowMissingColumns=True)
        .groupBy("id", "pipeline_id")
        .agg(
            *named_exprs(
                last_change_at="max(updated_at_dt)",
                n_cards_in_funnel="count_if(updated_at_dt IS NULL)",
            )
        )
        .filter("last_change_at IS NOT NULL")
    )
    card_counts = cards.groupBy("id").agg(
        *named_exprs(n_cards="count(*)", n_names="count(DISTINCT name)")
    )
    problem_sql = """
        CASE WHEN n_cards = 0 THEN 'no_card'
             WHEN n_cards > 1 THEN 'several_cards'
             WHEN n_cards_in_funnel = 0 THEN 'other_funnel' END
    """
    return (
        lead_funnel_stats.join(card_counts, "id", "left")
        .fillna(0, ["n_cards", "n_names"])
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
        .select(
            "id",
            "pipeline_id",
            "problem",
            "n_cards",
            "n_cards_in_funnel",
            "n_names",
            "last_change_at",
        )
    )
