"""Deduplicate lead cards and upsert the latest values from the change log."""

from pyspark.sql import DataFrame

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.text import parse_bigint

CARD_SCHEMA = "id bigint, pipeline_id bigint, name string, tags string, action string, cards_before bigint"


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Keep each lead's greatest card by tags, name and funnel, with the original card count as `cards_before`."""
    return (
        cards.groupBy("id")
        .agg(
            *named_exprs(
                card="max(struct(tags, name, pipeline_id))", cards_before="count(*)"
            )
        )
        .selectExpr(
            "id",
            "card.pipeline_id",
            "card.name",
            "card.tags",
            "'kept' AS action",
            "cards_before",
        )
    )


def merge_cards(deduplicated_cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the name and funnel from each lead's latest change into the deduplicated cards.

    If that change has no valid name or funnel, the card keeps its existing value. `action` records the outcome.
    """
    latest_changes = (
        changes.withColumn("id", parse_bigint("id"))
        .groupBy("id")
        .agg(
            *named_exprs(
                latest="max(struct(updated_at_dt, ts_captured, name, pipeline_id))"
            )
        )
        .filter("id IS NOT NULL")
        .select(
            "id",
            *named_exprs(logged_name="latest.name"),
            parse_bigint("latest.pipeline_id").alias("logged_funnel"),
        )
    )
    action_sql = """
        CASE WHEN cards_before IS NULL THEN 'inserted'
             WHEN new_name <=> name AND new_funnel <=> pipeline_id THEN 'kept'
             ELSE 'updated' END
    """
    return (
        deduplicated_cards.join(latest_changes, "id", "full")
        .select(
            "*",
            *named_exprs(
                new_name="coalesce(logged_name, name)",
                new_funnel="coalesce(logged_funnel, pipeline_id)",
            ),
        )
        .select(
            "id",
            *named_exprs(pipeline_id="new_funnel", name="new_name"),
            "tags",
            *named_exprs(action=action_sql, cards_before="coalesce(cards_before, 0)"),
        )
    )
