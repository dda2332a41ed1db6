"""Audits of the custom fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import (
    REFUSAL_REASON_FIELD_ID,
    compact_fields,
    extract_raw_reason,
    parse_field_entries,
    field_value,
)
from funnelworks.functions.statuses import is_lost
from funnelworks.functions.times import week_start
from funnelworks.operators.timelines import with_neighbours
from funnelworks.sources.folders import materialise


def audit_reason_extraction(transitions: DataFrame) -> DataFrame:
    """Count weekly losses by how the snapshot's extracted refusal reason compares with the parsed field value."""
    verdict_sql = """
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN stated = '' AND cut = '' THEN 'no_reason'
             WHEN stated = cut THEN 'agree'
             WHEN stated = '' THEN 'spurious'
             WHEN cut = '' THEN 'missed'
             ELSE 'differ' END
    """
    return (
        transitions.filter(is_lost())
        .selectExpr(
            "id", "updated_at_dt", "coalesce(custom_fields, '') AS custom_fields"
        )
        .distinct()
        .withColumn("fields", compact_fields())
        .select(
            week_start("updated_at_dt").alias("dt"),
            isnotnull("fields").alias("readable"),
            coalesce(field_value("fields", REFUSAL_REASON_FIELD_ID), lit("")).alias(
                "stated"
            ),
            extract_raw_reason().alias("cut"),
        )
        .groupBy("dt", *named_exprs(verdict=verdict_sql))
        .agg(*named_exprs(n_losses="count(*)"))
        .select(
            "*", *named_exprs(share="n_losses / sum(n_losses) OVER (PARTITION BY dt)")
        )
    )


def find_field_edits(changes: DataFrame) -> DataFrame:
    """Find every field that was set, changed or cleared between consecutive parseable versions of a lead.

    Ties within a second go to the greatest `custom_fields` payload. Versions are ordered by time and compared by
    digest; only those that differ from the previous version are joined back to their payloads and diffed by field.
    """
    digest = expr(
        "unhex(sha2(concat(length(id), ':', id, custom_fields), 256)) AS digest"
    )
    payloads = materialise(
        changes.select("id", "custom_fields").distinct().select(digest, "custom_fields")
    )
    versions = _get_field_versions(
        changes.filter(compact_fields().isNotNull()).select(
            "id", "updated_at_dt", digest
        ),
        payloads,
    )
    edit_kind_sql = "CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END"
    return (
        with_neighbours(
            versions,
            ["id"],
            "updated_at_dt",
            ["digest"],
            keep=expr("digest <> previous.digest"),
        )
        .selectExpr(
            "id",
            "updated_at_dt",
            "previous.digest AS old_digest",
            "digest AS new_digest",
        )
        .join(payloads.toDF("old_digest", "old_text"), "old_digest")
        .join(payloads.toDF("new_digest", "new_text"), "new_digest")
        .withColumns(
            {
                "old": parse_field_entries("old_text"),
                "new": parse_field_entries("new_text"),
            }
        )
        .selectExpr(
            "id",
            "updated_at_dt",
            "old",
            "new",
            "explode(array_union(old.id, new.id)) AS field_id",
        )
        .select(
            "id",
            "updated_at_dt",
            "field_id",
            *named_exprs(
                old_value=_field_value_sql("old"), new_value=_field_value_sql("new")
            ),
        )
        .filter("NOT old_value <=> new_value")
        .select("*", *named_exprs(edit_kind=edit_kind_sql))
    )


def _get_field_versions(change_digests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the `digest` of the greatest payload per lead and second. Payloads are joined only to break ties."""
    digests_per_second = materialise(
        change_digests.groupBy("id", "updated_at_dt").agg(
            *named_exprs(digests="collect_set(digest)")
        )
    )
    candidates = digests_per_second.selectExpr(
        "id",
        "updated_at_dt",
        "explode(digests) AS digest",
        "size(digests) > 1 AS contested",
    )
    resolved_ties = (
        candidates.filter("contested")
        .join(payloads, "digest")
        .groupBy("id", "updated_at_dt")
        .agg(*named_exprs(digest="max_by(digest, custom_fields)"))
    )
    return candidates.filter("NOT contested").drop("contested").union(resolved_ties)


def _field_value_sql(entries_col: str) -> str:
    return f"get(get({entries_col}, CAST(array_position({entries_col}.id, field_id) AS int) - 1).values, 0).value"
