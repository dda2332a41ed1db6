"""Load the change log, quarantining invalid rows and deduplicating redelivered ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.text import parse_bigint
from funnelworks.functions.times import epoch_seconds
from funnelworks.sources.crm import CHANGE_COLUMNS, SCHEMAS
from funnelworks.sources.sizing import tasks_sized_for
from funnelworks.sources.table import Table

# `id_text` is the raw id string, and `deliveries` is the number of times the change was received.
ACCEPTED_SCHEMA = """
    id bigint, pipeline_id bigint, status_id bigint, updated_at bigint, updated_at_dt timestamp_ntz,
    created_at_dt timestamp_ntz, name string, custom_fields string, ts_captured timestamp_ntz,
    id_text string, deliveries bigint, change_date date
"""
QUARANTINE_SCHEMA = f"{SCHEMAS['lead_changes']}, verdict string"


def load_changes(
    changes: DataFrame, accepted_table: Table, quarantine_table: Table
) -> None:
    """Overwrite the accepted table with deduplicated valid changes and the quarantine table with invalid rows.

    The load is idempotent.
    """
    validated = changes.withColumn("verdict", _rejection_reason())
    quarantine_table.replace(validated.filter("verdict IS NOT NULL"))
    deduplicated = (
        validated.filter("verdict IS NULL")
        .groupBy(*CHANGE_COLUMNS)
        .agg(*named_exprs(ts_captured="min(ts_captured)", deliveries="count(*)"))
        .select("*", *named_exprs(id_text="id", change_date="to_date(updated_at_dt)"))
        .withColumns(
            {
                name: col(name).cast("bigint")
                for name in ("id", "pipeline_id", "status_id", "updated_at")
            }
        )
    )
    # Nearly every row is its own group, so each task holds all of its input payloads in memory.
    with tasks_sized_for(changes):
        accepted_table.replace(deduplicated)


def build_load_report(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count rows and leads per change date and verdict from the stored tables."""
    accepted_counts = accepted.selectExpr(
        "change_date",
        "id_text AS id",
        "stack(2, 'accepted', 1L, 'duplicate', deliveries - 1) AS (verdict, n)",
    )
    quarantined_counts = quarantined.selectExpr(
        "to_date(updated_at_dt) AS change_date", "id", "verdict", "1L AS n"
    )
    return (
        accepted_counts.filter("n > 0")
        .unionByName(quarantined_counts)
        .groupBy("change_date", "verdict")
        .agg(*named_exprs(n_rows="sum(n)", n_leads="count(DISTINCT id)"))
    )


def _rejection_reason() -> Column:
    """Return a row's first validation failure, or null if the row is valid."""
    return (
        when(parse_bigint("id").isNull(), "bad_id")
        .when(parse_bigint("pipeline_id").isNull(), "bad_funnel")
        .when(parse_bigint("status_id").isNull(), "bad_status")
        .when(
            ~parse_bigint("updated_at").eqNullSafe(epoch_seconds("updated_at_dt")),
            "bad_epoch",
        )
        .when(
            expr("created_at_dt IS NULL OR created_at_dt > updated_at_dt"),
            "bad_created",
        )
    )
