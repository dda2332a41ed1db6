"""Lead-level fact tables, precomputed so that reports don't have to derive them from the logs repeatedly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, posexplode, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import compact_fields, parse_field_entries
from funnelworks.functions.statuses import first_time_where, is_lost, is_won
from funnelworks.functions.times import seconds_between
from funnelworks.operators.ladders import with_stage
from funnelworks.operators.states import build_stage_stays

HISTORY_SCHEMA = """
    id string, stay_no bigint, funnel_id bigint, status_id string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean, n_states bigint
"""
MILESTONE_SCHEMA = """
    id string, created_at timestamp_ntz, first_move_at timestamp_ntz, first_won_at timestamp_ntz,
    first_lost_at timestamp_ntz, last_change_at timestamp_ntz, n_moves bigint,
    seconds_to_first_move bigint, seconds_to_win bigint
"""


def build_stage_history(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per stay in a stage. A lead's intervals have no overlaps or gaps."""
    return with_stage(build_stage_stays(changes, stages), stages).selectExpr(
        "id",
        "run_no AS stay_no",
        "funnel_id",
        "status_id",
        "first_at AS valid_from",
        "next_at AS valid_to",
        "next_at IS NULL AS is_current",
        "n_events AS n_states",
    )


def build_milestones(changes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Aggregate both logs into each lead's move count and times of creation, first move/win/loss and last change."""
    common_columns = ["id", "status_id", "updated_at_dt", "created_at_dt"]
    moves = transitions.select(
        *common_columns,
        *named_exprs(moved_from="nullif(coalesce(old_status_id, ''), status_id)"),
    )
    return (
        moves.unionByName(changes.select(*common_columns), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("created_at_dt").alias("created_at"),
            first_time_where(isnotnull("moved_from")).alias("first_move_at"),
            first_time_where(is_won()).alias("first_won_at"),
            first_time_where(is_lost()).alias("first_lost_at"),
            F.max("updated_at_dt").alias("last_change_at"),
            # Nulling out non-moves lets partial aggregation collapse them to one row per lead before the shuffle.
            count_distinct(
                "moved_from", _if_moved("updated_at_dt"), _if_moved("status_id")
            ).alias("n_moves"),
        )
        .withColumns(
            {
                "seconds_to_first_move": _age_at("first_move_at"),
                "seconds_to_win": _age_at("first_won_at"),
            }
        )
    )


def get_latest_field_values(changes: DataFrame) -> DataFrame:
    """Explode each lead's latest parseable custom fields into one row per value, with 1-based positions."""
    return (
        changes.filter(compact_fields().isNotNull())
        .groupBy("id")
        .agg(*named_exprs(latest="max(struct(updated_at_dt, custom_fields))"))
        .select(
            "id",
            "latest.updated_at_dt",
            posexplode(parse_field_entries("latest.custom_fields")).alias(
                "at", "entry"
            ),
        )
        .select("*", posexplode("entry.values").alias("value_at", "item"))
        .select(
            "id",
            *named_exprs(entry_no="at + 1", value_no="value_at + 1"),
            *named_exprs(
                field_id="entry.id", field_name="entry.name", field_value="item.value"
            ),
            "updated_at_dt",
        )
    )


def _if_moved(column: str) -> Column:
    return when(isnotnull("moved_from"), col(column))


def _age_at(milestone: str) -> Column:
    return when(
        col(milestone) >= col("created_at"), seconds_between("created_at", milestone)
    )
