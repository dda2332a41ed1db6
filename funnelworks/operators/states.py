"""Derive lead states from the change log, where a lead may have several stages in the same second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_date,
    when,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.text import parse_bigint
from funnelworks.functions.times import epoch_seconds
from funnelworks.operators.ladders import join_ladder, with_progress_sort
from funnelworks.operators.timelines import runs

# Fits 16 million stages in the low bits and epoch seconds up to the year 9999 in the high bits.
_STAGE_BITS = 24
_STAGE_RANGE = 2**_STAGE_BITS


def encode_state_order(
    time_col: str = "updated_at_dt", stage_no: str = "stage_no"
) -> Column:
    """Build a bigint sort key that orders a lead's rows by time and then by stage.

    Its maximum gives the latest state in a hash aggregate; the maximum of a struct would need a sort.
    """
    return epoch_seconds(time_col) * _STAGE_RANGE + col(stage_no)


def decode_stage_no(sort_key: Column) -> Column:
    """Extract `stage_no` from an `encode_state_order` sort key."""
    return pmod(sort_key, _STAGE_RANGE).cast("int")


def get_lead_states(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Return the highest `stage_no` per `id` and `updated_at_dt`, ignoring off-ladder changes."""
    return (
        join_ladder(changes, stages, "stage_no")
        .groupBy("id", "updated_at_dt")
        .agg(*named_exprs(stage_no="max(stage_no)"))
    )


def get_period_end_states(
    changes: DataFrame, stages: DataFrame, period: Column
) -> DataFrame:
    """Return each `id`'s last `stage_no` in every `period` (derived from the change time) in which it has changes."""
    return (
        join_ladder(changes, stages, "stage_no")
        .groupBy("id", period.alias("period"))
        .agg(decode_stage_no(F.max(encode_state_order())).alias("stage_no"))
    )


def build_stage_stays(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Return one row per continuous stay of an `id` in a `stage_no`, with the columns of `timelines.runs`."""
    return runs(get_lead_states(changes, stages), "id", "updated_at_dt", "stage_no")


def get_current_stays(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Return the `stage_no`, `first_at` and `last_at` of each `id`'s latest stay.

    Takes two shuffles and doesn't build earlier stays: states are reduced per lead and day to the three that can
    bound the latest stay, then reduced again per lead.
    """
    return (
        join_ladder(changes, stages, "stage_no")
        .groupBy("id", to_date("updated_at_dt"))
        .agg(_aggregate_last_stay(encode_state_order()).alias("stay"))
        .selectExpr("id", "explode(array(stay.before, stay.first, stay.last)) AS state")
        .groupBy("id")
        .agg(_aggregate_last_stay(col("state")).alias("stay"))
        .select(
            "id",
            decode_stage_no(col("stay.last")).alias("stage_no"),
            _decode_timestamp(col("stay.first")).alias("first_at"),
            _decode_timestamp(col("stay.last")).alias("last_at"),
        )
    )


def deduplicate_per_second(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Deduplicate a lead's changes within each second, keeping the most advanced status.

    `order_key` is the epoch string concatenated with that status's sort value, parsed as a bigint. `n_statuses`
    is the number of distinct candidate statuses. Changes that mark no progress, such as losses, are dropped.
    """
    dedup_keys = ["id", "pipeline_id", "updated_at", "updated_at_dt", "created_at_dt"]
    return (
        with_progress_sort(changes, stages)
        .groupBy(*dedup_keys)
        .agg(*named_exprs(competing="collect_set(struct(sort, status_id))"))
        .select("*", *named_exprs(winner="array_max(competing)"))
        .select(
            *dedup_keys,
            "winner.status_id",
            parse_bigint(concat("updated_at", "winner.sort")).alias("order_key"),
            *named_exprs(n_statuses="CAST(size(competing) AS bigint)"),
        )
    )


def _aggregate_last_stay(sort_key: Column) -> Column:
    """Aggregate `encode_state_order` keys into the latest stay's `first` and `last` state, and the state `before` it."""

    def merge_earlier_state(acc: Column, state: Column) -> Column:
        is_superseded = _decode_epoch_seconds(state) == _decode_epoch_seconds(
            acc["first"]
        )
        return (
            when(
                acc["last"].isNull(),
                acc.withField("first", state).withField("last", state),
            )
            .when(acc["before"].isNotNull() | is_superseded, acc)
            .when(
                decode_stage_no(state) == decode_stage_no(acc["last"]),
                acc.withField("first", state),
            )
            .otherwise(acc.withField("before", state))
        )

    initial_value = struct(
        *[lit(None).cast("bigint").alias(name) for name in ("before", "first", "last")]
    )
    return aggregate(
        sort_array(collect_set(sort_key), asc=False), initial_value, merge_earlier_state
    )


def _decode_epoch_seconds(sort_key: Column) -> Column:
    return shiftright(sort_key, _STAGE_BITS)


def _decode_timestamp(sort_key: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'") + _decode_epoch_seconds(sort_key) * expr(
        "INTERVAL 1 SECOND"
    )
