"""Build and join ladders, the ordered lists of each funnel's stages.

The stage table holds account configuration and doesn't grow with the logs, so it is ranked in a single
partition without a shuffle.
"""

from pyspark.sql import DataFrame

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.text import parse_bigint
from funnelworks.operators.joins import broadcast_if_small

# Sort value of the won stage. Stages that sort after it don't count as progress.
LAST_PROGRESS_SORT = 10_000

STAGE_KEY = ["pipeline_id", "status_id"]

_STAGE_ORDER_WINDOW = "PARTITION BY id ORDER BY sort, status_id"
_DERIVED_COLUMNS = {
    "funnel_id": "id",
    "pipeline_id": "CAST(id AS string)",
    "position": f"row_number() OVER ({_STAGE_ORDER_WINDOW})",
    "ladder_size": "CAST(count(*) OVER (PARTITION BY id) AS int)",
    "stages_passed": f"array_join(collect_list(status_id) OVER ({_STAGE_ORDER_WINDOW}), ',')",
    "stage_no": "row_number() OVER (ORDER BY sort, CAST(id AS string), status_id)",
}


def build_ladders(stages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stage with a numeric sort value, selecting `columns` from:

    - `funnel_id`, and `pipeline_id`, the same id cast to string to match the logs;
    - `status_id`, `status_name` and `sort`;
    - `position`: the 1-based position in the funnel, ordered by sort value and then status id;
    - `ladder_size`: the number of such stages in the funnel;
    - `stages_passed`: the comma-separated status ids from the first stage through this one;
    - `stage_no`: a 1-based stage number, unique across funnels. When a lead has several stages
      at the same timestamp, the highest number takes precedence.
    """
    return _with_numeric_sort(stages).selectExpr(
        *[f"{_DERIVED_COLUMNS.get(column, column)} AS {column}" for column in columns]
    )


def join_ladder(
    log: DataFrame, stages: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join log rows to their funnel's ladder on `STAGE_KEY`, adding `columns` from `build_ladders`."""
    return log.join(
        broadcast_if_small(build_ladders(stages, *STAGE_KEY, *columns)), STAGE_KEY, how
    )


def with_stage(df: DataFrame, stages: DataFrame, *columns: str) -> DataFrame:
    """Join on `stage_no` to add `funnel_id`, `status_id` and any extra `columns` from `build_ladders`."""
    return df.join(
        broadcast_if_small(
            build_ladders(stages, "stage_no", "funnel_id", "status_id", *columns)
        ),
        "stage_no",
    )


def get_stage_names(stages: DataFrame) -> DataFrame:
    """Return `funnel_id` and `status_name` with the logs' string join keys for all stages, including off-ladder ones."""
    return stages.selectExpr(
        "CAST(id AS string) AS pipeline_id",
        "status_id",
        "id AS funnel_id",
        "status_name",
    )


def get_progress_statuses(stages: DataFrame) -> DataFrame:
    """Return each `status_id` that marks progress in any funnel, with its maximum `sort` and its rank as `progress_no`."""
    return (
        _with_numeric_sort(stages)
        .filter(f"sort <= {LAST_PROGRESS_SORT}")
        .groupBy("status_id")
        .agg(*named_exprs(sort="max(sort)"))
        .selectExpr("*", "row_number() OVER (ORDER BY sort, status_id) AS progress_no")
    )


def with_progress_sort(
    log: DataFrame, stages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join log rows to `get_progress_statuses` on `status_id`."""
    return log.join(broadcast_if_small(get_progress_statuses(stages)), "status_id", how)


def _with_numeric_sort(stages: DataFrame) -> DataFrame:
    return (
        stages.coalesce(1)
        .withColumn("sort", parse_bigint("status_sort"))
        .filter("sort IS NOT NULL")
    )
