"""Skew-resistant window operators over each key's ordered events.

A plain window partitioned by lead would send a hot key's entire history to a single task. These operators
use two passes instead. The first partitions by key and week. Only the first and last row of each week can
depend on other weeks, so the second pass colocates just those boundary rows and leaves the rest
partitioned by week.

The input must have at most one row per key and second. A window partition therefore holds at most 604,800 rows
in the first pass, and a boundary partition two rows per week of history, regardless of log size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, struct, when

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.times import week_start


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add `previous` and `following` structs with the time and `columns` of the key's adjacent events, or null.

    `keep` is a filter predicate on the output rows and may reference both structs. It is applied as early as
    possible, so most rejected rows skip the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    event = struct(time, *columns)
    week_window = Window.partitionBy(*keys, "_week").orderBy(time)
    boundary_window = Window.partitionBy(*keys, "_inner_week").orderBy(time)
    is_interior = (
        lag(time).over(week_window).isNotNull()
        & lead(time).over(week_window).isNotNull()
    )
    return (
        events.withColumn("_week", week_start(time))
        .withColumns(
            {
                "previous": lag(event).over(week_window),
                "following": lead(event).over(week_window),
                "_inner_week": when(is_interior, col("_week")),
            }
        )
        .filter(isnull("_inner_week") | keep)
        .withColumns(
            {
                "previous": coalesce("previous", lag(event).over(boundary_window)),
                "following": coalesce("following", lead(event).over(boundary_window)),
            }
        )
        .filter(keep)
        .drop("_week", "_inner_week")
    )


def runs(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same non-null value (gaps and islands).

    Each row has the key and value; `first_at` and `last_at`, the times of the run's first and last event;
    `next_at`, the start of the key's next run, null for the last; `n_events`; and `run_no`, the 1-based run
    number within the key. Numbering takes a third shuffle, which is planned only if `run_no` is selected.
    """
    events = events.select(
        col(key).alias("key"), col(time).alias("at"), col(value).alias("value")
    )
    return _merge_runs_across_weeks(_build_weekly_runs(events)).selectExpr(
        f"key AS {key}",
        f"value AS {value}",
        "first_at",
        "last_at",
        "next_at",
        "n_events",
        # The last run to start in a week is a boundary run, so it gives the number of runs started in earlier weeks.
        "piece_no + max(seam_run_no - piece_no) OVER (PARTITION BY key, week) AS run_no",
    )


def _build_weekly_runs(events: DataFrame) -> DataFrame:
    """Build the runs within each key and week, numbered by `piece_no`. `next_at` is null for the week's last run."""
    week_window = "PARTITION BY key, week ORDER BY at"
    return (
        events.withColumn("week", week_start("at"))
        .select(
            "*",
            *named_exprs(
                repeats=f"value <=> lag(value) OVER ({week_window})",
                next_at=f"lead(at) OVER ({week_window})",
            ),
        )
        .select(
            "*",
            *named_exprs(
                piece_no=f"count_if(NOT repeats) OVER ({week_window} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .groupBy("key", "week", "piece_no", "value")
        .agg(
            *named_exprs(
                first_at="min(at)",
                last_at="max(at)",
                next_at="max_by(next_at, at)",
                n_events="count(*)",
            )
        )
    )


def _merge_runs_across_weeks(weekly_runs: DataFrame) -> DataFrame:
    """Merge runs that continue across week boundaries, and assign `seam_run_no` to the boundary runs."""
    boundary_window = "PARTITION BY key, inner_week ORDER BY first_at"
    run_increment = "CASE WHEN continues THEN 0 ELSE greatest(piece_no - 1, 1) END"
    return (
        weekly_runs.select(
            "*",
            *named_exprs(
                inner_week="CASE WHEN piece_no > 1 AND next_at IS NOT NULL THEN week END"
            ),
        )
        .select(
            "*",
            *named_exprs(
                continues=f"piece_no = 1 AND value <=> lag(value) OVER ({boundary_window})",
                ends_at=f"coalesce(next_at, lead(first_at) OVER ({boundary_window}))",
            ),
        )
        .select(
            "*",
            *named_exprs(
                begun=f"sum({run_increment}) OVER ({boundary_window} ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .groupBy("key", "inner_week", "begun", "value")
        .agg(
            *named_exprs(
                first_at="min(first_at)",
                last_at="max(last_at)",
                next_at="max_by(ends_at, first_at)",
                n_events="sum(n_events)",
                week="min(week)",
                piece_no="min_by(piece_no, first_at)",
                seam_run_no="CASE WHEN inner_week IS NULL THEN begun END",
            )
        )
    )
