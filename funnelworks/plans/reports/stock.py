"""Lead counts per stage (stock) and active lead counts over time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    to_date,
    unix_date,
    xxhash64,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.operators.calendars import explode_by_day
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import build_ladders, join_ladder, with_stage
from funnelworks.operators.states import (
    get_period_end_states,
    decode_stage_no,
    encode_state_order,
)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_BITS = 14


def compute_daily_stock(changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Return each stage's end-of-day lead count, inflow and outflow for every day of the log.

    Stock is the running sum of the flows, which avoids generating rows for days on which a lead is unchanged.
    """
    flows = (
        get_period_end_states(changes, stages, to_date("updated_at_dt"))
        # A lead has at most one row per day here.
        .withColumn(
            "stage_before", expr("lag(stage_no) OVER (PARTITION BY id ORDER BY period)")
        )
        .filter("NOT stage_no <=> stage_before")
        .selectExpr(
            "period AS stock_date",
            "stack(2, stage_no, true, stage_before, false) AS (stage_no, came)",
        )
        .groupBy("stage_no", "stock_date")
        .agg(*named_exprs(n_in="count_if(came)", n_out="count_if(NOT came)"))
    )
    return (
        explode_by_day(
            build_ladders(stages, "stage_no", "funnel_id", "status_id"),
            changes,
            "stock_date",
        )
        .join(flows, ["stage_no", "stock_date"], "left")
        .fillna(0, ["n_in", "n_out"])
        .withColumn(
            "n_leads",
            expr("sum(n_in - n_out) OVER (PARTITION BY stage_no ORDER BY stock_date)"),
        )
        .select("funnel_id", "status_id", "stock_date", "n_leads", "n_in", "n_out")
    )


def compute_stock_at_runs(
    changes: DataFrame, stages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count leads per stage as of each run's start: by event time, by the rows ingested so far, and where both agree.

    To avoid duplicating log rows per run, each row is bucketed into the first run start at or after its event time
    and the first by which it had also been ingested. A lead's state is then carried forward until its next bucket.
    The start times, about one per week, are inlined in the plan as literals.
    """
    start_times = sorted(row.started_at for row in runs.select("started_at").collect())
    bucketed_states = (
        join_ladder(changes, stages, "stage_no")
        .select(
            "id",
            encode_state_order().alias("state"),
            _next_start_index("updated_at_dt", start_times).alias("happened"),
            _next_start_index(
                "greatest(updated_at_dt, ts_captured)", start_times
            ).alias("known"),
        )
        .withColumn("since", explode(array("happened", "known")))
        .groupBy("id", "since")
        .agg(
            *named_exprs(
                true_state="max(state)",
                known_state="max(state) FILTER (WHERE since = known)",
            )
        )
    )
    lead_window = Window.partitionBy("id").orderBy("since")
    intervals = (
        bucketed_states.select(
            "since",
            lead("since", default=len(start_times)).over(lead_window).alias("until"),
            decode_stage_no(F.max("true_state").over(lead_window)).alias("true_stage"),
            decode_stage_no(F.max("known_state").over(lead_window)).alias(
                "known_stage"
            ),
        )
        .filter("since < until")
        .groupBy("since", "until", "true_stage", "known_stage")
        .agg(*named_exprs(n="count(*)"))
    )
    counts = (
        intervals.withColumn("start_no", expr("explode(sequence(since, until - 1))"))
        .withColumn(
            "stage_no", expr("explode(array_distinct(array(true_stage, known_stage)))")
        )
        .groupBy("start_no", "stage_no")
        .agg(
            *named_exprs(
                n_true="sum(IF(stage_no = true_stage, n, 0))",
                n_known="sum(IF(stage_no = known_stage, n, 0))",
                n_both="sum(IF(true_stage = known_stage, n, 0))",
            )
        )
    )
    indexed_runs = runs.withColumn(
        "start_no", _next_start_index("started_at", start_times)
    )
    return (
        with_stage(counts, stages)
        .join(broadcast_if_small(indexed_runs), "start_no")
        .select("run_id", "funnel_id", "status_id", "n_true", "n_known", "n_both")
    )


def _next_start_index(time_expr: str, start_times: list[datetime]) -> Column:
    """Build a binary search expression for the index of the first of the sorted `start_times` >= `time_expr`."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({time_expr} <= TIMESTAMP_NTZ '{start_times[mid]}', {search(low, mid)}, {search(mid + 1, high)})"

    return expr(search(0, len(start_times)))


def estimate_active_leads(changes: DataFrame) -> DataFrame:
    """Return row counts per funnel and day, with approximate distinct lead counts over the last 1, 7 and 28 days.

    Only one HyperLogLog sketch per funnel and day is shuffled; longer windows are unions of the daily sketches.
    """
    funnel_window = Window.partitionBy("pipeline_id").orderBy(unix_date("change_date"))
    estimates = {
        f"leads_{n_days}d": hll_sketch_estimate(
            hll_union_agg("leads").over(funnel_window.rangeBetween(1 - n_days, 0))
        )
        for n_days in (1, 7, 28)
    }
    return (
        changes.fillna("", "pipeline_id")
        .groupBy("pipeline_id", to_date("updated_at_dt").alias("change_date"))
        # Hash the id first: sketches ignore the empty string, which is a valid lead id here.
        .agg(
            *named_exprs(n_rows="count(*)"),
            hll_sketch_agg(xxhash64("id"), _SKETCH_BITS).alias("leads"),
        )
        .withColumns(estimates)
        .drop("leads")
    )
