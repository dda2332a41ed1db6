"""Model funnels as Markov chains.

Spark aggregates the logs to transition counts per pair of stages. The result is bounded by the square of the number
of stages regardless of log size, so the linear algebra runs within a task.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_date

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import (
    BUDGET_FIELD_ID,
    compact_fields,
    field_value,
)
from funnelworks.functions.statuses import LOST, WON, is_closed
from funnelworks.functions.text import parse_bigint
from funnelworks.functions.times import week_start
from funnelworks.operators.ladders import (
    STAGE_KEY,
    build_ladders,
    join_ladder,
    with_stage,
)
from funnelworks.operators.moves import get_ladder_moves
from funnelworks.operators.states import (
    get_period_end_states,
    decode_stage_no,
    encode_state_order,
)

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_win_probabilities(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    """Compute each stage's eventual win and loss probabilities from historical transitions.

    Won, lost and any stage without outgoing transitions are absorbing states, so the two may sum to less than 1.
    """
    transition_counts = (
        get_ladder_moves(transitions.where(~is_closed("old_status_id")), stages)
        .groupBy("pipeline_id", "old_status_id", "status_id")
        .count()
        .toDF(*STAGE_KEY, "next_status_id", "n_moves")
    )
    return (
        build_ladders(stages, *STAGE_KEY, "funnel_id")
        .join(transition_counts, STAGE_KEY, "left")
        .select("funnel_id", "status_id", "next_status_id", "n_moves")
        .groupBy("funnel_id")
        .applyInPandas(
            _solve_funnel,
            "funnel_id long, status_id string, n_moves_out long, p_win double, p_loss double",
        )
    )


def compute_open_lead_value(
    changes: DataFrame, transitions: DataFrame, stages: DataFrame
) -> DataFrame:
    """Sum the latest lead budgets per non-empty open stage, both unweighted and weighted by win probability."""
    leads = (
        join_ladder(changes, stages, "stage_no")
        .withColumn("fields", compact_fields())
        .withColumn("budget_text", field_value("fields", BUDGET_FIELD_ID))
        .withColumn("budget", parse_bigint("budget_text"))
        .groupBy("id")
        .agg(
            decode_stage_no(F.max(encode_state_order())).alias("stage_no"),
            *named_exprs(
                latest="max(struct(updated_at_dt, budget)) FILTER (WHERE budget IS NOT NULL)"
            ),
        )
    )
    return (
        with_stage(leads, stages)
        .where(~is_closed())
        .groupBy("funnel_id", "status_id")
        .agg(
            *named_exprs(
                n_leads="count(*)",
                n_budgets="count(latest)",
                budget="coalesce(sum(double(latest.budget)), 0)",
            )
        )
        .join(
            compute_win_probabilities(transitions, stages), ["funnel_id", "status_id"]
        )
        .select(
            "funnel_id",
            "status_id",
            "n_leads",
            "n_budgets",
            "budget",
            "p_win",
            *named_exprs(expected="budget * p_win"),
        )
    )


def forecast_stock(changes: DataFrame, stages: DataFrame, weeks: int) -> DataFrame:
    """Forecast leads per stage for 0 to `weeks` weeks after the log's last week, using past weekly transition rates."""
    # Each lead has at most one row per week. Inactive weeks are counted rather than expanded into rows.
    window_clause = "OVER (PARTITION BY id ORDER BY period)"
    weekly_transitions = (
        get_period_end_states(
            changes, stages, floor(unix_date(week_start("updated_at_dt")) / 7)
        )
        .select(
            "*",
            *named_exprs(
                next_stage_no=f"lead(stage_no) {window_clause}",
                next_period=f"lead(period) {window_clause}",
            ),
        )
        .groupBy(
            "stage_no",
            "next_stage_no",
            *named_exprs(lying_since="CASE WHEN next_period IS NULL THEN period END"),
        )
        .agg(
            *named_exprs(
                n_leads="count(*)", still_weeks="sum(next_period - period - 1)"
            )
        )
    )

    def forecast(counts: pd.DataFrame) -> pd.DataFrame:
        return _project_stock(counts, weeks)

    return (
        build_ladders(stages, "stage_no", "funnel_id", "status_id")
        .join(weekly_transitions, "stage_no", "left")
        .groupBy()
        .applyInPandas(
            forecast,
            "funnel_id long, status_id string, weeks_ahead int, expected_leads double",
        )
    )


def absorption_probabilities(
    transition_matrix: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Return each state's probability of reaching a target state. Targets must have no outgoing transitions.

    The linear system includes only states that can reach a target. This keeps it non-singular when other states
    form a closed loop, and gives those states a probability of exactly 0.
    """
    can_reach_target = is_target.copy()
    for _ in range(len(transition_matrix)):
        can_reach_target |= transition_matrix[:, can_reach_target].any(axis=1)
    probabilities = np.zeros(len(transition_matrix))
    coefficients = (
        np.eye(can_reach_target.sum())
        - transition_matrix[np.ix_(can_reach_target, can_reach_target)]
    )
    probabilities[can_reach_target] = np.linalg.solve(
        coefficients, is_target[can_reach_target].astype(float)
    )
    return np.where(is_target, 1.0, probabilities.clip(0, 1))


def _solve_funnel(moves: pd.DataFrame) -> pd.DataFrame:
    result = moves[["funnel_id", "status_id"]].drop_duplicates()
    statuses = pd.Index(result.status_id)
    observed = moves.dropna()
    counts = np.zeros((len(statuses), len(statuses)), dtype=np.int64)
    counts[
        statuses.get_indexer(observed.status_id),
        statuses.get_indexer(observed.next_status_id),
    ] = observed.n_moves
    transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    p_win = absorption_probabilities(transition_matrix, statuses == WON)
    p_loss = np.minimum(
        absorption_probabilities(transition_matrix, statuses == LOST), 1 - p_win
    )
    return result.assign(n_moves_out=counts.sum(axis=1), p_win=p_win, p_loss=p_loss)


def _project_stock(counts: pd.DataFrame, weeks: int) -> pd.DataFrame:
    stages = (
        counts.drop_duplicates("stage_no")
        .set_index("stage_no")
        .sort_index()[["funnel_id", "status_id"]]
    )
    get_indices = stages.index.get_indexer
    transitions = counts.dropna(subset="next_stage_no")
    current = counts.dropna(subset="lying_since")

    transition_counts = np.zeros((len(stages), len(stages)))
    idle_weeks = np.zeros(len(stages))
    lead_counts = np.zeros(len(stages))
    transition_counts[
        get_indices(transitions.stage_no), get_indices(transitions.next_stage_no)
    ] = transitions.n_leads
    np.add.at(idle_weeks, get_indices(transitions.stage_no), transitions.still_weeks)
    np.add.at(
        idle_weeks,
        get_indices(current.stage_no),
        current.n_leads * (current.lying_since.max() - current.lying_since),
    )
    np.add.at(lead_counts, get_indices(current.stage_no), current.n_leads)
    transition_counts += np.diag(idle_weeks)
    # Treat a stage with no observed week-to-week transitions as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    return pd.concat(
        stages.assign(
            weeks_ahead=weeks_ahead,
            expected_leads=lead_counts
            @ np.linalg.matrix_power(transition_matrix, weeks_ahead),
        )
        for weeks_ahead in range(weeks + 1)
    )
