"""Model jobs that read a source folder. Jobs with a `cutoff` train on the log rows before it and predict the rest."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.calendars import latest_change_time
from funnelworks.plans.models import (
    customers,
    first_day,
    markov,
    reason_groups,
    refusals,
    segments,
)
from funnelworks.plans.snapshot.movements import MAIN_FUNNEL_ID, SnapshotScope
from funnelworks.plans.snapshot.rows import snapshot_tally
from funnelworks.sources.crm import (
    LOG_TABLES,
    Crm,
    union_changes_and_transitions,
    read_table,
    read_tables,
)
from funnelworks.sources.folders import make_temp_path, materialise

DEFAULT_CUTOFF = date(2024, 1, 1)


def duplicate_lead_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group leads that belong to the same customer, based on shared phone numbers and email addresses.

    Returns one row per lead with a numeric id, with the minimum id and size of its group.
    """
    return customers.group_leads_by_contact(read_table(spark, source, "lead_changes"))


def weekly_stage_customers(
    spark: SparkSession, source: str, *, funnel_id: int = MAIN_FUNNEL_ID
) -> DataFrame:
    """Count distinct customers in the funnel, to show how much duplicate leads inflate it.

    Returns one row per week, funnel type and stage of the snapshot.
    """
    snapshot = snapshot_tally(
        Crm.read(spark, source), SnapshotScope(funnel_id), with_texts=False
    )
    return customers.count_customers_per_stage(
        snapshot, duplicate_lead_groups(spark, source)
    )


def stage_win_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the win probability of a lead in each stage from historical transitions.

    Returns one row per stage, with the probabilities of ending won or lost after any number of moves.
    """
    return markov.compute_win_probabilities(
        *read_tables(spark, source, "status_transitions", "funnel_stages")
    )


def open_funnel_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the expected value of open leads by weighting their budgets by their stage's win probability.

    Returns one row per non-empty open stage.
    """
    return markov.compute_open_lead_value(
        *read_tables(spark, source, *LOG_TABLES, "funnel_stages")
    )


def stage_stock_forecast(
    spark: SparkSession, source: str, *, weeks: int = 8
) -> DataFrame:
    """Forecast the number of leads in each stage by applying historical transition rates to the current leads.

    Returns one row per stage and week ahead, from 0 to `weeks`. Assumes no new leads arrive.
    """
    return markov.forecast_stock(
        *read_tables(spark, source, "lead_changes", "funnel_stages"), weeks
    )


def lead_win_scoring(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 21,
    iterations: int = first_day.ITERATIONS,
    target: str | None = None,
) -> DataFrame:
    """Score each lead's probability of being won within `days`, based on its first day.

    Returns one row per lead started since `cutoff` and still open after a day. The model is saved to `target`, which
    must not exist yet, and reloaded for scoring. The solver runs for at most `iterations`.
    """
    changes, cards, stages = read_tables(
        spark, source, "lead_changes", "lead_cards", "funnel_stages"
    )
    leads = materialise(first_day.build_first_day_features(changes, cards, stages))
    target = target or make_temp_path(spark, "win-model")
    first_day.train_win_model(leads, cutoff, days, iterations).save(target)
    return first_day.score_wins(
        PipelineModel.load(target), leads, cutoff, days, latest_change_time(changes)
    )


def days_to_close_estimate(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    iterations: int = first_day.ITERATIONS,
) -> DataFrame:
    """Estimate how many days each lead will take to close, based on its first day.

    Returns one row per lead started since `cutoff` and still open after a day. The solver runs for at most
    `iterations`.
    """
    changes, cards, stages = read_tables(
        spark, source, "lead_changes", "lead_cards", "funnel_stages"
    )
    leads = materialise(first_day.build_first_day_features(changes, cards, stages))
    return first_day.estimate_durations(
        first_day.train_duration_model(leads, cutoff, iterations), leads, cutoff
    )


def refusal_reason_prediction(
    spark: SparkSession, source: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict refusal reasons, to explain losses that were closed without one.

    Returns one row per loss since `cutoff`, with the stated reason, if any, for comparison.
    """
    return refusals.predict_reasons(
        *read_tables(spark, source, "status_transitions", "funnel_stages"), cutoff
    )


def refusal_reason_grouping(
    spark: SparkSession, source: str, *, min_confidence: float = 0.5
) -> DataFrame:
    """Map free-text refusal reasons to the account's canonical list of reasons.

    Returns one row per distinct text, with its match method and confidence. Trains on manually labelled examples.
    """
    changes, transitions, canonical_reasons, examples = read_tables(
        spark, source, *LOG_TABLES, "refusal_reasons", "reason_examples"
    )
    return reason_groups.group_reasons(
        union_changes_and_transitions(changes, transitions),
        canonical_reasons,
        examples,
        min_confidence,
    )


def lead_activity_segments(
    spark: SparkSession,
    source: str,
    *,
    n_segments: int = 5,
    max_starts: int = 4,
    good_enough: float = 0.25,
) -> DataFrame:
    """Cluster leads into activity segments, ranging from a single update to weeks of activity.

    Returns one row per lead, with four activity metrics and its segment. Clustering runs up to `max_starts` times,
    stopping once the within-segment share of the variance is at most `good_enough`.
    """
    return segments.segment_leads_by_activity(
        read_table(spark, source, "lead_changes"), n_segments, max_starts, good_enough
    )
