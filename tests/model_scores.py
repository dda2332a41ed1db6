"""Model evaluation metrics, computed without Spark."""

import numpy as np
import pandas as pd

from funnelworks.definitions import definition
from funnelworks.plans.models.segments import MEASURES
from tests.support import run_sql

# Hand-labelled free-text variants of each standard loss reason in the sample tables.
REASON_VARIANTS = {
    "нет задачи": ["нет адачи", "пока не нужно", "неактуально"],
    "не дозвонились": ["не дзвонились", "недозвон", "не берут трубку"],
    "ошибочное обращение": ["ошибчное обращение", "ошиблись номером", "спам"],
    "нет денег в этом году": ["нет енег в этом году", "денег нет", "бюджет урезали"],
    "не хватает функций": ["не хатает функций", "мало функций", "нет нужного отчёта"],
    "высокая цена": ["высоая цена", "дороговато", 'сказали "дорого"'],
    "ушли к другому поставщику": [
        "ушлик другому поставщику",
        "выбрали других",
        "уже купили\nу соседей",
    ],
    "сделают своими силами": ["сделют своими силами", "своя разработка", "пишут сами"],
    "не прошли юристов": ["не пошли юристов", "юристы против", "спор по договору"],
}


def get_lead_outcomes(source: str) -> pd.DataFrame:
    """Return each lead's start time, days to close and whether it was won within 21 days (null until 21 days elapse)."""
    sql = """
        SELECT id, min(updated_at_dt) AS started_at,
               date_diff('second', started_at, min(updated_at_dt) FILTER (status_id IN ('142', '143'))) / 86400
                   AS actual_days,
               CASE WHEN started_at + INTERVAL 21 DAYS <= (SELECT max(updated_at_dt) FROM lead_changes)
                    THEN coalesce(min(updated_at_dt) FILTER (status_id = '142') <= started_at + INTERVAL 21 DAYS, false)
               END AS won
        FROM lead_changes GROUP BY id
    """
    return run_sql(source, sql).to_pandas()


def get_loss_reasons(source: str) -> pd.DataFrame:
    """Return each loss event with its lexicographically greatest stated reason."""
    sql = f"""
        SELECT id, updated_at_dt, max(nullif(lower(trim(field_value, ' ')), '')) AS stated_reason
        FROM status_transitions
        LEFT JOIN (FROM ({definition("field_values")}) WHERE field_id = 504 AND is_first) USING (custom_fields)
        WHERE status_id = '143' GROUP BY ALL
    """
    return run_sql(source, sql).to_pandas()


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    """Return the ROC AUC: the probability that a won lead scores higher than one that was not won."""
    labelled = predictions.dropna(subset="won")
    won = labelled.won.astype(bool)
    n_positive, n_negative = won.sum(), (~won).sum()
    return (
        labelled.win_score.rank()[won].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


def compute_relative_mae(
    predictions: pd.DataFrame, outcomes: pd.DataFrame, cutoff: pd.Timestamp
) -> float:
    """Return the mean absolute error divided by that of a baseline that always predicts the pre-cutoff median."""
    closed_at = outcomes.started_at + pd.to_timedelta(outcomes.actual_days, "D")
    median = outcomes.actual_days[
        (closed_at < cutoff) & (outcomes.actual_days > 1)
    ].median()
    actual = predictions.actual_days
    return (actual - predictions.predicted_days).abs().mean() / (
        actual - median
    ).abs().mean()


def compute_accuracy_gain(
    predictions: pd.DataFrame, losses: pd.DataFrame, cutoff: pd.Timestamp
) -> float:
    """Return the accuracy on stated reasons minus that of a baseline that always predicts the pre-cutoff mode."""
    most_common_reason = (
        losses.stated_reason[losses.updated_at_dt < cutoff].mode().max()
    )
    labelled = predictions.dropna(subset="stated_reason")
    return (labelled.stated_reason == labelled.predicted_reason).mean() - (
        labelled.stated_reason == most_common_reason
    ).mean()


def compute_segment_quality(segmented_leads: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of leads assigned to their nearest centroid and the ratio of within-segment to total variance."""
    features = np.log1p(segmented_leads[MEASURES].astype(float))
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(segmented_leads.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(features)), centroids.index.get_indexer(segmented_leads.segment)
    ]
    return (
        assigned_distances <= distances.min(axis=1)
    ).mean(), assigned_distances.sum() / (features**2).to_numpy().sum()


def compute_grouping_accuracy(grouped_reasons: pd.DataFrame) -> float:
    """Return the accuracy of mapping free-text reasons to standard reasons, weighted by lead count."""
    expected = grouped_reasons.reason.map(
        {
            variant: standard
            for standard, variants in REASON_VARIANTS.items()
            for variant in variants
        }
    )
    return (
        grouped_reasons.n_leads[expected == grouped_reasons.standard_reason].sum()
        / grouped_reasons.n_leads[expected.notna()].sum()
    )
