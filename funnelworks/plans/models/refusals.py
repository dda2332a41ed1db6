"""Predict refusal reasons for losses where staff left the reason blank."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import compact_fields, stated_reason
from funnelworks.functions.statuses import is_lost
from funnelworks.functions.times import midnight
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.operators.ladders import join_ladder
from funnelworks.plans.models.traits import categorical_features, profile_fields
from funnelworks.sources.folders import materialise

# Pseudo-count that smooths each reason's features towards the overall distribution, so rare reasons don't overfit.
_SMOOTHING_LOSSES = 10


def predict_reasons(
    transitions: DataFrame, stages: DataFrame, cutoff: date
) -> DataFrame:
    """Return each loss since `cutoff` with its `stated_reason`, if any, and a reason predicted from earlier losses.

    The model is naive Bayes over all earlier reasons, with no limit on their number or rarity. Its features are the
    stage reached and the customer profile, never the reason field. Losses with no known features fall back to the
    most frequent reason.
    """
    losses = materialise(_extract_losses(transitions, stages))
    is_history = col("updated_at_dt") < midnight(cutoff)
    history = losses.filter(is_history).dropna(subset="stated_reason")
    recent = losses.filter(~is_history)
    reason_counts = history.groupBy(*named_exprs(reason="stated_reason")).agg(
        *named_exprs(n_reason="count(*)")
    )
    fallback_reason = reason_counts.agg(
        expr("max(struct(n_reason, reason)).reason")
    ).scalar()
    predictions = materialise(
        _find_most_likely_reasons(
            recent.select("traits").distinct(), history, reason_counts
        )
    )
    return recent.join(broadcast_if_small(predictions), "traits", "left").select(
        "id",
        "updated_at_dt",
        "stated_reason",
        coalesce("reason", fallback_reason).alias("predicted_reason"),
    )


def _extract_losses(transitions: DataFrame, stages: DataFrame) -> DataFrame:
    losses_at_previous_stage = transitions.filter(is_lost()).withColumn(
        "status_id", col("old_status_id")
    )
    features = categorical_features("channel", "staff_size", "stage")
    return (
        join_ladder(
            losses_at_previous_stage, stages, "position", "ladder_size", how="left"
        )
        .withColumn("fields", compact_fields())
        .withColumns({"reason": stated_reason("fields"), **profile_fields("fields")})
        .groupBy("id", "updated_at_dt")
        .agg(
            *named_exprs(
                stated_reason="nullif(max(reason), '')",
                channel="max(channel)",
                staff_size="max(staff_size)",
            ),
            *named_exprs(stage="max(concat(position, ' of ', ladder_size))"),
        )
        .select("id", "updated_at_dt", "stated_reason", features.alias("traits"))
    )


def _find_most_likely_reasons(
    feature_sets: DataFrame, history: DataFrame, reason_counts: DataFrame
) -> DataFrame:
    """Return the top-scoring `reason` for each `traits` array, among reasons seen with at least one of its features."""
    pairs = history.select(
        explode("traits").alias("trait"), *named_exprs(reason="stated_reason")
    )
    pairs = pairs.groupBy("trait", "reason").agg(*named_exprs(n_both="count(*)"))
    # Log-likelihood gain over a reason never seen with the feature. Decimals make the sum independent of row order.
    gain_sql = f"CAST(log1p(n_both / n_trait * n_losses / {_SMOOTHING_LOSSES}) AS decimal(12, 8))"
    gains = (
        pairs.join(
            pairs.groupBy("trait").agg(*named_exprs(n_trait="sum(n_both)")), "trait"
        )
        .withColumn("n_losses", reason_counts.agg(F.sum("n_reason")).scalar())
        .join(reason_counts, "reason")
        .select("trait", "reason", "n_reason", *named_exprs(gain=gain_sql))
    )
    return (
        feature_sets.withColumn("trait", explode("traits"))
        .join(gains, "trait")
        .groupBy("traits", "reason", "n_reason")
        .agg(
            *named_exprs(
                score=f"ln(n_reason) + sum(gain) - size(traits) * ln(n_reason + {_SMOOTHING_LOSSES})"
            )
        )
        .groupBy("traits")
        .agg(*named_exprs(reason="max(struct(score, reason)).reason"))
    )
