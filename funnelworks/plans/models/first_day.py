"""Predict whether a lead will be won and when it will close, using features from its first 24 hours."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    log,
    make_dt_interval,
    when,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.functions.custom_fields import compact_fields
from funnelworks.functions.statuses import is_closed, is_won
from funnelworks.functions.times import DAY_SECONDS, midnight, seconds_between
from funnelworks.operators.ladders import join_ladder
from funnelworks.operators.tags import explode_card_tags
from funnelworks.plans.models.traits import (
    categorical_features,
    ordinal_features,
    profile_fields,
    build_feature_hasher,
)
from funnelworks.sources.folders import materialise

_N_FEATURES = 2**13

# Default iteration limit for the solvers. More iterations didn't improve the predictions for held-out leads.
ITERATIONS = 15

# Distributed floating-point sums vary slightly between runs, so predictions are rounded well above that noise.
_DECIMALS = 6


def build_first_day_features(
    changes: DataFrame, cards: DataFrame, stages: DataFrame
) -> DataFrame:
    """Return the features (`traits`) and win and close times of leads still open one day after `started_at`.

    Features use only the lead's first-day rows and its card tags, to prevent leakage from later rows.
    """
    state_columns = [
        "pipeline_id",
        "position",
        "ladder_size",
        "channel",
        "staff_size",
        "won",
        "closed",
    ]
    first_day_summary = (
        join_ladder(changes, stages, "position", "ladder_size", how="left")
        .withColumn("fields", compact_fields())
        .withColumns(
            {"won": is_won(), "closed": is_closed(), **profile_fields("fields")}
        )
        # A lead has only a few distinct combinations of stage and pick-list values, however often it is updated.
        .groupBy("id", *state_columns)
        .agg(*named_exprs(seen_at="min(updated_at_dt)"))
        .select(
            "*",
            *named_exprs(
                started_at="min(seen_at) OVER (PARTITION BY id)",
                won_at="min(IF(won, seen_at, NULL)) OVER (PARTITION BY id)",
                closed_at="min(IF(closed, seen_at, NULL)) OVER (PARTITION BY id)",
            ),
        )
        .filter("seen_at <= started_at + INTERVAL 1 DAY")
        .groupBy("id")
        .agg(
            *named_exprs(
                started_at="min(started_at)",
                won_at="min(won_at)",
                closed_at="min(closed_at)",
            ),
            *named_exprs(
                funnel="max(pipeline_id)",
                channel="max(channel)",
                staff_size="max(staff_size)",
            ),
            *named_exprs(
                position="max(position)", stages_left="min(ladder_size - position)"
            ),
            *named_exprs(changed="count(*) > 1", closed="bool_or(closed)"),
        )
        .filter("NOT closed")
    )
    # Hash tags into buckets before collecting them, which bounds the set size however many cards a lead has.
    tags = (
        explode_card_tags(cards)
        .groupBy(*named_exprs(id="CAST(id AS string)"))
        .agg(
            *named_exprs(
                tags=f"sort_array(collect_set(concat('tag=', pmod(hash(tag), {_N_FEATURES}))))"
            )
        )
    )
    features = concat(
        categorical_features("funnel", "channel", "staff_size", "changed"),
        ordinal_features("position"),
        ordinal_features("stages_left"),
        coalesce("tags", array()),
    )
    return first_day_summary.join(tags, "id", "left").select(
        "id", "started_at", "won_at", "closed_at", features.alias("traits")
    )


def train_win_model(
    leads: DataFrame, cutoff: date, days: int, iterations: int = ITERATIONS
) -> PipelineModel:
    """Train a logistic regression for winning within `days`, on leads whose outcome window ended before `cutoff`."""
    deadline = _deadline(days)
    history = leads.filter(deadline < midnight(cutoff))
    training_data = history.groupBy(
        "traits", _won_by(deadline).cast("double").alias("label")
    ).count()
    return _fit_pipeline(
        LogisticRegression(family="binomial", maxIter=iterations),
        training_data,
        prior_precision=5,
    )


def score_wins(
    model: PipelineModel, leads: DataFrame, cutoff: date, days: int, now: Column
) -> DataFrame:
    """Return `win_score` and `won` for leads started since `cutoff`. `won` is null until the outcome window ends."""
    deadline = _deadline(days)
    return model.transform(leads.filter(col("started_at") >= midnight(cutoff))).select(
        "id",
        "started_at",
        when(deadline <= now, _won_by(deadline)).alias("won"),
        F.round(vector_to_array("probability")[1], _DECIMALS).alias("win_score"),
    )


def train_duration_model(
    leads: DataFrame, cutoff: date, iterations: int = ITERATIONS
) -> PipelineModel:
    """Train a linear regression for the log of days to close, on leads closed before `cutoff`.

    Durations are long-tailed. The log transform targets the typical lead, and therefore a low absolute error.
    """
    history = leads.filter(col("closed_at") < midnight(cutoff))
    training_data = history.groupBy("traits").agg(
        avg(log(_days_open())).alias("label"), count("*").alias("count")
    )
    return _fit_pipeline(
        LinearRegression(maxIter=iterations), training_data, prior_precision=10
    )


def estimate_durations(
    model: PipelineModel, leads: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_days` to close for each lead started since `cutoff`, with `actual_days` if it has closed."""
    # These leads were still open after their first day, so clamp the prediction to at least one day.
    predicted_days = expr("exp(greatest(prediction, 0))")
    return model.transform(leads.filter(col("started_at") >= midnight(cutoff))).select(
        "id",
        "started_at",
        _days_open().alias("actual_days"),
        F.round(predicted_days, _DECIMALS).alias("predicted_days"),
    )


def _deadline(days: int) -> Column:
    return col("started_at") + make_dt_interval(lit(days))


def _won_by(deadline: Column) -> Column:
    return (col("won_at") <= deadline).eqNullSafe(True)


def _days_open() -> Column:
    return seconds_between("started_at", "closed_at") / DAY_SECONDS


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression,
    training_data: DataFrame,
    prior_precision: float,
) -> PipelineModel:
    """Fit on aggregated examples weighted by lead `count`, so the cost per iteration doesn't grow with the history.

    The coefficients have a zero-mean Gaussian prior (L2 penalty). Spark averages the loss, so `prior_precision` is
    divided by the number of leads.
    """
    # Add-one smoothing: featureless examples with labels 0 and 1 keep the fit defined for a small or empty history.
    smoothing_rows = training_data.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS traits", "id AS label", "1 AS count"
    )
    training_data = materialise(training_data.unionByName(smoothing_rows))
    (n_leads,) = training_data.agg(F.sum("count")).first()
    estimator.setParams(
        weightCol="count", regParam=prior_precision / n_leads, standardization=False
    )
    return Pipeline(stages=[build_feature_hasher(_N_FEATURES), estimator]).fit(
        training_data
    )
