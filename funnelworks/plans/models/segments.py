"""Segment leads by the volume and duration of their activity."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.sources.folders import materialise

MEASURES = ["n_times", "n_statuses", "n_days", "span_days"]


def compute_lead_activity(changes: DataFrame) -> DataFrame:
    """Count each lead's distinct change timestamps, statuses and dates, and the days from its first to last change."""
    return (
        changes.withColumn("day", to_date("updated_at_dt"))
        .groupBy("id")
        .agg(
            *named_exprs(
                n_times="count(DISTINCT updated_at_dt)",
                n_statuses="count(DISTINCT status_id)",
                n_days="count(DISTINCT day)",
                span_days="datediff(max(day), min(day))",
            )
        )
    )


def segment_leads_by_activity(
    changes: DataFrame, n_segments: int, max_starts: int, target_variance_ratio: float
) -> DataFrame:
    """Return each lead's activity metrics and k-means `segment`, where segment 0 is the least active.

    Clustering uses the standardised logarithms of the metrics. The metrics are small integers, so billions of leads
    reduce to relatively few distinct points, and k-means is fitted on those, weighted by lead count. It can converge
    to a poor local optimum, so it is run up to `max_starts` times, until the fraction of unexplained variance is at
    most `target_variance_ratio`.
    """
    leads = materialise(compute_lead_activity(changes))
    log_measures = [log1p(measure) for measure in MEASURES]
    n_leads, means, stddevs = leads.agg(
        count("*"),
        array(*map(avg, log_measures)),
        array(*map(stddev_pop, log_measures)),
    ).first()
    scaled = [
        (x - mean) / stddev
        for x, mean, stddev in zip(log_measures, means, stddevs)
        if (stddev or 0) > 1e-12
    ]
    if not scaled:
        return leads.withColumn("segment", lit(0))

    features = array_to_vector(array(*scaled))
    points = (
        leads.groupBy(*MEASURES)
        .count()
        .orderBy(*MEASURES)
        .withColumn("features", features)
    )
    model = _fit_kmeans(
        materialise(points),
        n_segments,
        max_starts,
        enough_cost=target_variance_ratio * n_leads * len(scaled),
    )
    cluster_ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    segment = get(lit(cluster_ranks), col("prediction"))
    return model.transform(leads.withColumn("features", features)).select(
        "id", *MEASURES, segment.alias("segment")
    )


def _fit_kmeans(
    points: DataFrame, n_segments: int, max_starts: int, enough_cost: float
) -> KMeansModel:
    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        return (
            n_segments - np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    # The row solver also handles inputs with fewer points than clusters.
    kmeans = KMeans(
        k=n_segments, weightCol="count", solver="row", maxIter=100, tol=0.01
    )
    models = []
    for seed in range(max_starts):
        models.append(kmeans.setSeed(seed).fit(points))
        n_empty_clusters, cost = evaluate_model(models[-1])
        if not n_empty_clusters and cost <= enough_cost:
            break
    return min(models, key=evaluate_model)
