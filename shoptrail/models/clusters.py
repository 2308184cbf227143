"""Behavioural session segmentation using k-means on event counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.events import (
    IS_VIEW,
    SESSION_COLUMNS,
    filter_events,
    select_fields,
)
from shoptrail.sources.scratch import materialize

# Maps each feature name to the SQL predicate for the events it counts.
COUNT_FEATURES = {
    "page_views": IS_VIEW,
    "searches": "event_name = 'view_search_results'",
    "item_views": "event_name = 'view_item'",
    "cart_adds": "event_name = 'add_to_cart'",
    "purchases": "event_name = 'purchase'",
    "registration_steps": "event_name = 'registration_step'",
}


def session_clusters(events: DataFrame, k: int = 6, restarts: int = 3) -> DataFrame:
    """Return each session's event counts and ``cluster_id``, clustering on ln(1 + count).

    Most sessions share a few feature vectors, so the model is fitted to the distinct vectors,
    weighted by session count. This optimises the same objective on far fewer rows. The restart
    with the lowest training cost is used.
    """
    sessions = materialize(
        select_fields(
            filter_events(events, having=SESSION_COLUMNS),
            *SESSION_COLUMNS,
            "event_name",
        )
        .groupBy(*SESSION_COLUMNS)
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({predicate})"
                    for name, predicate in COUNT_FEATURES.items()
                }
            )
        )
    )
    point = F.array(*map(F.log1p, COUNT_FEATURES)).alias("point")
    points = materialize(
        sessions.groupBy(*COUNT_FEATURES).count().select(point, "count")
    )
    centroids = sorted(row.point for row in points.take(k + 1))
    if len(centroids) > k:
        vectors = points.withColumn("features", array_to_vector("point"))
        k_means = KMeans(k=k, weightCol="count", maxIter=50)
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(restarts)]
        # Discard models with an empty cluster. If none remain, use k of the points as centroids.
        valid_models = [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == k
        ]
        best_model = min(
            valid_models, key=lambda model: model.summary.trainingCost, default=None
        )
        centroids = best_model.clusterCenters() if best_model else centroids[:k]
    return sessions.withColumns(
        columns(cluster_id=_nearest_cluster_expr(sorted(map(list, centroids), key=sum)))
    )


def _nearest_cluster_expr(centroids: Sequence[Sequence[float]]) -> str:
    distances = [
        " + ".join(
            f"pow(log1p({name}) - {x}D, 2)" for name, x in zip(COUNT_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = ", ".join(
        f"struct({distance} AS distance, {cluster_id} AS id)"
        for cluster_id, distance in enumerate(distances)
    )
    return f"array_min(array({candidates})).id" if centroids else "0"
