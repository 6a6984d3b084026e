"""Cluster asset groups into risk profiles by frequency, impact and service time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from faultwatch.functions.lifecycle import minutes_to_close
from faultwatch.session import checkpoint

METRICS = ("occurrence_count", "mean_impact", "mean_minutes")

# A standard deviation below this is floating-point noise, so the metric is treated as constant.
_SPREAD_EPSILON = 1e-9


def group_risk_clusters(
    occurrences: DataFrame, num_clusters: int = 5, num_restarts: int = 2
) -> DataFrame:
    """Assign each non-null asset group a ``cluster_id`` using k-means on standardised log metrics.

    The restart with the lowest training cost is kept. Clusters are numbered by ascending severity,
    so their ids keep the same meaning when the job is rerun.
    """
    group_metrics = checkpoint(
        occurrences.dropna(subset="asset_group")
        .groupBy("asset_group")
        .agg(
            count("*").alias("occurrence_count"),
            zeroifnull(avg(when(col("impact") > 0, col("impact")))).alias(
                "mean_impact"
            ),
            zeroifnull(avg(minutes_to_close())).alias("mean_minutes"),
        )
    )
    log_metrics = [log1p(name) for name in METRICS]
    stats = group_metrics.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_metrics)
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_metrics, stats)
        if stddev and stddev > _SPREAD_EPSILON
    ]
    if not z_scores:
        return group_metrics.withColumn("cluster_id", lit(0))
    feature_array = array(*z_scores)
    features_df = group_metrics.withColumn("features", array_to_vector(feature_array))
    # K-means fails if k exceeds the number of distinct points.
    k = group_metrics.select(feature_array).distinct().limit(num_clusters).count()
    models = (
        KMeans(k=k, seed=seed, maxIter=30, tol=0.02).fit(features_df)
        for seed in range(num_restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    severities = [centroid.sum() for centroid in best_model.clusterCenters()]
    clusters_by_severity = sorted(range(len(severities)), key=severities.__getitem__)
    cluster_id = array_position(lit(clusters_by_severity), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *group_metrics.columns, cluster_id.cast("int").alias("cluster_id")
    )
