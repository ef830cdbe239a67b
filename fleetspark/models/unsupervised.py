"""Unsupervised learning: operating mode clustering and anomaly scoring."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    forall,
    lit,
    sqrt,
)

from fleetspark.operators.feed import deduplicate_deliveries
from fleetspark.operators.ranges import Ranges
from fleetspark.operators.reshape import unpivot_pairs
from fleetspark.schemas import FEATURES
from fleetspark.sources.scratch import materialize

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(reduce(operator.add, (component**2 for component in components)))


def build_machine_profiles(feed: DataFrame, ranges: Ranges) -> DataFrame:
    """Build each machine's ``profile``: non-drifting sensor means, scaled to their normal ranges."""
    scaled_means = (
        (avg(sensor) - normal_range.low) / (normal_range.high - normal_range.low)
        for sensor, normal_range in ranges.items()
        if not normal_range.drifts
    )
    return (
        deduplicate_deliveries(feed)
        .where(col("id_machine").isNotNull())
        .groupBy("id_machine")
        .agg(count("*").alias("readings"), array(*scaled_means).alias("profile"))
        .where(forall("profile", lambda mean: mean.isNotNull()))
    )


def cluster_operating_modes(
    feed: DataFrame, ranges: Ranges, num_modes: int = 4, num_inits: int = 3
) -> DataFrame:
    """Cluster machine profiles with k-means and compute each one's distance to its centroid.

    K-means can converge to a poor local optimum, so the best of ``num_inits`` runs is kept.
    """
    profiles_df = materialize(build_machine_profiles(feed, ranges))
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("mode_id", lit(0))
    else:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(col("profile"))
        )
        estimator = KMeans(k=num_modes, maxIter=200, tol=1e-6, predictionCol="mode_id")
        models = [estimator.setSeed(seed).fit(features_df) for seed in range(num_inits)]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)

    dims = range(sum(not normal_range.drifts for normal_range in ranges.values()))
    profile = col("profile")
    centroid = col("centre")
    centroids_df = clustered_df.groupBy("mode_id").agg(
        array(*(avg(profile[dim]) for dim in dims)).alias("centre")
    )
    distance = _euclidean_norm([profile[dim] - centroid[dim] for dim in dims])
    # Safe to broadcast: there is only one centroid per mode.
    return clustered_df.join(broadcast(centroids_df), "mode_id").select(
        "id_machine", "readings", "mode_id", distance.alias("distance")
    )


def mahalanobis_distance(normal_cases: DataFrame) -> Column:
    """Return a row's Mahalanobis distance from ``normal_cases``, or null if it is undefined.

    Spark aggregates the moments over cases with no missing features. The distance is the norm of
    the whitened row, as a single column expression. Whitening uses the correlation matrix rather
    than the covariance matrix so that the singularity check is scale-invariant.
    """
    num_features = len(FEATURES)
    pairs = list(combinations_with_replacement(FEATURES, 2))
    moments = sorted(
        unpivot_pairs(normal_cases.dropna(subset=list(FEATURES)), pairs)
        .groupBy("pair")
        .agg(
            (F.min("x") < F.max("x")).alias("varies"),
            avg("x").alias("mean"),
            covar_samp("x", "y").alias("covariance"),
        )
        .collect()
    )
    null_distance = lit(None).cast("double")
    if not moments or not all(row.varies for row in moments):
        return null_distance
    means = {pairs[row.pair][0]: row.mean for row in moments}
    covariance = np.zeros((num_features, num_features))
    upper = np.triu_indices(num_features)
    covariance[upper] = covariance.T[upper] = [row.covariance for row in moments]
    stddev = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddev, stddev)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return null_distance

    whitening_matrix = np.linalg.inv(np.linalg.cholesky(correlation)) / stddev
    centred_exprs = [f"({name} - {means[name]!r}D)" for name in FEATURES]
    whitened_exprs = (
        " + ".join(
            f"{weight!r}D * {centred_exprs[i]}"
            for i, weight in enumerate(weights[: dim + 1])
        )
        for dim, weights in enumerate(whitening_matrix.tolist())
    )
    return _euclidean_norm([F.expr(expr) for expr in whitened_exprs])
