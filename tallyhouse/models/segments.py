"""Segment clients by workload to help allocate work among accountants."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    get,
    lit,
    sqrt,
    zeroifnull,
)

from tallyhouse.functions.counts import log1p_count, total
from tallyhouse.operators.counters import value_columns
from tallyhouse.operators.readings import extract_readings
from tallyhouse.session import checkpoint_rows


def build_client_profiles(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return each client's number of ``readings`` and ``profile`` (mean log reading per source)."""
    values = value_columns(sources)
    profile = array(*(zeroifnull(avg(log1p_count(value))) for value in values))
    return (
        extract_readings(snapshots, sources)
        .groupBy("client")
        .agg(total(map(count, values)).alias("readings"), profile.alias("profile"))
        .filter(F.col("readings") > 0)
    )


def segment_clients_by_workload(
    snapshots: DataFrame, sources: Sequence[str], num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the client profiles with k-means.

    ``segment`` is numbered in ascending order of workload, and ``distance`` is the Euclidean
    distance from a client's profile to its segment's centroid.
    """
    profiles = checkpoint_rows(build_client_profiles(snapshots, sources))
    if profiles.isEmpty():
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="cluster").fit(
        points
    )
    clustered = model.transform(points)
    feature_cols = [F.col("profile")[index] for index in range(len(sources))]
    centroids = dict(
        clustered.groupBy("cluster").agg(array(*map(avg, feature_cols))).collect()
    )
    sorted_clusters = sorted(centroids, key=lambda cluster: sum(centroids[cluster]))

    segment = (array_position(lit(sorted_clusters), F.col("cluster")) - 1).cast("int")
    centroid = get(lit([centroids[cluster] for cluster in sorted_clusters]), "segment")
    squared_distance = total(
        (col - F.col("mean")[index]) ** 2 for index, col in enumerate(feature_cols)
    )
    return (
        clustered.withColumn("segment", segment)
        .withColumn("mean", centroid)
        .select(
            "client", "readings", "segment", sqrt(squared_distance).alias("distance")
        )
    )
