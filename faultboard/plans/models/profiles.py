"""Cluster stations with similar fault distributions."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.operators.digest import count_rows
from faultboard.operators.joins import skew_safe_join, with_reliable_size
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.alarms import FAULT, STATION_KEYS, read_urgent_alarms

MIN_ALARMS = 30
NUM_CLUSTERS = 6
NUM_HASH_FEATURES = 512
STATIONS_PER_TASK = 20_000
SEED = 7

# Floating-point sums vary slightly between runs, and a square root near 0 amplifies the error.
SQUARED_DISTANCE_DECIMALS = 14


def station_fault_profiles(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Cluster stations across all lines by urgent alarm distribution, so fixes can be reused.

    A station's profile is each description's share of its alarms and requires at least 30 alarms.
    ``distance`` is the Euclidean distance to the cluster centroid, which is saved at ``output``.
    """
    counts = materialize(count_rows(read_urgent_alarms(spark, tables), *FAULT))
    totals = counts.groupBy(*STATION_KEYS).agg(F.sum("fail_count").alias("total"))
    eligible_stations = with_reliable_size(totals.filter(F.col("total") >= MIN_ALARMS))
    profiles = skew_safe_join(counts, eligible_stations, STATION_KEYS)
    clusters = materialize(_assign_clusters(profiles))
    share = F.col("fail_count") / F.col("total")
    mean_share = F.col("mean_share")

    # Both broadcast DataFrames below have only one row per cluster.
    members = skew_safe_join(profiles, clusters, STATION_KEYS, like=counts)
    cluster_sizes = clusters.groupBy("cluster_no").agg(F.count("*").alias("stations"))
    centroids = save_table(
        members.join(F.broadcast(cluster_sizes), "cluster_no")
        .groupBy("cluster_no", "parameter_name")
        .agg(F.sum(share / F.col("stations")).alias("mean_share")),
        resolve_output_folder(spark, output),
    )
    # Start from the centroid's squared norm and correct it for the station's non-zero features.
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.sum(mean_share**2).alias("from_empty")
    )
    squared_distance = F.round(
        F.col("from_empty") + F.col("correction"), SQUARED_DISTANCE_DECIMALS
    )
    return (
        members.join(centroids, ["cluster_no", "parameter_name"])
        .groupBy(*STATION_KEYS, F.col("total").alias("fail_count"), "cluster_no")
        .agg(F.sum((share - mean_share) ** 2 - mean_share**2).alias("correction"))
        .join(F.broadcast(squared_norms), "cluster_no")
        .select(
            *STATION_KEYS,
            "fail_count",
            "cluster_no",
            F.sqrt(F.abs(squared_distance)).alias("distance"),
        )
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Assign each station a ``cluster_no`` by running k-means on feature-hashed profiles."""
    feature_index = F.pmod(F.hash("parameter_name"), NUM_HASH_FEATURES).alias("slot")
    dense_features = F.transform(
        F.sequence(F.lit(0), F.lit(NUM_HASH_FEATURES - 1)),
        lambda index: F.zeroifnull(F.col("shares")[index]),
    )
    vectors = materialize(
        profiles.groupBy(*STATION_KEYS, feature_index)
        .agg((F.sum("fail_count") / F.max("total")).alias("share"))
        .groupBy(*STATION_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias(
                "shares"
            )
        )
        .select(*STATION_KEYS, array_to_vector(dense_features).alias("features"))
    )
    num_stations = vectors.count()
    if num_stations < 2:
        return vectors.select(*STATION_KEYS, F.lit(0).alias("cluster_no"))
    # K-means initialisation samples by position, so reproducibility needs fixed partitions and order.
    num_partitions = math.ceil(num_stations / STATIONS_PER_TASK)
    sorted_vectors = vectors.repartition(
        num_partitions, *STATION_KEYS
    ).sortWithinPartitions(*STATION_KEYS)
    model = KMeans(k=NUM_CLUSTERS, seed=SEED, predictionCol="cluster_no").fit(
        sorted_vectors
    )
    return model.transform(vectors).select(*STATION_KEYS, "cluster_no")
