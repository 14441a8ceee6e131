"""Peer groups: principals clustered by service usage so that they can share baselines."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.operators.joins import lookup_join
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint, checkpoint_with_metrics

_PRINCIPAL_KEYS = ["account", "principal"]


def build_service_profiles(events: DataFrame, min_calls: int = 20) -> DataFrame:
    """Return one row per active principal and service, with the service's ``share`` of the principal's ``calls``."""
    usage = checkpoint(
        events.filter(
            filters.strictly_direct() & all_not_null(fields.principal(), "eventSource")
        )
        .groupBy("account", fields.principal(), fields.service())
        .count()
    )
    active_principals = (
        usage.groupBy(*_PRINCIPAL_KEYS)
        .agg(F.sum("count").alias("calls"))
        .filter(col("calls") >= min_calls)
    )
    return lookup_join(usage, active_principals, _PRINCIPAL_KEYS, "inner").select(
        *_PRINCIPAL_KEYS,
        "calls",
        "service",
        (col("count") / col("calls")).alias("share")
    )


def cluster_peers(
    profiles: DataFrame, num_clusters: int = 6, restarts: int = 3
) -> DataFrame:
    """Assign each principal to a ``peer_group`` using k-means, with its ``distance`` to the centroid.

    Keep the lowest-cost model across runs with different seeds. A large distance indicates an outlier.
    """
    profiles = checkpoint(profiles)
    assignments = checkpoint(_assign_clusters(profiles, num_clusters, restarts))
    clustered_profiles = lookup_join(profiles, assignments, _PRINCIPAL_KEYS, "inner")
    centroids = checkpoint(
        clustered_profiles.groupBy("peer_group", "service")
        .agg(F.sum("share").alias("shares"))
        .join(assignments.groupBy("peer_group").count(), "peer_group")
        .select("peer_group", "service", (col("shares") / col("count")).alias("mean"))
    )
    mean, share = col("mean"), col("share")
    squared_norms = centroids.groupBy("peer_group").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    # Each service that a principal doesn't use adds its squared centroid value to the squared distance.
    unused_services_term = greatest(
        F.max("squared_length") - F.sum(mean * mean), lit(0.0)
    )
    return (
        lookup_join(
            clustered_profiles,
            centroids.join(squared_norms, "peer_group"),
            ["peer_group", "service"],
            "inner",
        )
        .groupBy(*_PRINCIPAL_KEYS, "calls", "peer_group")
        .agg(
            sqrt(F.sum((share - mean) * (share - mean)) + unused_services_term).alias(
                "distance"
            )
        )
    )


def build_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of each principal's shares, with one dimension per service in name order."""
    service_index, metrics = checkpoint_with_metrics(
        profiles.select("service")
        .distinct()
        .withColumn("axis", row_number().over(Window.orderBy("service")) - 1),
        axes=count("*"),
    )
    entries = sort_array(collect_list(struct("axis", "share")))
    # Spark has no SQL function to construct a sparse vector, but it can parse one from JSON.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(metrics["axes"]).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return (
        lookup_join(profiles, service_index, ["service"], "inner")
        .groupBy(*_PRINCIPAL_KEYS)
        .agg(vector["vector"].alias("features"))
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    if profiles.isEmpty():
        return profiles.select(*_PRINCIPAL_KEYS, lit(0).alias("peer_group"))
    vectors = checkpoint(build_profile_vectors(profiles))
    kmeans = KMeans(k=num_clusters, predictionCol="peer_group", maxIter=50)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(restarts)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active principals into six peer groups by service usage."""
    return cluster_peers(build_service_profiles(load_events(spark, data_dir)))
