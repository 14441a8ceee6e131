"""Find principals related by user creation lineage or shared source IPs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.functions.severity import serious
from auditsift.hunts.pack import load_findings
from auditsift.operators.frames import complete_in
from auditsift.operators.graphs import (
    connected_components,
    count_descendants,
    follow_parents,
)
from auditsift.operators.joins import lookup_join
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint


def trace_creators(events: DataFrame) -> DataFrame:
    """Return each created user with its root creator and descendant count."""
    creations = (
        events.filter(filters.calls_to("iam", "CreateUser") & filters.successful())
        .select(
            "account",
            fields.request("userName").alias("user_name"),
            fields.event_time().alias("created_time"),
            fields.principal().alias("created_by"),
        )
        .transform(complete_in, "user_name", "created_time", "created_by")
    )

    def build_node_key(column_name: str) -> Column:
        return struct("account", col(column_name).alias("user_name"))

    parent_edges = (
        creations.groupBy("account", "user_name")
        .agg(F.min(struct("created_time", "created_by")).alias("first"))
        .select(
            build_node_key("user_name").alias("node"),
            build_node_key("first.created_by").alias("parent"),
            "first.*",
        )
    )
    ancestry = follow_parents(parent_edges, top=["created_by"])
    return ancestry.walks.join(count_descendants(ancestry), "node", "left").select(
        "node.*",
        "created_time",
        "created_by",
        col("top.created_by").alias("root_creator"),
        "depth",
        "descendants",
    )


def cluster_by_address(findings: DataFrame, gateway_members: int = 20) -> DataFrame:
    """Cluster the principals in ``findings`` into connected components by shared source IP.

    An IP with more than ``gateway_members`` principals is treated as an office gateway and ignored.
    For other IPs, an edge from each principal to the minimum principal is enough to connect them all.
    """
    source_ip = col("sourceIPAddress")
    principal_ips = checkpoint(
        findings.filter(all_not_null("principal"))
        .select(struct("account", "principal").alias("node"), source_ip)
        .distinct()
    )
    shared_ips = (
        principal_ips.filter(source_ip != "")
        .groupBy(source_ip)
        .agg(F.min("node").alias("target"), count("*").alias("members"))
        .filter(col("members").between(2, gateway_members))
    )
    edges = lookup_join(
        principal_ips, shared_ips, ["sourceIPAddress"], "inner"
    ).withColumnRenamed("node", "source")
    members = (
        principal_ips.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select("node.*", coalesce("leader", "node").alias("leader"))
    )
    clusters = members.groupBy("leader").agg(
        count("*").alias("cluster_size"),
        count_distinct("account").alias("cluster_accounts"),
    )
    return lookup_join(members, clusters, ["leader"], "inner").select(
        "account",
        "principal",
        col("leader.account").alias("cluster_account"),
        col("leader.principal").alias("cluster_principal"),
        "cluster_size",
        "cluster_accounts",
    )


def user_creation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace user creation lineage to find all backdoor users that originate from one identity."""
    return trace_creators(load_events(spark, data_dir))


def shared_source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster principals whose HIGH or CRITICAL findings share source IPs into suspected campaigns."""
    return cluster_by_address(
        load_findings(spark, data_dir, all_repeats=False).filter(serious())
    )
