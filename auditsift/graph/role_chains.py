"""Build and analyze the role assumption graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from auditsift.functions import fields, filters
from auditsift.functions.columns import nulls_last_key
from auditsift.operators.frames import complete_in
from auditsift.operators.graphs import follow_parents, page_rank, shortest_paths
from auditsift.sources.tables import load_events


def _get_successful_assumptions(events: DataFrame) -> DataFrame:
    return events.filter(filters.role_assumption() & filters.successful())


def build_assumption_edges(events: DataFrame) -> DataFrame:
    """Build distinct edges from callers to the roles they assumed. A caller in a role session maps to that role."""
    edges = _get_successful_assumptions(events).select(
        coalesce(fields.session_role(), "userIdentity.arn").alias("source"),
        fields.request("roleArn").alias("target"),
    )
    return (
        complete_in(edges, "target").filter(col("source") != col("target")).distinct()
    )


def trace_sessions(events: DataFrame) -> DataFrame:
    """Return each role session with the identity that started its role chain. The origin is null for cyclic chains."""
    issued_sessions = _get_successful_assumptions(events).select(
        fields.response("credentials", "accessKeyId").alias("node"),
        fields.access_key().alias("parent"),
        coalesce(
            "userIdentity.arn", "userIdentity.invokedBy", "userIdentity.accountId"
        ).alias("caller"),
        fields.request("roleArn").alias("role_arn"),
    )
    parent_edges = (
        complete_in(issued_sessions, "node")
        .groupBy("node")
        .agg(F.min(nulls_last_key("parent", "caller", "role_arn")).alias("issue"))
        .select("node", "issue.parent", "issue.caller", "issue.role_arn")
    )
    return follow_parents(parent_edges, top=["caller", "parent"]).walks.select(
        col("node").alias("session_key"),
        "role_arn",
        col("top.caller").alias("origin"),
        col("top.parent").alias("origin_key"),
        "depth",
    )


def role_session_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every role session back to its originating identity."""
    return trace_sessions(load_events(spark, data_dir))


def role_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles each caller can reach through observed assumptions, with the minimum hop count."""
    return shortest_paths(build_assumption_edges(load_events(spark, data_dir))).toDF(
        "caller", "role_arn", "hops"
    )


def role_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the role assumption graph to prioritize roles for hardening."""
    return page_rank(build_assumption_edges(load_events(spark, data_dir)))
