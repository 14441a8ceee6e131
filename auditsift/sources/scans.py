"""Queries that restore the pending deliveries as log files and scan them like a log bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get

from auditsift.functions import fields
from auditsift.sinks.archive import restore_deliveries
from auditsift.sources.days import today
from auditsift.sources.layout import LogScope
from auditsift.sources.log_files import read_events

HOME_REGIONS = ("ap-southeast-2", "us-east-1")


def flatten_events(events: DataFrame) -> DataFrame:
    """Select the main columns used in analysis, flattening nested fields."""
    return events.select(
        "account",
        "region",
        "dt",
        "source_file",
        "eventId",
        "eventTime",
        "eventSource",
        "eventName",
        "sourceIPAddress",
        "errorCode",
        "readOnly",
        col("userIdentity.type").alias("identity_type"),
        col("userIdentity.userName").alias("user_name"),
        col("userIdentity.arn").alias("identity_arn"),
        fields.session_mfa(),
        get("resources", 0)["arn"].alias("first_resource"),
        col("tlsDetails.tlsVersion").alias("tls_version"),
        fields.request("userName").alias("request_user"),
    )


def summarise_partitions(events: DataFrame) -> DataFrame:
    """Compute the file count, event count and event time range for each account, region and day."""
    with_event_time = events.select(
        "account", "region", "dt", "source_file", fields.event_time()
    )
    return with_event_time.groupBy("account", "region", "dt").agg(
        count_distinct("source_file").alias("file_count"),
        count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def scan_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all delivered log files into one row per API call."""
    return flatten_events(read_events(spark, restore_deliveries(spark, data_dir)))


def scan_partition_range(
    spark: SparkSession,
    data_dir: str,
    regions: tuple[str, ...] = HOME_REGIONS,
    first_dt: str = "2025/03/16",
    last_dt: str | None = "2025/03/31",
) -> DataFrame:
    """Summarise the log partitions for the given regions and date range, pruning all others.

    If ``last_dt`` is None, the range ends today.
    """
    scope = LogScope(regions, first_dt, last_dt or today())
    return summarise_partitions(
        read_events(spark, restore_deliveries(spark, data_dir), scope)
    )
