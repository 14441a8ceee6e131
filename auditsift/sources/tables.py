"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from auditsift.schema import EVENT_SCHEMA

SCHEMAS = {
    "audit_events": EVENT_SCHEMA,
    "session_events": EVENT_SCHEMA,
    "log_files": "object_key string, delivered_at timestamp, body string",
    "log_listing": "object_key string, size_bytes bigint, modified_at timestamp",
    "log_digests": (
        "digest_id bigint, account string, region string, written_at timestamp, "
        "entries array<struct<object_key: string, sha256: string>>"
    ),
    "org_accounts": "account string, account_name string, environment string",
    "detector_alerts": (
        "alert_id bigint, account string, alert_type string, access_key_id string, "
        "first_seen timestamp, last_seen timestamp, updated_at timestamp"
    ),
    "analyst_verdicts": (
        "verdict_id bigint, account string, principal string, dt string, verdict string, decided_at timestamp"
    ),
    "hunt_rules": (
        "rule_id bigint, hunt string, technique string, priority int, service string, event_name string, "
        "error_code string, request_field string, needle string, assessment string, enabled boolean"
    ),
    "suppressions": (
        "suppression_id bigint, hunt string, principal string, source_ip string, "
        "valid_from timestamp, valid_to timestamp, reason string"
    ),
    "ip_ranges": "range_id bigint, cidr string, network_kind string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a partitioned directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, which has one row per delivered API call record."""
    return load_table(spark, data_dir, "audit_events")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files pending ingestion.

    Log text compresses so well that even a small table is expensive to process. The table is
    repartitioned across all cores unless it already has more partitions than cores.
    """
    files = load_table(spark, data_dir, "log_files")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() > parallelism
        else files.repartition(parallelism, "object_key")
    )
