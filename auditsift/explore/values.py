"""Exploratory queries for the per-event derived columns used by the hunts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditsift.explore.selections import listed
from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match, all_not_null
from auditsift.functions.severity import parse_severity
from auditsift.functions.times import HOUR, MINUTE, bucket_start
from auditsift.hunts.auth_anomalies import AuthAnomalies, mfa_used
from auditsift.hunts.bucket_weakening import BucketWeakening
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.hunts.logging_tamper import LoggingTamper
from auditsift.hunts.privilege_escalation import GRANT_CALLS, is_admin_policy
from auditsift.sources.tables import load_events


def caller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested identity fields used by the hunts into top-level columns for each call."""
    return listed(
        load_events(spark, data_dir),
        col("userIdentity.type").alias("principal_type"),
        fields.actor(),
        col("userIdentity.arn").alias("actor_arn"),
        col("userIdentity.invokedBy").alias("invoked_by"),
        fields.session_mfa(),
    )


def call_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the principal it is attributed to."""
    return listed(load_events(spark, data_dir), fields.principal())


def identity_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IAM call with its target user, role or group."""
    return listed(
        load_events(spark, data_dir).filter(filters.of_service("iam")), fields.target()
    )


def request_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user name, policy ARN and bucket name from each call that has request parameters."""
    fields_by_alias = {
        "user_name": "userName",
        "policy_arn": "policyArn",
        "bucket_name": "bucketName",
    }
    requests = load_events(spark, data_dir).filter(all_not_null("requestParameters"))
    return listed(
        requests,
        *[
            fields.request(field).alias(alias)
            for alias, field in fields_by_alias.items()
        ]
    )


def call_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the assessment from the first matching per-event hunt, defaulting to INFO."""
    hunts = (LoggingTamper(), BucketWeakening(), AuthAnomalies())
    assessment = first_match(
        [(hunt.keeps(), hunt.assessment()) for hunt in hunts], "INFO"
    )
    assessed_calls = listed(
        load_events(spark, data_dir), assessment.alias("assessment")
    )
    return assessed_calls.withColumn("severity", parse_severity("assessment"))


def granted_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grant with its managed policy, if any, and whether that policy gives admin access."""
    grants = load_events(spark, data_dir).filter(filters.calls_to("iam", *GRANT_CALLS))
    policies = listed(grants, fields.policy_arn())
    return policies.withColumn("high_privilege", is_admin_policy(col("policy_arn")))


def login_second_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each console login with its raw MFA flag and the value assumed by the hunt."""
    logins = load_events(spark, data_dir).filter(filters.console_login())
    return listed(logins, fields.console_mfa(), mfa_used().alias("assumed_mfa"))


def call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its raw and parsed event time."""
    return listed(load_events(spark, data_dir), "eventTime", fields.event_time())


def call_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its log file delivery lag in whole seconds."""
    return listed(
        load_events(spark, data_dir),
        "delivered_at",
        fields.delivery_lag().alias("lag_seconds"),
    )


def call_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its event time truncated to the minute and to the hour."""
    return listed(load_events(spark, data_dir), fields.event_time()).withColumns(
        {
            "minute_start": bucket_start("event_time", MINUTE),
            "hour_start": bucket_start("event_time", HOUR),
        }
    )


def call_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the start of its discovery time bucket."""
    calls = listed(load_events(spark, data_dir), fields.event_time())
    return calls.withColumn(
        "bucket_start", bucket_start("event_time", DiscoveryBurst.bucket_seconds)
    )
