"""Brute-force and password-spraying detections for console logins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.functions.times import HOUR, MINUTE, bucket_start, shift_timestamp
from auditsift.operators.frames import complete_in
from auditsift.operators.sequences import (
    min_aggregate,
    total,
    with_lead,
    with_running_aggregates,
)
from auditsift.sources.tables import load_events

_TARGET_KEYS = ["account", "principal"]

# Timeline marker types. Successes sort first, so their running counts exclude markers with the same timestamp.
_SUCCESS, _FAILURE, _FAILURE_EXPIRES, _ADDRESS_EXPIRES = range(4)


def get_login_attempts(events: DataFrame) -> DataFrame:
    """Return console logins with a non-null principal and event time, adding a ``failed`` flag."""
    return (
        events.filter(filters.console_login())
        .select(
            "account",
            fields.principal(),
            "sourceIPAddress",
            fields.event_time(),
            filters.login_failed().alias("failed"),
        )
        .transform(complete_in, "principal", "event_time")
    )


def find_brute_force_logins(
    events: DataFrame, min_failures: int = 5, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find successful logins after repeated failures for the same principal, deduplicating redelivered events.

    Each failure increments a running count and decrements it one window later, which avoids joining
    successes to failures. A source IP is counted until the window ends or its next failure supersedes it.
    """
    attempts = with_lead(
        get_login_attempts(events).distinct(),
        [*_TARGET_KEYS, "sourceIPAddress", "failed"],
        "event_time",
        {"repeated_at": "event_time"},
    )

    def make_marker(kind: int, timestamp: Column) -> Column:
        return struct(lit(kind).alias("kind"), timestamp.alias("time"))

    event_time = col("event_time")
    expiry = shift_timestamp(event_time, window_seconds)
    failure_markers = array(
        make_marker(_FAILURE, event_time),
        make_marker(_FAILURE_EXPIRES, expiry),
        make_marker(_ADDRESS_EXPIRES, least(expiry, "repeated_at")),
    )
    attempt_markers = when(col("failed"), failure_markers).otherwise(
        array(make_marker(_SUCCESS, event_time))
    )
    markers = attempts.select(*_TARGET_KEYS, "sourceIPAddress", inline(attempt_markers))

    kind = col("kind")
    ip_delta = when(kind == _FAILURE, 1).when(kind == _ADDRESS_EXPIRES, -1)
    running_counts = with_running_aggregates(
        markers,
        _TARGET_KEYS,
        "time",
        ties=["kind"],
        past={
            "failures": total(
                when(kind == _FAILURE, 1).when(kind == _FAILURE_EXPIRES, -1)
            ),
            "failure_ips": total(when(all_not_null("sourceIPAddress"), ip_delta)),
        },
        future={
            "next_expiry": min_aggregate(when(kind == _FAILURE_EXPIRES, col("time")))
        },
    )
    return running_counts.filter(
        (kind == _SUCCESS) & (col("failures") >= min_failures)
    ).select(
        *_TARGET_KEYS,
        col("time").alias("login_time"),
        "sourceIPAddress",
        "failures",
        "failure_ips",
        shift_timestamp("next_expiry", -window_seconds).alias("first_failure"),
    )


def find_password_spray_ips(events: DataFrame, min_targets: int = 5) -> DataFrame:
    """Find source IPs with failed logins for at least ``min_targets`` principals in a clock hour, across accounts."""
    ip_hour_keys = ["sourceIPAddress", "hour_start"]
    target_stats = (
        get_login_attempts(events)
        .filter(all_not_null("sourceIPAddress"))
        .withColumn("hour_start", bucket_start("event_time", HOUR))
        .groupBy(*ip_hour_keys, *_TARGET_KEYS)
        .agg(
            count_if("failed").alias("failures"),
            bool_or(~col("failed")).alias("entered"),
        )
    )
    has_failures = col("failures") > 0
    return (
        target_stats.groupBy(*ip_hour_keys)
        .agg(
            count_if(has_failures).alias("failed_targets"),
            count_distinct(when(has_failures, col("account"))).alias("accounts"),
            count_if("entered").alias("entered_targets"),
            F.sum("failures").alias("failures"),
        )
        .filter(col("failed_targets") >= min_targets)
    )


def failed_logins_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that succeed after five failures in fifteen minutes."""
    return find_brute_force_logins(load_events(spark, data_dir))


def login_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs with failed logins for at least five principals in an hour."""
    return find_password_spray_ips(load_events(spark, data_dir))
