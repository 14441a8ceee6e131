"""Detections as streaming transformations. Pass the result to ``feed.append_to_table`` to run one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    session_window,
    unix_seconds,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    shift_timestamp,
    seconds_between,
)
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.base import event_findings
from auditsift.hunts.bucket_weakening import BucketWeakening
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.hunts.logging_tamper import START, STOP
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.sources.tables import load_events
from auditsift.streaming.feed import (
    UNBOUNDED_LATENESS_SECONDS,
    CLOCK_OFFSET_SECONDS,
    DEFAULT_LATENESS_SECONDS,
    watermark_events,
)
from auditsift.streaming.replay import replay_to_table
from auditsift.visibility.outages import TRAIL_KEYS, is_logging_toggle

# The columns these detections read, apart from requestParameters. Replays can prune the rest.
_COLUMNS = (
    "account",
    "dt",
    "delivered_at",
    "eventTime",
    "eventSource",
    "eventName",
    "userIdentity",
    "sourceIPAddress",
    "errorCode",
    "readOnly",
)

# A stopped-trail alert is emitted only after the watermark delay, so that job allows less lateness than the others.
ALERT_LATENESS_SECONDS = HOUR


def stateless_findings(stream: DataFrame) -> DataFrame:
    """Return account-creation and bucket-weakening findings with their ``target``. Late events are never dropped."""
    creation_hunt = AccountCreation()
    weakening_hunt = BucketWeakening()
    target = when(weakening_hunt.keeps(), fields.request("bucketName")).otherwise(
        fields.target(("userName", "roleName"))
    )
    return event_findings(
        stream, [creation_hunt, weakening_hunt], target.alias("target")
    )


def discovery_bursts(
    stream: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    hunt: DiscoveryBurst = DiscoveryBurst(),
) -> DataFrame:
    """Rate discovery activity per tumbling window, emitting each window once the watermark passes it."""
    columns = [
        "account",
        fields.principal(),
        "sourceIPAddress",
        "eventName",
        "eventSource",
    ]
    bucket_metrics = (
        watermark_events(stream, hunt.keeps(), columns, lateness_seconds)
        .groupBy(
            F.window(
                "clock",
                f"{hunt.bucket_seconds} seconds",
                startTime=f"{CLOCK_OFFSET_SECONDS % hunt.bucket_seconds} seconds",
            ),
            "account",
            bucket_start("event_time", hunt.bucket_seconds).alias("bucket_start"),
            "principal",
            "sourceIPAddress",
        )
        .agg(*hunt.measures())
    )
    return hunt.rated(bucket_metrics.drop("window"))


def quick_grants(
    stream: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    hunt: PrivilegeEscalation = PrivilegeEscalation(),
) -> DataFrame:
    """Join each user creation to the same actor's grants to that user soon after, emitting once both arrive.

    The join key includes a time bucket, so a high-volume actor's state is spread across time and tasks.
    """
    bucket_seconds = hunt.quick_seconds + 1
    bucket = bucket_number("event_time", bucket_seconds)
    creation_columns = [
        "account",
        fields.actor(),
        fields.request("userName").alias("target"),
    ]
    creations = (
        watermark_events(stream, hunt.is_creation(), creation_columns, lateness_seconds)
        .withColumn("bucket", explode(array(bucket, bucket + 1)))
        .withColumnsRenamed({"event_time": "created_time", "clock": "creation_clock"})
    )
    grant_columns = [
        "account",
        fields.actor(),
        fields.target(),
        "eventName",
        fields.policy_arn(),
        "sourceIPAddress",
    ]
    grants = (
        watermark_events(stream, hunt.is_grant(), grant_columns, lateness_seconds)
        .withColumn("bucket", bucket)
        .withColumnsRenamed({"event_time": "grant_time", "clock": "grant_clock"})
    )
    elapsed_seconds = seconds_between("created_time", "grant_time")
    # The time range condition on the watermarked columns lets Spark evict buffered rows from the join state.
    in_time_range = expr(
        f"grant_clock >= creation_clock AND grant_clock < creation_clock + INTERVAL {bucket_seconds} SECONDS"
    )
    return (
        grants.join(creations, ["account", "actor", "target", "bucket"])
        .filter(
            in_time_range
            & (col("grant_time") >= col("created_time"))
            & (elapsed_seconds <= hunt.quick_seconds)
        )
        .select(
            "account",
            "actor",
            "target",
            "created_time",
            "grant_time",
            elapsed_seconds.alias("seconds_after_creation"),
            "eventName",
            "policy_arn",
            "sourceIPAddress",
        )
    )


def unrestored_trails(
    stream: DataFrame,
    lateness_seconds: int = ALERT_LATENESS_SECONDS,
    grace_minutes: int = 15,
) -> DataFrame:
    """Detect trails that are stopped and not restarted within ``grace_minutes`` of event time.

    Stops in the same minute share one sliding window that covers all their deadlines. Only the last
    start within that minute and the first start after it are needed, which avoids joining stops to starts.
    """
    window = F.window("clock", f"{grace_minutes + 1} minutes", "1 minute")
    columns = ["account", fields.trail_name(), "eventName"]
    toggle_events = (
        watermark_events(stream, is_logging_toggle(), columns, lateness_seconds)
        .filter(all_not_null("trail_name"))
        .select(
            *TRAIL_KEYS,
            "eventName",
            "event_time",
            unix_seconds("clock").alias("second"),
            window,
        )
    )
    event_time = col("event_time")
    in_first_minute = col("second") < unix_seconds("window.start") + MINUTE
    per_window = toggle_events.groupBy(*TRAIL_KEYS, "window").agg(
        collect_set(when(filters.named(STOP) & in_first_minute, event_time)).alias(
            "stops"
        ),
        F.max(when(filters.named(START) & in_first_minute, event_time)).alias(
            "last_start_within"
        ),
        F.min(when(filters.named(START) & ~in_first_minute, event_time)).alias(
            "first_start_after"
        ),
    )
    deadline = shift_timestamp("stop_time", grace_minutes * MINUTE)
    is_restored = (col("last_start_within") >= col("stop_time")) | (
        col("first_start_after") <= deadline
    )
    return (
        per_window.withColumn("stop_time", explode("stops"))
        .filter(~is_restored.eqNullSafe(True))
        .select(*TRAIL_KEYS, "stop_time", deadline.alias("deadline"))
    )


def activity_sessions(
    stream: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    gap_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Sessionise each caller's calls, splitting on gaps over ``gap_seconds``. A late call can merge two sessions."""
    columns = [
        "account",
        fields.principal(),
        "sourceIPAddress",
        "errorCode",
        "readOnly",
    ]
    return (
        watermark_events(
            stream,
            filters.strictly_direct() & all_not_null(fields.principal()),
            columns,
            lateness_seconds,
        )
        .groupBy(
            "account",
            "principal",
            "sourceIPAddress",
            session_window("clock", f"{gap_seconds} seconds"),
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("calls"),
            count("errorCode").alias("failed_calls"),
            count_if(filters.changing()).alias("changing_calls"),
        )
        .drop("session_window")
    )


def _load_event_history(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return load_events(spark, data_dir).select(*_COLUMNS, *extra_columns)


def stream_stateless_hunts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the two stateless hunts."""
    return replay_to_table(
        _load_event_history(spark, data_dir, "requestParameters"), stateless_findings
    )


def stream_discovery_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the discovery hunt."""
    return replay_to_table(
        _load_event_history(spark, data_dir),
        partial(discovery_bursts, lateness_seconds=UNBOUNDED_LATENESS_SECONDS),
    )


def stream_create_then_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the detection of users granted privileges soon after creation."""
    events = _load_event_history(spark, data_dir, "requestParameters")
    return replay_to_table(
        events, partial(quick_grants, lateness_seconds=UNBOUNDED_LATENESS_SECONDS)
    )


def stream_logging_not_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the detection of trails that are not restarted in time."""
    events = _load_event_history(spark, data_dir, "requestParameters")
    return replay_to_table(
        events, partial(unrestored_trails, lateness_seconds=UNBOUNDED_LATENESS_SECONDS)
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table and group its calls into activity sessions."""
    return replay_to_table(
        _load_event_history(spark, data_dir),
        partial(activity_sessions, lateness_seconds=UNBOUNDED_LATENESS_SECONDS),
    )
