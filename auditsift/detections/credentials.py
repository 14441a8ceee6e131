"""Lifecycle and usage detections for IAM users and access keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    unix_date,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import (
    first_match,
    nulls_last_key,
    all_not_null,
    fill_nulls_with_zero,
)
from auditsift.functions.times import HOUR, parse_folder_day, seconds_between
from auditsift.operators.frames import complete_in
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.operators.sequences import min_aggregate, with_running_aggregates
from auditsift.sources.tables import load_events, load_table

_ACCESS_KEY_COLUMNS = ["account", "access_key_id"]


def _created_key_id() -> Column:
    return fields.response("accessKey", "accessKeyId")


def find_short_lived_identities(
    events: DataFrame, max_seconds: int = HOUR
) -> DataFrame:
    """Find users and access keys deleted within ``max_seconds`` of creation, a sign of defence evasion."""
    is_user_event = filters.named("CreateUser", "DeleteUser")
    identity_name = first_match(
        [
            (is_user_event, fields.request("userName")),
            (filters.named("CreateAccessKey"), _created_key_id()),
            (filters.named("DeleteAccessKey"), fields.request("accessKeyId")),
        ]
    )
    is_lifecycle_event = filters.calls_to(
        "iam", "CreateUser", "DeleteUser", "CreateAccessKey", "DeleteAccessKey"
    )
    calls = (
        events.filter(is_lifecycle_event & filters.successful())
        .select(
            "account",
            when(is_user_event, "user").otherwise("access_key").alias("identity_kind"),
            identity_name.alias("identity_name"),
            fields.event_time(),
            filters.named("DeleteUser", "DeleteAccessKey").alias("deletes"),
            fields.principal(),
        )
        .transform(complete_in, "identity_name", "event_time")
    )

    identity_keys = ["account", "identity_kind", "identity_name"]
    deduped_calls = calls.groupBy(*identity_keys, "event_time", "deletes").agg(
        F.min("principal").alias("principal")
    )
    next_deletion = min_aggregate(
        when(col("deletes"), struct("event_time", "principal"))
    )
    lifetime = seconds_between("event_time", "deletion.event_time")
    return (
        with_running_aggregates(
            deduped_calls,
            identity_keys,
            "event_time",
            future={"deletion": next_deletion},
        )
        .filter(~col("deletes") & (lifetime <= max_seconds))
        .select(
            *identity_keys,
            col("event_time").alias("created_time"),
            col("deletion.event_time").alias("deleted_time"),
            lifetime.alias("lifetime_seconds"),
            col("principal").alias("created_by"),
            col("deletion.principal").alias("deleted_by"),
        )
    )


def track_new_key_usage(events: DataFrame) -> DataFrame:
    """Return each new access key with its time to first use, call count and distinct source IP count."""
    return _track_key_usage(
        events, filters.calls_to("iam", "CreateAccessKey"), _created_key_id(), lit(True)
    )


def find_session_ip_mismatches(events: DataFrame) -> DataFrame:
    """Find role sessions used from an IP other than the one that created them, a sign of credential theft.

    Calls that a service makes on behalf of the session come from the service's host and are excluded.
    """
    is_session_start = (
        filters.role_assumption()
        & filters.strictly_direct()
        & all_not_null("sourceIPAddress")
    )
    sessions = _track_key_usage(
        events,
        is_session_start,
        fields.response("credentials", "accessKeyId"),
        filters.direct(),
    )
    return sessions.filter(col("other_ips") > 0)


def find_reactivated_keys(events: DataFrame, min_idle_days: int = 14) -> DataFrame:
    """Find, per account, the days an access key was used after at least ``min_idle_days`` idle in all accounts."""
    daily_usage = (
        events.filter((fields.access_key() != "") & all_not_null(parse_folder_day()))
        .groupBy("account", fields.access_key(), "dt")
        .agg(
            F.min(fields.principal()).alias("principal"),
            count("*").alias("calls"),
            count_if(filters.changing()).alias("changing_calls"),
        )
    )
    key_window = Window.partitionBy("access_key_id").orderBy(
        unix_date(parse_folder_day())
    )
    return (
        daily_usage.withColumn(
            "previous_dt",
            F.max("dt").over(key_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "idle_days",
            datediff(parse_folder_day(), parse_folder_day("previous_dt")).cast("long")
            - 1,
        )
        .filter(col("idle_days") >= min_idle_days)
    )


def _track_key_usage(
    events: DataFrame, is_key_creation: Column, key_id: Column, usage_filter: Column
) -> DataFrame:
    key_creations = (
        events.filter(is_key_creation & filters.successful())
        .select(
            "account",
            key_id.alias("access_key_id"),
            fields.event_time().alias("created_time"),
            fields.principal().alias("created_by"),
            col("sourceIPAddress").alias("created_from"),
        )
        .transform(complete_in, "access_key_id", "created_time")
    )
    creation_cols = ["created_time", "created_by", "created_from"]
    access_keys = broadcast_if_small(
        key_creations.groupBy(*_ACCESS_KEY_COLUMNS)
        .agg(F.min(nulls_last_key(*creation_cols)).alias("first"))
        .select(*_ACCESS_KEY_COLUMNS, *[f"first.{name}" for name in creation_cols])
    )

    calls = events.filter(usage_filter).select(
        fields.access_key(), "eventTime", "sourceIPAddress"
    )
    source_ip = col("sourceIPAddress")
    usage = (
        lookup_join(calls, access_keys, ["access_key_id"], "inner")
        .withColumn("event_time", fields.event_time())
        .filter(col("event_time") >= col("created_time"))
        .groupBy(*_ACCESS_KEY_COLUMNS)
        .agg(
            count("*").alias("calls"),
            count_distinct(source_ip).alias("source_ips"),
            F.max((source_ip == col("created_from")).cast("long")).alias("own_ips"),
            F.min("event_time").alias("first_used"),
            F.max("event_time").alias("last_used"),
        )
    )
    return (
        access_keys.join(usage, _ACCESS_KEY_COLUMNS, "left")
        .withColumns(fill_nulls_with_zero("calls", "source_ips", "own_ips"))
        .select(
            *_ACCESS_KEY_COLUMNS,
            *creation_cols,
            "calls",
            "source_ips",
            (col("source_ips") - col("own_ips")).alias("other_ips"),
            seconds_between("created_time", "first_used").alias("seconds_to_first_use"),
            "last_used",
        )
    )


def short_lived_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and access keys deleted within an hour of creation."""
    return find_short_lived_identities(load_events(spark, data_dir))


def minted_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the usage of each newly created access key."""
    return track_new_key_usage(load_events(spark, data_dir))


def session_key_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temporary credentials used from an IP other than the one they were issued to, across both trails."""
    return find_session_ip_mismatches(
        load_events(spark, data_dir).union(
            load_table(spark, data_dir, "session_events")
        )
    )


def dormant_key_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access keys used again after at least two weeks of inactivity."""
    return find_reactivated_keys(load_events(spark, data_dir))
