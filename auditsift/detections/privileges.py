"""Multi-day tracking of privilege grants and policy attachments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match, nulls_last_key
from auditsift.functions.times import DAY, shift_timestamp, seconds_between
from auditsift.hunts.privilege_escalation import is_admin_policy
from auditsift.operators.frames import collapse_copies, complete_in, explode_copies
from auditsift.operators.intervals import find_open_periods
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.operators.sequences import min_aggregate, with_running_aggregates
from auditsift.sources.tables import load_events

USER_GRANT_CALLS = ("AttachUserPolicy", "PutUserPolicy", "AddUserToGroup")

# API calls that attach and detach a managed policy, keyed by target type.
POLICY_CALLS = {
    "user": ("AttachUserPolicy", "DetachUserPolicy"),
    "role": ("AttachRolePolicy", "DetachRolePolicy"),
    "group": ("AttachGroupPolicy", "DetachGroupPolicy"),
}


def find_grants_to_new_users(
    events: DataFrame, within_seconds: int = 7 * DAY
) -> DataFrame:
    """Match each grant to the user's latest creation event, by any principal, up to ``within_seconds`` earlier."""
    is_creation = filters.named("CreateUser")
    is_grant = filters.named(*USER_GRANT_CALLS) & filters.strictly_direct()
    calls = (
        events.filter(
            filters.of_service("iam") & filters.successful() & (is_creation | is_grant)
        )
        .select(
            "account",
            fields.request("userName").alias("target"),
            fields.event_time(),
            "eventName",
            fields.principal(),
            fields.policy_arn(),
        )
        .transform(complete_in, "target", "event_time")
    )

    deduped_calls = collapse_copies(calls).withColumn("age", -unix_micros("event_time"))
    latest_creation = min_aggregate(
        when(is_creation, nulls_last_key("age", "principal", "event_time"))
    )
    created_time = col("creation.event_time")
    enriched = with_running_aggregates(
        deduped_calls,
        ["account", "target"],
        "event_time",
        past={"creation": latest_creation},
    )
    new_user_grants = enriched.filter(
        ~is_creation
        & (col("event_time") <= shift_timestamp(created_time, within_seconds))
    )
    return explode_copies(new_user_grants).select(
        "account",
        "target",
        col("event_time").alias("grant_time"),
        "eventName",
        col("principal").alias("granted_by"),
        "policy_arn",
        created_time.alias("created_time"),
        col("creation.principal").alias("created_by"),
        seconds_between(created_time, "event_time").alias("seconds_after_creation"),
    )


def build_policy_periods(events: DataFrame) -> DataFrame:
    """Build the validity periods of managed policy attachments for each user, role and group."""
    return _build_validity_periods(_get_policy_changes(events))


def _get_policy_changes(events: DataFrame) -> DataFrame:
    attach_calls, detach_calls = zip(*POLICY_CALLS.values())
    kind_cases = [(filters.named(*calls), kind) for kind, calls in POLICY_CALLS.items()]
    return (
        events.filter(
            filters.calls_to("iam", *attach_calls, *detach_calls) & filters.successful()
        )
        .select(
            "account",
            first_match(kind_cases).alias("target_kind"),
            first_match(
                (condition, fields.request(f"{kind}Name"))
                for condition, kind in kind_cases
            ).alias("target"),
            fields.policy_arn(),
            fields.event_time(),
            filters.named(*attach_calls).alias("attaches"),
            filters.named(*detach_calls).alias("detaches"),
        )
        .transform(complete_in, "target", "policy_arn", "event_time")
    )


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    attachment_keys = ["account", "target_kind", "target", "policy_arn"]
    return find_open_periods(
        changes, attachment_keys, "event_time", "attaches", "detaches"
    ).select(
        *attachment_keys,
        col("opened").alias("valid_from"),
        col("closed").alias("valid_to"),
        col("closed").isNull().alias("is_current"),
        is_admin_policy(col("policy_arn")).alias("high_privilege"),
    )


def find_idle_administrators(events: DataFrame) -> DataFrame:
    """Find users that still have an admin policy but have made no calls since it was attached.

    These indicate either a dormant backdoor or an unnecessary privilege. Deleting a user removes its
    policies without a detach call, so only changes after its latest deletion are considered.
    """
    user_keys = ["account", "target"]
    event_time = col("event_time")
    deletions = (
        events.filter(filters.calls_to("iam", "DeleteUser") & filters.successful())
        .groupBy("account", fields.request("userName").alias("target"))
        .agg(F.max(fields.event_time()).alias("deleted"))
    )
    changes = _get_policy_changes(events).filter(
        (col("target_kind") == "user") & is_admin_policy(col("policy_arn"))
    )
    changes_since_deletion = lookup_join(changes, deletions, user_keys).filter(
        col("deleted").isNull() | (event_time > col("deleted"))
    )
    current_periods = _build_validity_periods(changes_since_deletion).filter(
        "is_current"
    )
    grants = broadcast_if_small(
        current_periods.select(
            *user_keys, "policy_arn", col("valid_from").alias("granted_time")
        )
    )
    calls = events.select("account", fields.actor().alias("target"), "eventTime")
    calls_since_grant = lookup_join(calls, grants, user_keys, "inner").filter(
        fields.event_time() >= col("granted_time")
    )
    unused_grants = grants.join(
        calls_since_grant.select(*grants.columns).distinct(),
        grants.columns,
        "left_anti",
    )
    return unused_grants.withColumnRenamed("target", "user_name")


def escalation_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants to users created in the preceding week, even on a different day or by another actor."""
    return find_grants_to_new_users(load_events(spark, data_dir))


def policy_attachment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of managed policy attachments with their validity periods."""
    return build_policy_periods(load_events(spark, data_dir))


def unused_admin_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with no activity since being granted an admin policy."""
    return find_idle_administrators(load_events(spark, data_dir))
