"""Detections for role probing and cross-account role assumption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    split_part,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import join_sorted, all_not_null
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.operators.frames import complete_in
from auditsift.operators.joins import lookup_join
from auditsift.sources.tables import load_events, load_table
from auditsift.workspace import checkpoint


def find_role_probing(events: DataFrame, min_roles: int = 3) -> DataFrame:
    """Find principals denied at least ``min_roles`` roles in a day and count roles assumed since the first denial."""
    caller_keys = [*SCOPE_COLUMNS, "principal"]
    is_denied_or_successful = filters.denied() | filters.successful()
    attempts = (
        events.filter(
            filters.role_assumption() & filters.direct() & is_denied_or_successful
        )
        .select(
            *SCOPE_COLUMNS,
            fields.principal(),
            fields.request("roleArn").alias("role"),
            fields.event_time(),
            "errorCode",
        )
        .transform(complete_in, "principal", "role")
    )
    denied_at = when(filters.denied(), col("event_time"))
    role_stats = checkpoint(
        attempts.groupBy(*caller_keys, "role").agg(
            F.min(denied_at).alias("first_denied"),
            F.max(denied_at).alias("last_denied"),
            F.max(when(filters.successful(), col("event_time"))).alias("last_entered"),
        )
    )
    flagged_callers = (
        role_stats.filter(all_not_null("first_denied"))
        .groupBy(*caller_keys)
        .agg(
            count("*").alias("denied_roles"),
            join_sorted(collect_list("role")).alias("roles_tried"),
            F.min("first_denied").alias("first_denied"),
            F.max("last_denied").alias("last_denied"),
        )
        .filter(col("denied_roles") >= min_roles)
    )
    assumed_role_counts = (
        lookup_join(
            role_stats.select(*caller_keys, "last_entered"),
            flagged_callers.select(*caller_keys, "first_denied"),
            caller_keys,
            "inner",
        )
        .groupBy(*caller_keys)
        .agg(
            count_if(col("last_entered") >= col("first_denied")).alias("entered_roles")
        )
    )
    return flagged_callers.join(assumed_role_counts, caller_keys)


def find_cross_account_assumptions(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate cross-account role assumptions by caller account and role, flagging callers not in ``accounts``.

    Calls logged by both accounts are deduplicated on ``sharedEventID``.
    """
    attempts = (
        events.filter(filters.role_assumption())
        .select(
            col("userIdentity.accountId").alias("caller_account"),
            fields.request("roleArn").alias("role_arn"),
            "sharedEventID",
            "errorCode",
            fields.event_time(),
        )
        .transform(complete_in, "role_arn")
    )
    caller_account = col("caller_account")
    role_account = split_part("role_arn", lit(":"), lit(5))
    group_keys = ["caller_account", "role_arn"]
    event_stats = (
        attempts.filter(
            (caller_account != "")
            & (role_account != "")
            & (caller_account != role_account)
        )
        .groupBy(*group_keys, "sharedEventID")
        .agg(
            count("*").alias("calls"),
            count("errorCode").alias("failed_calls"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    count_cap = when(all_not_null("sharedEventID"), 1)
    assumptions = event_stats.groupBy(*group_keys).agg(
        role_account.alias("role_account"),
        *[
            F.sum(least(name, count_cap)).alias(name)
            for name in ("calls", "failed_calls")
        ],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    org_accounts = accounts.select(
        col("account").alias("caller_account"), lit(True).alias("registered")
    )
    return lookup_join(assumptions, org_accounts, ["caller_account"]).select(
        *assumptions.columns, col("registered").isNull().alias("outside")
    )


def denied_role_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals denied access to at least three roles in a day."""
    return find_role_probing(load_events(spark, data_dir))


def cross_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map role assumptions between accounts and flag callers from outside the organisation."""
    return find_cross_account_assumptions(
        load_events(spark, data_dir), load_table(spark, data_dir, "org_accounts")
    )
