"""Derived columns for the event table, aliased for use in ``select``.

Columns are immutable and slow to build from Python, so each expression is cached and reused.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

from auditsift.functions.payloads import json_scalar
from auditsift.functions.times import parse_instant, seconds_between

# Request fields that can identify the target of a grant, in order of precedence.
TARGET_FIELDS = ("userName", "roleName", "groupName")


@cache
def event_time() -> Column:
    """Return the event timestamp, or null if ``eventTime`` cannot be parsed."""
    return parse_instant("eventTime").alias("event_time")


@cache
def delivery_lag() -> Column:
    """Return the whole seconds from the event to its log file's delivery. Clock skew can make this negative."""
    return seconds_between(event_time(), "delivered_at").alias("lag")


@cache
def service() -> Column:
    """Return ``eventSource`` up to its first dot, ignoring the provider domain."""
    return substring_index("eventSource", ".", 1).alias("service")


@cache
def api() -> Column:
    """Return ``service:eventName``, or null if either part is null."""
    return concat(service(), lit(":"), "eventName").alias("api")


@cache
def actor() -> Column:
    """Return the caller's user name, which is null for role sessions and services."""
    return col("userIdentity.userName").alias("actor")


@cache
def principal() -> Column:
    """Return the caller's user name, falling back to its ARN. The value is unique only within an account."""
    return coalesce("userIdentity.userName", "userIdentity.arn").alias("principal")


@cache
def access_key() -> Column:
    """Return the ID of the access key that signed the request."""
    return col("userIdentity.accessKeyId").alias("access_key_id")


@cache
def session_mfa() -> Column:
    """Return whether the caller's session was authenticated with MFA, as a string."""
    return col("userIdentity.sessionContext.attributes.mfaAuthenticated").alias("mfa")


@cache
def session_role() -> Column:
    """Return the ARN of the role that issued the caller's session."""
    return col("userIdentity.sessionContext.sessionIssuer.arn").alias("session_role")


@cache
def console_mfa() -> Column:
    """Return the raw ``MFAUsed`` flag of a console login."""
    return json_scalar("additionalEventData", "MFAUsed").alias("console_mfa")


@cache
def request(*path: str) -> Column:
    """Extract a scalar field from ``requestParameters``."""
    return json_scalar("requestParameters", *path)


@cache
def response(*path: str) -> Column:
    """Extract a scalar field from ``responseElements``."""
    return json_scalar("responseElements", *path)


@cache
def target(members: tuple[str, ...] = TARGET_FIELDS) -> Column:
    """Return the user, role or group that a call targets."""
    return coalesce(*[request(member) for member in members]).alias("target")


@cache
def policy_arn() -> Column:
    """Return the ARN of the managed policy that a call attaches or detaches."""
    return request("policyArn").alias("policy_arn")


@cache
def trail_name() -> Column:
    """Return the name of the audit trail that a call targets."""
    return request("name").alias("trail_name")
