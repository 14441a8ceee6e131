"""Event table filters, written to support Parquet predicate pushdown."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col

from auditsift.functions import fields
from auditsift.functions.columns import all_of

SERVICE_IDENTITY = "AWSService"


@cache
def of_service(service: str) -> Column:
    """Match calls to ``service`` under any provider domain."""
    source = col("eventSource")
    return source.startswith(f"{service}.") | (source == service)


@cache
def named(*names: str) -> Column:
    """Match calls whose API name is exactly one of ``names``."""
    return col("eventName").isin(*names)


@cache
def calls_to(service: str, *names: str) -> Column:
    """Match calls to the named APIs of ``service``."""
    return of_service(service) & named(*names)


def matches_name_or_error(
    names: Collection[str], error_codes: Collection[str]
) -> Column:
    """Match calls whose API name is in ``names`` or whose error code is in ``error_codes``."""
    return named(*names) | col("errorCode").isin(*error_codes)


@cache
def direct() -> Column:
    """Match calls that were not invoked by a service on the caller's behalf."""
    return col("userIdentity.invokedBy").isNull()


@cache
def strictly_direct() -> Column:
    """Match direct calls with a non-null identity type other than ``AWSService``."""
    return direct() & (col("userIdentity.type") != SERVICE_IDENTITY)


@cache
def by_service() -> Column:
    """Match calls made by a service. Direct calls with a null identity type do not match."""
    return ~direct() | (col("userIdentity.type") == SERVICE_IDENTITY)


def not_noise(services: Collection[str] = (), names: Collection[str] = ()) -> Column:
    """Exclude calls on either noise list. A non-empty list also excludes rows where its column is null."""
    exclusions = [(col("eventName"), names), (fields.service(), services)]
    return all_of(~column.isin(*values) for column, values in exclusions if values)


@cache
def read_only() -> Column:
    """Match calls marked as read-only."""
    return col("readOnly") == "true"


@cache
def changing() -> Column:
    """Match calls marked as write operations."""
    return col("readOnly") == "false"


@cache
def successful() -> Column:
    """Match calls without an error code."""
    return col("errorCode").isNull()


@cache
def denied() -> Column:
    """Match calls that failed with ``AccessDenied``."""
    return col("errorCode") == "AccessDenied"


@cache
def console_login() -> Column:
    """Match console login attempts."""
    return named("ConsoleLogin")


@cache
def login_failed() -> Column:
    """Check whether a login failed. Some failed logins set only the error message."""
    return ~successful() | col("errorMessage").isNotNull()


@cache
def role_assumption() -> Column:
    """Match attempts to assume a role."""
    return calls_to("sts", "AssumeRole")
