"""Exploratory queries that show which events match each hunt filter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from auditsift.functions import fields, filters
from auditsift.hunts.account_creation import CREATION_CALLS
from auditsift.hunts.auth_anomalies import AUTH_ERRORS, SESSION_CALLS
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.hunts.discovery_burst import NOISE_NAMES, NOISE_SERVICES
from auditsift.hunts.privilege_escalation import GRANT_CALLS
from auditsift.operators.frames import sort_scanned_rows
from auditsift.sources.days import DaySpan, on_day
from auditsift.sources.tables import load_events


def listed(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the columns that identify an event, followed by ``extra_columns``."""
    return events.select(
        *SCOPE_COLUMNS, "eventId", "eventSource", "eventName", *extra_columns
    )


def latest_day_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls in the latest date partition, which is the input to a daily run."""
    events = load_events(spark, data_dir)
    return listed(on_day(events, DaySpan.of(events).latest_dt), "eventTime")


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all IAM creation and grant calls, before actor filtering."""
    return listed(
        load_events(spark, data_dir).filter(
            filters.calls_to("iam", *CREATION_CALLS, *GRANT_CALLS)
        )
    )


def direct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that pass the lenient actor filter, flagging those that also pass the strict one."""
    is_strictly_direct = (
        filters.strictly_direct().eqNullSafe(True).alias("strictly_direct")
    )
    return listed(
        load_events(spark, data_dir).filter(filters.direct()), is_strictly_direct
    )


def calls_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls not excluded by the discovery hunt's noise lists."""
    return listed(
        load_events(spark, data_dir).filter(
            filters.not_noise(NOISE_SERVICES, NOISE_NAMES)
        )
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls marked as read-only."""
    return listed(load_events(spark, data_dir).filter(filters.read_only()))


def session_calls_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins, session requests and credential errors, before actor and noise filtering."""
    return listed(
        load_events(spark, data_dir).filter(
            filters.matches_name_or_error(SESSION_CALLS, AUTH_ERRORS)
        ),
        "errorCode",
    )


def change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all write calls sorted by event time, with missing or unparseable timestamps last."""
    changes = listed(
        load_events(spark, data_dir).filter(filters.changing()),
        fields.event_time(),
        fields.principal(),
    )
    return sort_scanned_rows(changes, col("event_time"), col("eventId"))
