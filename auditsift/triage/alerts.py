"""Correlate an external detector's alerts with API calls in the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from auditsift.functions import fields, filters
from auditsift.functions.columns import fill_nulls_with_zero
from auditsift.functions.times import MINUTE, shift_timestamp
from auditsift.operators.intervals import (
    prefilter_points,
    sum_over_periods,
    count_distinct_over_periods,
)
from auditsift.operators.joins import lookup_join
from auditsift.sources.tables import load_events, load_table
from auditsift.workspace import checkpoint

_JOIN_KEYS = ["account", "access_key_id"]
_COUNT_COLUMNS = ["calls", "failed_calls", "changing_calls"]


def get_latest_alerts(alert_versions: DataFrame) -> DataFrame:
    """Return the latest version of each alert. Ties are broken by the other columns, with nulls ranked lowest."""
    latest_version = F.max(
        struct(
            "updated_at",
            "last_seen",
            "first_seen",
            "access_key_id",
            "alert_type",
            "account",
        )
    )
    return (
        alert_versions.groupBy("alert_id")
        .agg(latest_version.alias("version"))
        .select("alert_id", "version.*")
    )


def correlate_alerts(
    alert_versions: DataFrame, events: DataFrame, margin_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Summarise the calls made by each alert's access key during the alert period, padded by ``margin_seconds``.

    Counts come from running totals per access key, and overlapping alerts share the distinct API
    computation, so alerts are never joined to individual calls.
    """
    alerts = checkpoint(get_latest_alerts(alert_versions))
    periods = alerts.select(
        "alert_id",
        *_JOIN_KEYS,
        shift_timestamp("first_seen", -margin_seconds).alias("start"),
        shift_timestamp("last_seen", margin_seconds).alias("end"),
    ).filter(col("start") <= col("end"))
    calls = events.select(
        "account",
        fields.access_key(),
        fields.api(),
        fields.event_time(),
        "errorCode",
        "readOnly",
    )
    call_counts = checkpoint(
        prefilter_points(calls, periods, _JOIN_KEYS, "event_time", "start", "end")
        .groupBy(*_JOIN_KEYS, "api", "event_time")
        .agg(
            count("*").alias("calls"),
            count("errorCode").alias("failed_calls"),
            count_if(filters.changing()).alias("changing_calls"),
        )
    )
    totals = sum_over_periods(
        periods, call_counts, _JOIN_KEYS, "event_time", "start", "end", _COUNT_COLUMNS
    )
    distinct_api_counts = count_distinct_over_periods(
        periods, call_counts, _JOIN_KEYS, "event_time", "start", "end", "api"
    )
    return (
        alerts.select("alert_id", "account", "alert_type", "access_key_id")
        .join(
            totals.select("alert_id", *_COUNT_COLUMNS, "first_point"),
            "alert_id",
            "left",
        )
        .join(
            distinct_api_counts.select(
                "alert_id", col("variety").alias("distinct_apis")
            ),
            "alert_id",
            "left",
        )
        .withColumns(
            {
                **fill_nulls_with_zero(*_COUNT_COLUMNS, "distinct_apis"),
                "first_call": col("first_point"),
            }
        )
        .drop("first_point")
    )


def alert_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each external detector alert with its access key's API activity at the time of the alert."""
    return correlate_alerts(
        load_table(spark, data_dir, "detector_alerts"), load_events(spark, data_dir)
    )
