"""Exploratory queries for the aggregations and event correlations used by the hunts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct

from auditsift.explore.selections import listed
from auditsift.functions import fields, filters
from auditsift.functions.columns import join_sorted
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.hunts.discovery_burst import BUCKET_KEYS, DiscoveryBurst
from auditsift.hunts.logging_tamper import STOP, LoggingTamper
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.operators.frames import sort_rows
from auditsift.operators.joins import with_first_seen
from auditsift.sources.tables import load_events


def bucket_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all calls per principal, source IP and discovery time bucket."""
    return (
        load_events(spark, data_dir)
        .groupBy(*DiscoveryBurst().bucket_keys())
        .agg(count("*").alias("call_count"))
    )


def buckets_by_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all discovery buckets, including those below the threshold, by descending distinct API count."""
    hunt = DiscoveryBurst()
    return sort_rows(
        hunt.buckets(load_events(spark, data_dir)).select(
            *BUCKET_KEYS, "distinct_apis"
        ),
        *hunt.order()
    )


def buckets_over_threshold(
    spark: SparkSession, data_dir: str, min_apis: int = DiscoveryBurst.min_apis
) -> DataFrame:
    """Return the discovery buckets that meet the ``min_apis`` threshold."""
    bursts = DiscoveryBurst(min_apis=min_apis).detect(load_events(spark, data_dir))
    return bursts.select(*BUCKET_KEYS, "distinct_apis")


def daily_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct API names and services per principal and day."""
    return (
        load_events(spark, data_dir)
        .groupBy(*SCOPE_COLUMNS, fields.principal())
        .agg(
            count_distinct("eventName").alias("distinct_apis"),
            count_distinct("eventSource").alias("distinct_services"),
        )
    )


def daily_api_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct API names called per principal and day."""
    return (
        load_events(spark, data_dir)
        .groupBy(*SCOPE_COLUMNS, fields.principal())
        .agg(join_sorted(collect_set("eventName")).alias("apis_called"))
    )


def service_api_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the API names observed per service, to help choose the APIs for a new hunt."""
    return (
        load_events(spark, data_dir)
        .groupBy(fields.service())
        .agg(join_sorted(collect_set("eventName")).alias("apis"))
    )


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event time per principal, source IP and day."""
    return (
        load_events(spark, data_dir)
        .groupBy(*SCOPE_COLUMNS, fields.principal(), "sourceIPAddress")
        .agg(F.min(fields.event_time()).alias("first_seen"))
    )


def calls_with_first_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the first-seen time for its principal, source IP and day."""
    calls = listed(
        load_events(spark, data_dir),
        fields.principal(),
        "sourceIPAddress",
        fields.event_time(),
    )
    return with_first_seen(
        calls,
        [*SCOPE_COLUMNS, "principal", "sourceIPAddress"],
        "event_time",
        "first_seen",
    )


def grants_with_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grant to every earlier creation of its target by the same actor on the same day."""
    pairs = PrivilegeEscalation().detect(load_events(spark, data_dir))
    return pairs.select(*SCOPE_COLUMNS, "actor", "target", "grant_time", "created_time")


def trail_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trail change with the next change to that trail on the same day."""
    changes = LoggingTamper().detect(load_events(spark, data_dir))
    return changes.select(
        *SCOPE_COLUMNS,
        "trail_name",
        "event_time",
        "eventName",
        "next_trail_event_time",
        "next_trail_event"
    )


def stop_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trail stop event with the number of seconds until that trail's next change."""
    stop_events = (
        LoggingTamper().detect(load_events(spark, data_dir)).filter(filters.named(STOP))
    )
    return stop_events.select(
        *SCOPE_COLUMNS, "trail_name", "event_time", "seconds_until_next"
    )
