"""Detections for activity that is new for a principal or rare across the organisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    zeroifnull,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.functions.times import parse_folder_day
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.operators.joins import lookup_join
from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint

_CALLER_KEYS = ["account", "principal"]


def find_new_source_ips(events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Find each day's source IPs that the principal didn't use in the preceding ``lookback_days``.

    ``baseline_ready`` is false until the table covers a full lookback period; before then, any IP can look new.
    """
    day = col("day")
    ip_window = Window.partitionBy(*_CALLER_KEYS, "sourceIPAddress").orderBy(day)
    daily_usage = checkpoint(
        events.filter(
            filters.direct()
            & all_not_null(fields.principal(), "sourceIPAddress", parse_folder_day())
        )
        .groupBy(*SCOPE_COLUMNS, fields.principal(), "sourceIPAddress")
        .agg(F.min(fields.event_time()).alias("first_seen"), count("*").alias("calls"))
        .withColumn("day", parse_folder_day())
        .withColumns(
            {
                "previous_use": lag(day).over(ip_window),
                "next_use": lead(day).over(ip_window),
            }
        )
    )
    # Each use adds its IP to the baseline from the next day until the lookback ends or a later use supersedes it.
    days_in_baseline = least(lit(lookback_days), datediff("next_use", day))
    baseline_counts = (
        daily_usage.withColumn(
            "days_later", explode(sequence(lit(1), days_in_baseline))
        )
        .groupBy(*_CALLER_KEYS, date_add(day, "days_later").alias("day"))
        .agg(count("*").alias("known_ips"))
    )
    new_ips = daily_usage.filter(
        col("previous_use").isNull() | (datediff(day, "previous_use") > lookback_days)
    )
    return lookup_join(new_ips, baseline_counts, [*_CALLER_KEYS, "day"]).select(
        *SCOPE_COLUMNS,
        "principal",
        "sourceIPAddress",
        "first_seen",
        "calls",
        zeroifnull("known_ips").alias("known_ips"),
        (datediff(day, lit(DaySpan.of(events).first)) >= lookback_days).alias(
            "baseline_ready"
        ),
    )


def find_rare_write_calls(events: DataFrame, rarity_factor: int = 100) -> DataFrame:
    """Return per-caller usage of write APIs used by a single caller or by at most 1 in ``rarity_factor`` callers."""
    calls = events.filter(
        filters.strictly_direct()
        & all_not_null("eventSource", "eventName", fields.principal())
    )
    total_callers = (
        calls.select("account", fields.principal()).distinct().agg(count("*")).scalar()
    )
    usage = checkpoint(
        calls.filter(filters.changing())
        .groupBy(fields.api(), "account", fields.principal())
        .agg(
            count("*").alias("calls"),
            count("errorCode").alias("failed_calls"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    caller_count = col("api_callers")
    rare_apis = (
        usage.groupBy("api")
        .agg(count("*").alias("api_callers"))
        .filter((caller_count == 1) | (caller_count * rarity_factor <= total_callers))
    )
    return lookup_join(usage, rare_apis, ["api"], "inner").select(
        "api",
        *_CALLER_KEYS,
        "api_callers",
        "calls",
        "failed_calls",
        "first_dt",
        "last_dt",
    )


def new_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals calling from a source IP they didn't use in the previous week."""
    return find_new_source_ips(load_events(spark, data_dir))


def rare_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write API calls made by very few principals in the organisation."""
    return find_rare_write_calls(load_events(spark, data_dir))
