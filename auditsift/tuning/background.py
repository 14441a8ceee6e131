"""Identify background traffic by call volume and periodicity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from auditsift.functions import fields, filters
from auditsift.functions.times import seconds_between
from auditsift.operators.frames import complete_in
from auditsift.operators.ranks import (
    POPULATION_COLUMN,
    lower_median,
    median,
    with_ranks,
)
from auditsift.operators.sequences import with_lead
from auditsift.sources.tables import load_events

_API_KEY_COLUMNS = ["eventSource", "eventName"]
_SERIES_KEYS = ["account", "principal", "sourceIPAddress", "api"]


def profile_apis(events: DataFrame) -> DataFrame:
    """Return per-API counts of calls, denials, service calls and callers, and the median gap between a caller's calls."""
    series_keys = [*_API_KEY_COLUMNS, "account", "principal"]
    has_principal = fields.principal().isNotNull()
    counts_by_time = events.groupBy(
        *_API_KEY_COLUMNS,
        "account",
        fields.principal(),
        when(has_principal, fields.event_time()).alias("event_time")
    ).agg(
        count("*").alias("calls"),
        count_if(filters.denied()).alias("denied_calls"),
        count_if(filters.by_service()).alias("service_calls"),
    )
    with_next_call = with_lead(
        counts_by_time,
        series_keys,
        "event_time",
        {"next_time": "event_time", "next_calls": "calls"},
    )
    # Exactly one row of each caller's series has no successor, so counting those rows counts distinct callers.
    is_last_in_series = col("next_calls").isNull() & col("principal").isNotNull()
    totals = [
        F.sum(name).alias(name)
        for name in ("calls", "denied_calls", "service_calls", "principals")
    ]
    gaps = (
        with_next_call.withColumn("principals", is_last_in_series.cast("long"))
        .groupBy(
            *_API_KEY_COLUMNS, seconds_between("event_time", "next_time").alias("gap")
        )
        .agg(count("*").alias("count"), *totals)
    )
    return (
        with_ranks(gaps, _API_KEY_COLUMNS, "gap")
        .groupBy(*_API_KEY_COLUMNS)
        .agg(*totals, median("gap").alias("median_repeat_seconds"))
    )


def find_periodic_callers(
    events: DataFrame,
    min_gaps: int = 8,
    min_period: int = 10,
    jitter_pct: int = 10,
    regular_pct: int = 70,
) -> DataFrame:
    """Find callers that invoke an API at a regular interval, such as heartbeats and polling.

    The period is the median gap between calls. A gap is regular if it is within ``jitter_pct`` percent of the period.
    """
    call_times = (
        events.select(
            "account",
            fields.principal(),
            "sourceIPAddress",
            fields.api(),
            fields.event_time(),
        )
        .transform(complete_in, "principal", "api", "event_time")
        .distinct()
    )
    period = col("period_seconds")
    is_regular = F.abs(col("gap") - period) * 100 <= period * jitter_pct
    return (
        with_ranks(_gap_histogram(call_times, _SERIES_KEYS), _SERIES_KEYS, "gap")
        .filter(col(POPULATION_COLUMN) >= min_gaps)
        .withColumn(
            "period_seconds",
            lower_median("gap").over(Window.partitionBy(*_SERIES_KEYS)),
        )
        .groupBy(*_SERIES_KEYS, col(POPULATION_COLUMN).alias("gap_count"), period)
        .agg(
            F.sum(when(is_regular, col("count"))).alias("regular_gaps"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .filter(
            (period >= min_period)
            & (col("regular_gaps") * 100 >= col("gap_count") * regular_pct)
        )
    )


def _gap_histogram(call_times: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return (
        with_lead(call_times, series_keys, "event_time", {"next_time": "event_time"})
        .filter(col("next_time").isNotNull())
        .groupBy(*series_keys, seconds_between("event_time", "next_time").alias("gap"))
        .agg(
            count("*").alias("count"),
            F.min("event_time").alias("first_time"),
            F.max("next_time").alias("last_time"),
        )
    )


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every API by volume, denials and repeat interval to identify noise list candidates."""
    return profile_apis(load_events(spark, data_dir))


def periodic_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heartbeats and polling, which may be noise to exclude or beaconing to investigate."""
    return find_periodic_callers(load_events(spark, data_dir))
