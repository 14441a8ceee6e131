"""Detect trail outages and distinguish them from delivery lag and inactivity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lead,
    struct,
    when,
    zeroifnull,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match
from auditsift.functions.times import (
    HOUR,
    bucket_start,
    shift_timestamp,
    seconds_between,
)
from auditsift.hunts.logging_tamper import START, STOP, TRAIL_SERVICE
from auditsift.operators.frames import complete_in, union_all
from auditsift.operators.intervals import prefilter_points, sum_over_periods
from auditsift.operators.sequences import min_aggregate, with_running_aggregates
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint

TRAIL_KEYS = ["account", "trail_name"]


def is_logging_toggle() -> Column:
    """Match successful calls that stop or start a trail, regardless of the caller."""
    return filters.calls_to(TRAIL_SERVICE, STOP, START) & filters.successful()


def find_trail_outages(events: DataFrame) -> DataFrame:
    """Pair each stop of a named trail with the first start at or after it, or null if there is none."""
    toggle_events = (
        events.filter(is_logging_toggle())
        .select("account", fields.trail_name(), fields.event_time(), "eventName")
        .transform(complete_in, "trail_name", "event_time")
        .distinct()
    )
    next_start_time = min_aggregate(when(filters.named(START), col("event_time")))
    return (
        with_running_aggregates(
            toggle_events,
            TRAIL_KEYS,
            "event_time",
            future={"start_time": next_start_time},
        )
        .filter(filters.named(STOP))
        .select(*TRAIL_KEYS, col("event_time").alias("stop_time"), "start_time")
    )


def find_blind_windows(events: DataFrame) -> DataFrame:
    """Return each outage with the number of account events recorded strictly between its stop and restart.

    Stopping a trail takes effect after a delay, so the time until the restart is only an upper bound on the logging gap.
    """
    outages = checkpoint(find_trail_outages(events))
    ended_outages = outages.filter(col("start_time").isNotNull())
    interval_args = (
        ["account"],
        "event_time",
        shift_timestamp("stop_time", micros=1),
        shift_timestamp("start_time", micros=-1),
    )
    calls = events.select("account", fields.event_time())
    counts_by_time = (
        prefilter_points(calls, ended_outages, *interval_args)
        .groupBy("account", "event_time")
        .count()
    )
    outage_stats = sum_over_periods(
        ended_outages, counts_by_time, *interval_args, sums=["count"]
    )
    return union_all([outage_stats, outages.filter(col("start_time").isNull())]).select(
        *outages.columns,
        seconds_between("stop_time", "start_time").alias("upper_bound_s"),
        col("count").alias("events_inside"),
        seconds_between("stop_time", "last_point").alias("last_event_offset_s"),
    )


def explain_quiet_hours(events: DataFrame, min_active_events: int = 5) -> DataFrame:
    """Assign a cause to each hour that follows an active hour and had no events delivered by its end.

    A gap is attributed to stopped logging only if a stop event was observed; delivery lag is far more common.
    """
    hour = col("hour_start")
    hourly_stats = (
        events.select(
            "account",
            bucket_start(fields.event_time(), HOUR).alias("hour_start"),
            "delivered_at",
        )
        .groupBy("account", hour)
        .agg(
            count(hour).alias("events"),
            (F.min("delivered_at") < shift_timestamp(hour, HOUR)).alias("on_time"),
        )
    )
    next_row = lead(struct(hour, "events", "on_time")).over(
        Window.partitionBy("account").orderBy(hour)
    )
    quiet_hours = (
        hourly_stats.withColumn(
            "next_hour",
            when(next_row["hour_start"] == shift_timestamp(hour, HOUR), next_row),
        )
        .filter(
            (col("events") >= min_active_events)
            & ~col("next_hour.on_time").eqNullSafe(True)
        )
        .select(
            "account",
            shift_timestamp(hour, HOUR).alias("hour_start"),
            col("events").alias("previous_events"),
            zeroifnull("next_hour.events").alias("late_events"),
        )
    )
    stop_hour = bucket_start("stop_time", HOUR)
    stop_counts = (
        find_trail_outages(events)
        .withColumn(
            "hour_start", explode(array(stop_hour, shift_timestamp(stop_hour, HOUR)))
        )
        .filter(col("start_time").isNull() | (col("start_time") > hour))
        .groupBy("account", hour)
        .agg(count("*").alias("stops"))
    )
    cause = first_match(
        [
            (col("late_events") > 0, "delivery_lag"),
            (col("stops") > 0, "logging_stopped"),
        ],
        "idle",
    )
    return quiet_hours.join(stop_counts, ["account", "hour_start"], "left").select(
        *quiet_hours.columns, cause.alias("cause")
    )


def logging_blind_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each trail stop with its restart and report how long logging continued after the stop."""
    return find_blind_windows(load_events(spark, data_dir))


def quiet_window_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each hour in which a previously active account delivered no events on time."""
    return explain_quiet_hours(load_events(spark, data_dir))
