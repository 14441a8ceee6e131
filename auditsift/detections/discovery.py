"""Sliding-window detection of discovery bursts, including those that span tumbling-window boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    stack,
    struct,
)

from auditsift.functions import fields
from auditsift.functions.times import DAY, bucket_number, shift_timestamp, utc_date
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.sources.tables import load_events

_CALLER_KEYS = ["account", "principal", "sourceIPAddress"]
_CALLER_DAY_KEYS = [*_CALLER_KEYS, "event_date"]


def find_sliding_window_bursts(
    events: DataFrame, hunt: DiscoveryBurst = DiscoveryBurst()
) -> DataFrame:
    """Find bursts per caller and date, with the peak distinct API count for sliding and tumbling windows.

    Calls to the same API within a bucket are less than one window apart, so they merge into one
    interval from the first call until one window after the last. The distinct count is then a running
    sum over interval starts and ends, so the row count doesn't grow with call volume.
    """
    window_seconds = hunt.bucket_seconds
    if DAY % window_seconds:
        raise ValueError("The window must divide a day.")
    read_calls = events.filter(hunt.keeps()).select(
        "account",
        fields.principal(),
        "sourceIPAddress",
        "eventName",
        fields.event_time(),
    )
    intervals = (
        read_calls.groupBy(
            *_CALLER_KEYS,
            "eventName",
            bucket_number("event_time", window_seconds).alias("bucket")
        )
        .agg(
            F.min("event_time").alias("start"),
            shift_timestamp(F.max("event_time"), window_seconds).alias("end"),
        )
        .filter(col("start").isNotNull() & col("eventName").isNotNull())
        .withColumn(
            "event_date",
            explode(array_distinct(array(utc_date("start"), utc_date("end")))),
        )
        .repartition(*_CALLER_DAY_KEYS)
    )
    api_window = Window.partitionBy(*_CALLER_DAY_KEYS, "eventName").orderBy("start")
    deltas = intervals.withColumn(
        "end", least("end", lead("start").over(api_window))
    ).select(
        *_CALLER_DAY_KEYS,
        "bucket",
        stack(lit(2), "start", lit(1), "end", lit(-1)).alias("time", "step")
    )
    interval_starts = deltas.withColumn(
        "breadth",
        F.sum("step").over(Window.partitionBy(*_CALLER_DAY_KEYS).orderBy("time")),
    ).filter((col("step") == 1) & (utc_date("time") == col("event_date")))
    earliest_peak = F.min(struct((-col("breadth")).alias("negated_breadth"), "time"))
    return (
        interval_starts.groupBy(*_CALLER_DAY_KEYS, "bucket")
        .agg(earliest_peak.alias("peak"), count("*").alias("names"))
        .groupBy(*_CALLER_DAY_KEYS)
        .agg(
            F.min("peak")["time"].alias("peak_time"),
            (-F.min("peak")["negated_breadth"]).alias("peak_apis"),
            F.max("names").alias("aligned_apis"),
        )
        .filter(col("peak_apis") >= hunt.min_apis)
    )


def discovery_burst_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-minute burst with the most distinct APIs for each caller and date."""
    return find_sliding_window_bursts(load_events(spark, data_dir))
