"""Rolling weekly distinct counts of IPs, access keys and APIs per account, estimated from daily sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
)

from auditsift.functions import fields, filters
from auditsift.functions.times import parse_folder_day
from auditsift.sinks.tables import DailyTable
from auditsift.sources.tables import load_events
from auditsift.workspace import scratch_folder

_MEASURES = ("ips", "keys", "apis")


def build_daily_sketches(events: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Aggregate direct calls into a count and three HyperLogLog sketches per account and day.

    At 13 bits of precision, a sketch takes at most about 4 KB and has a relative error of about 1%.
    """
    values = dict(
        zip(_MEASURES, (col("sourceIPAddress"), fields.access_key(), fields.api()))
    )
    return (
        events.filter(filters.direct() & parse_folder_day().isNotNull())
        .groupBy("account", "dt")
        .agg(
            count("*").alias("calls"),
            # HLL sketches ignore empty strings, so add a prefix to count them like any other value.
            *[
                hll_sketch_agg(concat(lit("="), value), precision_bits).alias(name)
                for name, value in values.items()
            ],
        )
    )


def compute_rolling_footprint(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct counts by merging daily sketches over a trailing window, without rescanning events."""
    window = (
        Window.partitionBy("account")
        .orderBy(unix_date(parse_folder_day()))
        .rangeBetween(1 - window_days, 0)
    )
    return sketches.select(
        "account",
        "dt",
        F.sum("calls").over(window).alias("calls"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"approx_{name}"
            )
            for name in _MEASURES
        ],
    )


def approx_weekly_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches to a table and compute the weekly metrics from that table alone."""
    sketches = build_daily_sketches(load_events(spark, data_dir))
    table = DailyTable(scratch_folder(spark, "footprints"), sketches.schema)
    table.replace_folders(sketches)
    return compute_rolling_footprint(table.read(spark))
