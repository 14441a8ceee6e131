"""Compact events from many small log files into a few large Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_distinct, zeroifnull

from auditsift.functions import fields
from auditsift.sinks.tables import DailyTable, event_table
from auditsift.sources.days import DaySpan, on_day
from auditsift.sources.tables import load_events
from auditsift.workspace import scratch_folder


def compact(events_df: DataFrame, table: DailyTable, dt: str | None = None) -> None:
    """Write events to ``table`` unchanged. If ``dt`` is given, overwrite only that day."""
    if dt is None:
        table.replace_folders(events_df)
    else:
        table.replace_days(on_day(events_df, dt), [dt])


def compute_control_totals(events_df: DataFrame) -> DataFrame:
    """Compute control totals per day and region, which must match before and after a rewrite."""
    return events_df.groupBy("dt", "region").agg(
        count("*").alias("event_count"),
        count_distinct("eventId").alias("event_ids"),
        count_distinct("source_file").alias("source_files"),
        count(fields.session_role()).alias("role_sessions"),
        F.sum(zeroifnull(array_size("resources"))).alias("resource_entries"),
    )


def compact_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all events, refresh the latest day as the nightly job does, and return the output's control totals."""
    events_df = load_events(spark, data_dir)
    table = event_table(scratch_folder(spark, "events"))
    compact(events_df, table)
    compact(events_df, table, DaySpan.of(events_df).latest_dt)
    return compute_control_totals(table.read(spark))
