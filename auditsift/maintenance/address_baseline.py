"""Baseline of the IP addresses used by each principal, updated incrementally by day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.sinks.tables import DailyTable
from auditsift.sources.days import DaySpan, from_day, on_day
from auditsift.sources.tables import load_events
from auditsift.workspace import scratch_folder

_BASELINE_KEYS = ["account", "principal", "sourceIPAddress"]
_DAILY_USAGE_SCHEMA = (
    "account string, principal string, sourceIPAddress string, dt string, "
    "first_seen timestamp, last_seen timestamp, calls bigint"
)


def aggregate_daily_address_usage(events_df: DataFrame) -> DataFrame:
    """Aggregate direct calls that have an event time by account, principal, IP address and partition date."""
    calls_df = (
        events_df.filter(filters.direct())
        .select(
            "account", fields.principal(), "sourceIPAddress", "dt", fields.event_time()
        )
        .filter(all_not_null("principal", "sourceIPAddress"))
    )
    return (
        calls_df.groupBy(*_BASELINE_KEYS, "dt")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("event_time").alias("calls"),
        )
        .filter(col("calls") > 0)
    )


@dataclass(frozen=True)
class AddressBaseline:
    """IP address baseline, stored as one partition of partial aggregates per day.

    Merging a day writes only that day's partition. Merging it again, whether as a retry or to
    include late-arriving events, overwrites the partition.
    """

    root: str

    @property
    def shares(self) -> DailyTable:
        """The table of daily aggregates for each principal-address pair."""
        return DailyTable(
            self.root,
            StructType.fromDDL(_DAILY_USAGE_SCHEMA),
            sorted_by=tuple(_BASELINE_KEYS),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current baseline, with one row per account, principal and IP address."""
        return (
            self.shares.read(spark)
            .groupBy(*_BASELINE_KEYS)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("calls").alias("calls"),
                count("*").alias("active_days"),
            )
        )

    def merge(self, events_df: DataFrame) -> None:
        """Upsert principal-address pairs. ``events_df`` must contain all events for each day it covers."""
        self.shares.replace_folders(aggregate_daily_address_usage(events_df))


def upsert_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the baseline, then merge the last two days out of order and with a retry."""
    events_df = load_events(spark, data_dir)
    date_range = DaySpan.of(events_df)
    baseline = AddressBaseline(scratch_folder(spark, "address-baseline"))
    baseline.merge(events_df.filter(~from_day(date_range.start_of_last(2))))
    for dt in (date_range.latest_dt, date_range.start_of_last(2), date_range.latest_dt):
        baseline.merge(on_day(events_df, dt))
    return baseline.read(spark)
