"""Detect log coverage gaps in registered accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
)

from auditsift.functions.times import parse_folder_day, format_folder_day
from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events, load_table
from auditsift.workspace import checkpoint_with_metrics


def find_coverage_gaps(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each run of consecutive days in the table's date range on which a registered account has no events."""
    logged_days, metrics = checkpoint_with_metrics(
        events.select("account", "dt").distinct(), days=collect_set("dt")
    )
    span = DaySpan.covering(metrics["days"])
    # Gaps are detected at the next logged day. A sentinel day after the span closes each account's trailing gap.
    days = (
        logged_days.select("account", parse_folder_day().alias("day"))
        .filter(col("day").isNotNull())
        .union(accounts.select("account", date_add(lit(span.last), 1)))
    )
    gap_start = date_add(
        lag("day").over(Window.partitionBy("account").orderBy("day")), 1
    )
    gap_days = datediff("day", "first_silent").cast("long")
    return (
        days.withColumn("first_silent", coalesce(gap_start, lit(span.first)))
        .filter(gap_days > 0)
        .join(accounts, "account")
        .select(
            "account",
            format_folder_day("first_silent").alias("first_dt"),
            format_folder_day(date_sub("day", 1)).alias("last_dt"),
            gap_days.alias("silent_days"),
            "environment",
            (gap_days == span.length).alias("never_logged"),
        )
    )


def account_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log coverage gaps of every account in ``org_accounts``."""
    return find_coverage_gaps(
        load_events(spark, data_dir), load_table(spark, data_dir, "org_accounts")
    )
