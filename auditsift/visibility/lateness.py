"""Measure delivery lag and the impact of late-arriving events on a run shortly after midnight."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    replace,
    timestamp_seconds,
    unix_date,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match
from auditsift.functions.times import DAY, MINUTE, parse_folder_day
from auditsift.hunts.base import Hunt
from auditsift.hunts.pack import DEFAULT_HUNTS, get_counted_findings
from auditsift.operators.frames import COPIES_COLUMN, weighted_count_if
from auditsift.operators.ranks import median, with_ranks
from auditsift.sources.tables import load_events

_EARLY = " early"


def lag_by_region(events: DataFrame) -> DataFrame:
    """Compute exact delivery lag statistics per region.

    IAM events are reported separately because they use a slower, global delivery path.
    """
    group_keys = ["region", "is_iam"]
    is_iam = coalesce(filters.of_service("iam"), lit(False)).alias("is_iam")
    lags = events.select("region", is_iam, fields.delivery_lag())
    histogram = (
        lags.groupBy(*group_keys, "lag")
        .agg(count("lag").alias("count"))
        .filter(col("count") > 0)
    )
    return (
        with_ranks(histogram, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("event_count"),
            median("lag").alias("median_lag_s"),
            F.max("lag").alias("max_lag_s"),
            *[
                F.sum(
                    when(col("lag") > minutes * MINUTE, col("count")).otherwise(0)
                ).alias(f"over_{minutes}_min")
                for minutes in (15, 20)
            ],
        )
    )


def compare_early_run(
    events: DataFrame,
    wait_seconds: int = 15 * MINUTE,
    hunts: Sequence[Hunt] = DEFAULT_HUNTS,
) -> DataFrame:
    """Return the findings that differ between a run ``wait_seconds`` after midnight and a run on complete data."""
    dt = col("dt")
    run_at = timestamp_seconds(
        (unix_date(parse_folder_day()).cast("long") + 1) * DAY + wait_seconds
    )
    # Hunts process each ``dt`` independently, so giving the early run a suffixed ``dt`` lets both runs share scans.
    run_dts = when(
        col("delivered_at") < run_at, array(dt, concat(dt, lit(_EARLY)))
    ).otherwise(array(dt))
    events_by_run = events.filter(parse_folder_day().isNotNull()).withColumn(
        "dt", explode(run_dts)
    )
    findings = get_counted_findings(events_by_run, hunts).drop("technique", "severity")

    early_count = col("early_count")
    final_count = col("final_count")
    change_kind = first_match(
        [(early_count == 0, "added"), (final_count == 0, "withdrawn")], "recounted"
    )
    return (
        findings.withColumns(
            {"early": dt.endswith(_EARLY), "dt": replace(dt, lit(_EARLY))}
        )
        .groupBy(*findings.drop(COPIES_COLUMN).columns)
        .agg(
            weighted_count_if(col("early")).alias("early_count"),
            weighted_count_if(~col("early")).alias("final_count"),
        )
        .filter(early_count != final_count)
        .withColumn("change_kind", change_kind)
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag per region, since an apparently missing event may only be delayed."""
    return lag_by_region(load_events(spark, data_dir))


def late_finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events change the findings of a 00:15 UTC run, to help schedule the daily hunt."""
    return compare_early_run(load_events(spark, data_dir))
