"""Calibrate the discovery threshold against real traffic."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
    zeroifnull,
)

from auditsift.functions import fields
from auditsift.functions.columns import all_not_null, integer_divide
from auditsift.functions.times import MINUTE, bucket_number
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.hunts.discovery_burst import BUCKET_KEYS, DiscoveryBurst
from auditsift.operators.frames import union_all
from auditsift.operators.joins import lookup_join
from auditsift.operators.ranks import POPULATION_COLUMN, value_at_rank, with_ranks
from auditsift.sources.days import DaySpan, before_day, from_day
from auditsift.sources.tables import load_events

_PRINCIPAL_KEYS = ["account", "principal"]


def sweep_thresholds(
    events: DataFrame,
    widths_minutes: Sequence[int] = (1, 5, 15, 60),
    max_threshold: int = 20,
    hunt: DiscoveryBurst = DiscoveryBurst(),
) -> DataFrame:
    """Count the findings, principals and days flagged by each combination of bucket width and threshold."""
    caller_keys = [*SCOPE_COLUMNS, "principal", "sourceIPAddress"]
    discovery_calls = events.filter(hunt.keeps()).select(
        *SCOPE_COLUMNS,
        fields.principal(),
        "sourceIPAddress",
        "eventName",
        fields.event_time(),
    )
    buckets = (
        discovery_calls.withColumn("width_minutes", explode(lit(list(widths_minutes))))
        .groupBy(
            "width_minutes",
            *caller_keys,
            bucket_number("event_time", col("width_minutes") * MINUTE),
        )
        .agg(least(size(collect_set("eventName")), lit(max_threshold)).alias("breadth"))
    )
    # A bucket, principal or day is flagged by every threshold up to its maximum distinct API count.
    grouping_sets = [
        ["width_minutes", "level"],
        ["width_minutes", *_PRINCIPAL_KEYS],
        ["width_minutes", "dt"],
    ]
    max_api_counts = (
        buckets.withColumn("level", col("breadth"))
        .groupingSets(grouping_sets, "width_minutes", "level", *_PRINCIPAL_KEYS, "dt")
        .agg(F.max("breadth").alias("threshold"), F.count("*").alias("buckets"))
    )
    grid = events.sparkSession.range(1, max_threshold + 1, numPartitions=1).select(
        col("id").cast("int").alias("threshold"),
        explode(lit(list(widths_minutes))).alias("width_minutes"),
    )
    counts_at_threshold = {
        "finding_count": F.sum(
            when(col("level").isNotNull(), col("buckets")).otherwise(0)
        ),
        "principals": F.count("principal"),
        "days_with_findings": F.count("dt"),
    }
    cumulative_window = Window.partitionBy("width_minutes").orderBy(desc("threshold"))
    return (
        union_all([max_api_counts, grid])
        .groupBy("width_minutes", "threshold")
        .agg(
            *[
                F.sum(count).over(cumulative_window).alias(name)
                for name, count in counts_at_threshold.items()
            ]
        )
    )


def find_bursts_above_baseline(
    events: DataFrame,
    evaluation_start_dt: str,
    quantile: float = 0.99,
    hunt: DiscoveryBurst = DiscoveryBurst(),
) -> DataFrame:
    """Return buckets from ``evaluation_start_dt`` onwards whose distinct API count exceeds the principal's baseline.

    The baseline is the ``quantile`` of the principal's buckets before that date. The hunt's ``min_apis``
    is the minimum threshold, and the fallback for principals without history.
    """
    if not 0 < quantile <= 1:
        raise ValueError("The quantile must lie above 0 and at most at 1.")
    fraction = Fraction(str(quantile))
    rank = integer_divide(
        col(POPULATION_COLUMN) * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )

    buckets = hunt.buckets(events).filter(all_not_null("principal", "bucket_start"))
    history = (
        buckets.filter(before_day(evaluation_start_dt))
        .groupBy(*_PRINCIPAL_KEYS, "distinct_apis")
        .count()
    )
    baselines = (
        with_ranks(history, _PRINCIPAL_KEYS, "distinct_apis")
        .groupBy(*_PRINCIPAL_KEYS)
        .agg(
            F.max(POPULATION_COLUMN).alias("baseline_buckets"),
            value_at_rank("distinct_apis", rank).alias("baseline_p99"),
        )
    )
    threshold = greatest(col("baseline_p99") + 1, lit(hunt.min_apis))
    candidates = buckets.filter(
        from_day(evaluation_start_dt) & (col("distinct_apis") >= hunt.min_apis)
    )
    return (
        lookup_join(candidates, baselines, _PRINCIPAL_KEYS)
        .filter(col("distinct_apis") >= threshold)
        .select(
            *BUCKET_KEYS,
            "distinct_apis",
            zeroifnull("baseline_buckets").alias("baseline_buckets"),
            "baseline_p99",
            threshold.alias("threshold"),
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the finding volume for discovery thresholds 1 to 20 across four bucket widths."""
    return sweep_thresholds(load_events(spark, data_dir))


def baseline_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovery bursts in the last seven days of data that exceed their principal's baseline."""
    events = load_events(spark, data_dir)
    return find_bursts_above_baseline(events, DaySpan.of(events).start_of_last(7))
