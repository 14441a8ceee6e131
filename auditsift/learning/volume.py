"""Call volume anomaly detection using per-account day-of-week baselines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from auditsift.sources.days import DaySpan, to_dt
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint_with_metrics

DAYS_PER_WEEK = 7


def compute_weekday_deviations(events: DataFrame) -> DataFrame:
    """Compare each account's last seven days with its day-of-week baseline. Days without events count as 0.

    The deviation is divided by sqrt(observed variance + Poisson variance at the same mean + 1),
    so that a short or constant history doesn't make every change look extreme.
    """
    daily_counts, metrics = checkpoint_with_metrics(
        events.groupBy("account", "dt").count(), days=collect_set("dt")
    )
    span = DaySpan.covering(metrics["days"])
    recent_days = array(
        *[
            _day_with_baseline_days(span.last - timedelta(days=offset), span)
            for offset in range(DAYS_PER_WEEK)
        ]
    )
    counts_by_account = (
        daily_counts.filter(lit(span.length > 0))
        .groupBy("account")
        .agg(map_from_entries(collect_list(struct("dt", "count"))).alias("by_day"))
    )

    def get_call_count(dt: Column) -> Column:
        return zeroifnull(try_element_at("by_day", dt))

    expected = col("expected_calls")
    variance = _array_mean(
        transform("history", lambda call_count: (call_count - expected) ** 2)
    )
    return (
        counts_by_account.select("*", inline(recent_days))
        .withColumns(
            {
                "calls": get_call_count(col("dt")),
                "history": transform("earlier", get_call_count),
            }
        )
        .withColumn("expected_calls", _array_mean(col("history")))
        .withColumn(
            "deviation", (col("calls") - expected) / sqrt(variance + expected + 1)
        )
        .select("account", "dt", "calls", "expected_calls", "deviation")
    )


def _day_with_baseline_days(day: date, span: DaySpan) -> Column:
    baseline_days = [
        to_dt(day - timedelta(days=offset))
        for offset in range(DAYS_PER_WEEK, (day - span.first).days + 1, DAYS_PER_WEEK)
    ]
    return struct(
        lit(to_dt(day)).alias("dt"),
        lit(baseline_days).cast("array<string>").alias("earlier"),
    )


def _array_mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's last seven days by call volume."""
    return compute_weekday_deviations(load_events(spark, data_dir))
