"""Point-in-interval operations that avoid a range join between points and periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from auditsift.functions.columns import ColumnOrName, to_column, all_not_null
from auditsift.functions.times import DAY, bucket_number
from auditsift.operators.frames import complete_in, union_all
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.operators.sequences import (
    max_aggregate,
    min_aggregate,
    total,
    with_running_aggregates,
)

_START, _POINT, _END = range(3)


def prefilter_points(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: ColumnOrName,
    end: ColumnOrName,
    cell_seconds: int = DAY,
) -> DataFrame:
    """Cheaply prefilter points to those whose clock-aligned time bucket overlaps a period with the same key."""
    bucket_range = sequence(
        bucket_number(start, cell_seconds), bucket_number(end, cell_seconds)
    )
    buckets = periods.filter(to_column(start) <= to_column(end)).select(
        *keys, explode(bucket_range).alias("_cell")
    )
    bucketed = complete_in(points, time_col).withColumn(
        "_cell", bucket_number(time_col, cell_seconds)
    )
    return lookup_join(
        bucketed, broadcast_if_small(buckets.distinct()), [*keys, "_cell"], "left_semi"
    ).drop("_cell")


def sum_over_periods(
    periods: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: ColumnOrName,
    end: ColumnOrName,
    sums: Sequence[str],
) -> DataFrame:
    """For each distinct period, sum the ``sums`` columns over its key's points in ``[start, end]``.

    Also adds ``first_point`` and ``last_point``, which are null for an empty period. Each sum is the
    difference of two running totals, so the cost does not depend on period length or overlap.
    Null keys are treated as equal.
    """

    def make_boundary(timestamp: ColumnOrName, role: int) -> Column:
        return struct(to_column(timestamp).alias(time_col), lit(role).alias("_role"))

    timeline = union_all(
        [
            points.select(*keys, time_col, lit(_POINT).alias("_role"), *sums),
            periods.select(
                *keys,
                inline(array(make_boundary(start, _START), make_boundary(end, _END))),
                struct(*periods.drop(*keys).columns).alias("_period"),
            ),
        ]
    )
    role = col("_role")
    point_time = when(role == _POINT, col(time_col))
    cumulative = with_running_aggregates(
        timeline,
        keys,
        time_col,
        ties=["_role"],
        past={
            **{name: total(name) for name in sums},
            "last_point": max_aggregate(point_time),
        },
        future={"first_point": min_aggregate(point_time)},
    )
    totals = (
        cumulative.filter(role != _POINT)
        .groupBy(*keys, "_period")
        .agg(
            *[
                F.sum(when(role == _END, col(name)).otherwise(-col(name))).alias(name)
                for name in sums
            ],
            F.min(when(role == _START, col("first_point"))).alias("first_point"),
            F.max(when(role == _END, col("last_point"))).alias("last_point"),
        )
    )
    has_points = col("first_point") <= col("last_point")
    return totals.select(
        *[name if name in keys else f"_period.{name}" for name in periods.columns],
        *[when(has_points, col(name)).otherwise(0).alias(name) for name in sums],
        *[
            when(has_points, col(name)).alias(name)
            for name in ("first_point", "last_point")
        ],
    )


def count_distinct_over_periods(
    periods: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
    value_col: str,
) -> DataFrame:
    """Add ``variety``, the distinct count of ``value_col`` over the key's points in ``[start, end]``.

    Each period gets an anchor timestamp (``_pin``) inside it, aligned to the largest power of two that fits
    in its length, so overlapping periods tend to share an anchor. A value occurs in a period if its nearest
    point before or after the anchor does. The shuffle size of that lookup depends on the time span, not on
    the number of periods. Periods must be distinct. Null keys never match, and null values are not counted.
    """
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    step = call_function(
        "shiftleft", lit(1).cast("long"), length(F.bin(end_us - start_us + 1)) - 1
    )
    anchored = periods.withColumn(
        "_pin", when(start_us <= end_us, timestamp_micros(end_us - pmod(end_us, step)))
    )
    anchors = (
        anchored.filter(all_not_null("_pin"))
        .groupBy(*keys, "_pin")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
    )

    occurrences = points.filter(all_not_null(value_col, time_col)).select(
        *keys, value_col, col(time_col).alias("_seen")
    )
    value_spans = occurrences.groupBy(*keys, value_col).agg(
        F.min("_seen").alias("_since"), F.max("_seen").alias("_until")
    )
    overlaps = (col("_since") <= col(end)) & (col("_until") >= col(start))
    timeline = union_all(
        [
            occurrences.withColumn("_pin", col("_seen")),
            lookup_join(anchors, value_spans, keys, "inner")
            .filter(overlaps)
            .select(*keys, value_col, "_pin"),
        ]
    )
    nearest = with_running_aggregates(
        timeline,
        [*keys, value_col],
        "_pin",
        past={"_before": max_aggregate("_seen")},
        future={"_after": min_aggregate("_seen")},
    ).filter(col("_seen").isNull())
    in_period = (col("_before") >= col(start)) | (col("_after") <= col(end))
    return (
        lookup_join(
            anchored,
            nearest.select(*keys, "_pin", "_before", "_after"),
            [*keys, "_pin"],
        )
        .groupBy(*periods.columns)
        .agg(count_if(in_period).alias("variety"))
    )


def find_open_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, open_col: str, close_col: str
) -> DataFrame:
    """Build periods from each key's open and close events, as ``opened``, ``closed`` and ``rows_inside``.

    ``open_col`` and ``close_col`` are boolean columns. Each key starts closed, repeated open events have
    no effect, and opens precede closes at the same timestamp. ``rows_inside`` counts the rows in
    ``[opened, closed)`` that are neither open nor close events.
    """
    timestamp = col(time_col)
    per_timestamp = df.groupBy(*keys, time_col).agg(
        F.max(when(col(open_col), timestamp)).alias("_opening"),
        F.max(when(col(close_col), timestamp)).alias("_closing"),
        count_if(~col(open_col) & ~col(close_col)).alias("_others"),
    )
    cumulative = with_running_aggregates(
        per_timestamp,
        keys,
        time_col,
        past={
            "_last_opening": max_aggregate("_opening"),
            "_last_closing": max_aggregate("_closing"),
        },
        future={"closed": min_aggregate("_closing")},
    )
    last_opening = col("_last_opening")
    is_open = coalesce(last_opening > col("_last_closing"), last_opening.isNotNull())
    # Open events that share the same next close event belong to one period.
    return (
        cumulative.groupBy(*keys, "closed")
        .agg(
            F.min("_opening").alias("opened"),
            F.sum(when(is_open, col("_others")).otherwise(0)).alias("rows_inside"),
        )
        .filter(col("opened").isNotNull())
        .select(*keys, "opened", "closed", "rows_inside")
    )
