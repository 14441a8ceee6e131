"""Skew-tolerant window operations that avoid sorting all of a key's rows in one task.

A plain window sends all rows of a key to a single task. These operators partition each key into time
slices and compute within each slice. A second window then combines the slices using only one or two
rows from each, so its size depends on the time span rather than on the key's row count.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    greatest,
    inline_outer,
    lead,
    least,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from auditsift.functions.columns import ColumnOrName, to_column
from auditsift.functions.times import MINUTE, bucket_number

_SLICE_COLUMNS = ["_slice_hash", "_slice"]


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results for adjacent ranges can be merged."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of ``value`` that is 0 when there are no non-null values."""
    return MergeableAggregate(
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
        to_column(value),
    )


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of ``value`` that ignores nulls."""
    return MergeableAggregate(F.min, least, to_column(value))


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of ``value`` that ignores nulls."""
    return MergeableAggregate(F.max, greatest, to_column(value))


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Mapping[str, str],
    ties: Sequence[str] = (),
    slice_seconds: int = MINUTE,
) -> DataFrame:
    """Add values from the next row with the same key; ``columns`` maps output names to source columns.

    Rows are ordered by ``time_col``, then by the string tie-breaker columns ``ties``, with nulls last.
    Null keys are treated as equal.
    """
    # Break ties on the remaining columns, so that a retried task partitions rows deterministically.
    order_by = [
        asc_nulls_last(name)
        for name in dict.fromkeys([time_col, *ties, *df.columns])
        if name not in keys
    ]
    next_row = lead(
        struct(*[col(source).alias(name) for name, source in columns.items()])
    )
    # Slice rows with a null timestamp by a prefix of the first tie-breaker, which preserves their order.
    null_time_slice = [
        when(col(time_col).isNull(), substring(name, 1, 2)) for name in ties[:1]
    ]
    sliced = df.withColumn(
        "_slice", struct(bucket_number(time_col, slice_seconds), *null_time_slice)
    )

    slice_window = _window(*keys, "_slice").orderBy(*order_by)
    local = sliced.withColumns(
        {
            "_next": next_row.over(slice_window),
            "_position": row_number().over(slice_window),
        }
    )

    # The first and last rows of a key's slices share one window partition (a null slice), so each
    # slice's last row gets its lead value from the first row of the next slice.
    is_interior = (col("_position") > 1) & col("_next").isNotNull()
    boundary_window = _window(*keys, when(is_interior, col("_slice"))).orderBy(
        *order_by
    )
    merged = local.withColumn(
        "_next", coalesce("_next", next_row.over(boundary_window))
    )
    return merged.select(*df.columns, "_next.*")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    past: Mapping[str, MergeableAggregate] | None = None,
    future: Mapping[str, MergeableAggregate] | None = None,
    ties: Sequence[str] = (),
    slice_seconds: int = MINUTE,
) -> DataFrame:
    """Add running aggregates per key over the preceding (``past``) or following (``future``) rows.

    Both frames include the current row and all rows tied with it on ``time_col`` and ``ties``. Timestamps
    must be non-null. With ``min_aggregate`` and ``max_aggregate``, this is an as-of lookup without a range join.

    The input is computed and shuffled once. Only per-slice aggregates are shuffled again and joined back.
    """
    specs = [(name, agg, asc_nulls_last) for name, agg in (past or {}).items()]
    specs += [(name, agg, desc_nulls_first) for name, agg in (future or {}).items()]
    sliced = _repartition_by_slice(df, keys, bucket_number(time_col, slice_seconds))

    def slice_window(direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*_SLICE_COLUMNS).orderBy(
            *[direction(name) for name in (time_col, *ties)]
        )

    def cross_slice_window(direction: Callable[[str], Column]) -> WindowSpec:
        return (
            _window("_slice.key")
            .orderBy(direction("_slice.number"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    local = sliced.withColumns(
        {
            f"_local_{name}": agg.aggregate(agg.value).over(slice_window(direction))
            for name, agg, direction in specs
        }
    )
    slice_aggs = sliced.groupBy(*_SLICE_COLUMNS).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg, _ in specs]
    )
    carryover = slice_aggs.select(
        *_SLICE_COLUMNS,
        *[
            agg.aggregate(col(name))
            .over(cross_slice_window(direction))
            .alias(f"_carried_{name}")
            for name, agg, direction in specs
        ],
    )
    results = {
        name: agg.merge(col(f"_carried_{name}"), col(f"_local_{name}"))
        for name, agg, _ in specs
    }
    return (
        local.join(carryover, _SLICE_COLUMNS, "left")
        .withColumns(results)
        .select(*dict.fromkeys([*df.columns, *results]))
    )


def _repartition_by_slice(
    df: DataFrame, keys: Sequence[str], slice_number: Column
) -> DataFrame:
    """Repartition ``df`` by ``_slice`` with a shuffle that all downstream consumers reuse.

    Spark only reuses identical exchanges, so rows are packed into a single column to keep each consumer's
    column pruning and predicate pushdown from changing the exchange.
    """
    slice_id = struct(struct(*keys).alias("key"), slice_number.alias("number"))
    packed = df.select(xxhash64(slice_id), slice_id, array(struct("*"))).toDF(
        *_SLICE_COLUMNS, "_row"
    )
    return packed.repartition(*_SLICE_COLUMNS).select(
        *_SLICE_COLUMNS, inline_outer("_row")
    )


def _window(*keys: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys``, with their hash first to speed up sorting.

    Spark's sort prefix is the first eight bytes of the first key, and a hash separates IDs that share that prefix.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)
