"""Exact order statistics from histograms, and top-N rows per group.

Spark's exact ``percentile`` holds a group's values in memory. Pre-aggregating into a histogram leaves
one row per distinct value, which stays small for low-cardinality data such as whole seconds or small counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from auditsift.functions.columns import integer_divide

POPULATION_COLUMN = "population"


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str = "count"
) -> DataFrame:
    """Rank a histogram with one row per key and ``value_col``, for use with ``value_at_rank`` and ``median``.

    Adds ``population``, the number of non-null values in the row's group.
    """
    non_null_weight = when(col(value_col).isNotNull(), col(weight_col)).otherwise(0)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_last_rank": F.sum(non_null_weight).over(running_window),
            POPULATION_COLUMN: F.sum(non_null_weight).over(full_window),
        }
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at the given 1-based ascending rank."""
    return F.min(when(col("_last_rank") >= rank, col(value_col)))


def lower_median(value_col: str) -> Column:
    """Aggregate a ranked histogram to its median, taking the lower middle value for an even count."""
    return value_at_rank(value_col, integer_divide(col(POPULATION_COLUMN) + 1, 2))


def median(value_col: str) -> Column:
    """Aggregate a ranked histogram to its median, averaging the two middle values for an even count."""
    return (
        lower_median(value_col)
        + value_at_rank(value_col, integer_divide(col(POPULATION_COLUMN), 2) + 1)
    ) / 2


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in the ``rank`` column.

    Spark pushes the limit into each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)
