"""DataFrame helpers for unions, filtering, sorting and counting duplicates."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from auditsift.functions.columns import all_not_null

COPIES_COLUMN = "copies"
_COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    row_structs = array(*[struct(*[lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(row_structs.cast(f"array<struct<{schema}>>"))
    )


def complete_in(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns, without evaluating expensive columns twice.

    Predicate pushdown would inline the column expressions into a plain filter, parsing every timestamp
    or payload twice. Passing the columns through a generator blocks the pushdown.
    """
    other_columns = [name for name in rows.columns if name not in names]
    barrier_df = rows.select(*other_columns, inline_outer(array(struct(*names))))
    return barrier_df.filter(all_not_null(*names)).select(*rows.columns)


def sort_rows(rows: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort globally, ascending with nulls last. Rows with a skewed sort key can be split across tasks."""
    salted_df = rows.withColumn("_partition", spark_partition_id())
    return salted_df.orderBy(
        *[key.asc_nulls_last() for key in sort_keys], "_partition"
    ).drop("_partition")


def sort_scanned_rows(rows: DataFrame, *sort_keys: Column) -> DataFrame:
    """Sort like ``sort_rows``, for input that comes directly from a scan.

    A global sort evaluates its input twice, first to sample range boundaries. Shuffling beforehand
    lets both passes read the small filtered shuffle output instead of rescanning the logs.
    """
    return sort_rows(rows.hint("rebalance"), *sort_keys)


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's count in ``copies``, so that duplicates cannot skew a task."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(COPIES_COLUMN))


def row_weight(rows: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if present, otherwise 1."""
    return col(COPIES_COLUMN) if COPIES_COLUMN in rows.columns else lit(1).cast("long")


def weighted_count_if(condition: Column) -> Column:
    """Count the rows matching ``condition``, weighted by ``copies``."""
    return zeroifnull(F.sum(when(condition, col(COPIES_COLUMN))))


def explode_copies(rows: DataFrame, index_column: str = "copy_number") -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1. Large expansions are chunked across tasks."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_start = col("_first_copy")
    chunk_end = least(chunk_start + (_COPIES_PER_CHUNK - 1), col(COPIES_COLUMN))
    chunk_starts = sequence(
        lit(1).cast("long"), col(COPIES_COLUMN), lit(_COPIES_PER_CHUNK).cast("long")
    )
    return (
        rows.withColumn("_first_copy", explode(chunk_starts))
        .repartition(num_partitions)
        .withColumn(index_column, explode(sequence(chunk_start, chunk_end)))
        .drop("_first_copy")
    )
