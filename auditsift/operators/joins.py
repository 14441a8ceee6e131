"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from auditsift.functions.columns import all_of, all_not_null
from auditsift.operators.frames import (
    COPIES_COLUMN,
    collapse_copies,
    complete_in,
    explode_copies,
)
from auditsift.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 << 20
_BYTES_PER_FIELD = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key. Null keys never match.

    AQE splits a skewed partition only when both sides come directly from a shuffle, which is not the
    case for a table just grouped by the join keys. Adding a hash of the keys to the join forces a new
    shuffle on both sides. The join keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Eagerly checkpoint ``df`` and add a broadcast hint if its measured size is within ``limit_bytes``.

    Spark can't predict that a filter on the logs is highly selective, and would shuffle the large side
    before finding out. A DataFrame over the limit falls back to a shuffle join.
    """
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    checkpointed, metrics = checkpoint_with_metrics(df, size=F.sum(row_bytes))
    return (
        broadcast(checkpointed)
        if (metrics["size"] or 0) <= limit_bytes
        else checkpointed
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on a value's in-row size in bytes, including nested values."""
    data_bytes = zero = lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case VariantType():
            data_bytes = octet_length(to_json(value))
        case StructType():
            data_bytes = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType():
            data_bytes = aggregate(
                value,
                zero,
                lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
            )
        case MapType():
            key_bytes = _estimate_bytes(map_keys(value), ArrayType(data_type.keyType))
            data_bytes = key_bytes + _estimate_bytes(
                map_values(value), ArrayType(data_type.valueType)
            )
    return coalesce(data_bytes, zero) + _BYTES_PER_FIELD


def with_first_seen(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``time_col`` of each row's group as ``output_col``, or null if any key is null."""
    first_seen = df.groupBy(*keys).agg(F.min(time_col).alias(output_col))
    return lookup_join(df, first_seen, keys).select(*df.columns, output_col)


def join_prior(
    later: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    later_time_col: str,
    earlier_time_col: str,
    num_salts: int = 8,
) -> DataFrame:
    """Left-join each ``later`` row to every ``earlier`` row with the same key at or before its timestamp.

    Unmatched rows are kept with nulls. Every pair is part of the output, so pairs can't be pre-aggregated.
    To mitigate skew, duplicate ``earlier`` rows are collapsed for the join and the join key is salted.
    """
    replicated = (
        collapse_copies(complete_in(earlier, *keys, earlier_time_col))
        .withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
        .alias("earlier")
    )
    salted = later.withColumn(
        "_salt", pmod(F.hash(*later.columns), lit(num_salts))
    ).alias("later")
    keys_match = all_of(
        col(f"later.{key}") == col(f"earlier.{key}") for key in [*keys, "_salt"]
    )
    added_cols = [name for name in earlier.columns if name not in keys]
    pairs = salted.join(
        replicated, keys_match & (col(earlier_time_col) <= col(later_time_col)), "left"
    ).select(
        *[f"later.{name}" for name in later.columns],
        *added_cols,
        coalesce(COPIES_COLUMN, lit(1)).alias(COPIES_COLUMN),
    )
    return explode_copies(pairs).select(*later.columns, *added_cols)


def join_patterns(
    df: DataFrame, patterns: DataFrame, on: dict[str, str], condition: Column
) -> DataFrame:
    """Inner-join rows to matching patterns and filter by ``condition``. A null in a pattern is a wildcard.

    ``on`` maps columns of ``df`` to columns of ``patterns``. Each row is exploded into one join key per
    combination of those columns masked with null, which turns the wildcard match into an equi-join.
    """

    def build_join_key(mask: int) -> Column:
        exact_cols = [name for position, name in enumerate(on) if mask >> position & 1]
        values = [
            col(name) if name in exact_cols else lit(None).cast("string") for name in on
        ]
        return when(all_not_null(*exact_cols), array(*values))

    exploded = df.withColumn(
        "_pattern",
        explode(array(*[build_join_key(mask) for mask in range(1 << len(on))])),
    )
    keyed_patterns = patterns.withColumn("_pattern", array(*on.values())).drop(
        *on.values()
    )
    return (
        exploded.join(broadcast_if_small(keyed_patterns), "_pattern")
        .filter(condition)
        .drop("_pattern")
    )
