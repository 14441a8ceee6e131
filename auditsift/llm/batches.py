"""Helpers for applying Python functions to Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]

_SLICE_BYTES = 4 << 20
_ROWS_PER_BATCH = 256


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the plain columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` receives a partition's rows in order and yields rows."""

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *[
                        values.to_pylist()
                        for values in batch.slice(start, _ROWS_PER_BATCH).columns
                    ]
                )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        results = iter(func(iter_rows(batches)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield [list(values) for values in zip(*chunk)]

    return map_batches(df, process_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs: Any
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily evaluates ``factory(*inputs)`` once per Python worker.

    The inputs are broadcast, so they must be plain data of a known size. The result stays cached for as
    long as the worker holds that broadcast, which is until it moves on to another job.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["inputs"])
        return cache["built"]

    return get_or_build


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each smaller than ``max_bytes`` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(
    batches: Batches, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
