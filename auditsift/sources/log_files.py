"""Read delivered gzip log files directly from storage, without maintaining a catalog.

Listing and reading both run in executor tasks. Spark's built-in file source would hold the entire bucket
listing in one process, skip names that begin with ``_`` or ``.``, and fail on names containing a colon.
"""

import gzip
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from auditsift.operators.frames import create_literal_df
from auditsift.sources.decode import select_all_events, decode
from auditsift.sources.layout import TOP_FOLDER, LogScope, is_log_file_key
from auditsift.task_files import resolve_filesystem, read_file
from auditsift.workspace import checkpoint, qualify_path

_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_micros bigint"
_ENTRIES_PER_BATCH = 4096
_FILES_PER_FETCH = 64
# Directory levels traversed by each listing step: to the accounts, to their day directories, and to the files.
_LEVELS_PER_STEP = (1, 5, 1)
_FILE_DEPTH = sum(_LEVELS_PER_STEP)


def list_files(
    spark: SparkSession, root: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Eagerly list the log files under ``root`` as ``object_key``, ``size_bytes`` and ``modified_at``.

    Directories outside ``scope`` are pruned, and missing directories are ignored.
    """
    list_descendants = partial(_list_descendants, qualify_path(spark, root), scope)
    entries = create_literal_df(spark, [(TOP_FOLDER,)], "object_key string")
    for step, levels in enumerate(_LEVELS_PER_STEP):
        partitioned = (
            entries.repartition(spark.sparkContext.defaultParallelism, "object_key")
            if step
            else entries
        )
        entries = partitioned.mapInArrow(
            partial(list_descendants, levels), _LISTING_SCHEMA
        )
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return checkpoint(
        entries.filter(is_log_file_key()).select(
            "object_key", "size_bytes", modified_at
        )
    )


def read_listed_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the log files in a batch or streaming listing as ``object_key``, ``delivered_at`` and ``body``.

    A missing or corrupt file gets a null body, which routes it to quarantine.
    """
    spark = listing.sparkSession
    entries = listing.filter(is_log_file_key()).select(
        "object_key", col("modified_at").alias("delivered_at")
    )
    partitioned = entries.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "object_key"
    )
    return partitioned.mapInArrow(
        partial(_fetch_files, qualify_path(spark, root)),
        "object_key string, delivered_at timestamp, body string",
    )


def read_files(
    spark: SparkSession, root: str, scope: LogScope = LogScope()
) -> DataFrame:
    """List and read the log files under ``root``."""
    return read_listed_files(list_files(spark, root, scope), root)


def read_events(
    spark: SparkSession, root: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Read the log files under ``root`` and decode them into event table rows."""
    return select_all_events(decode(read_files(spark, root, scope)))


def _list_descendants(
    root: str, scope: LogScope, levels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)

    def walk(parent: str, remaining_levels: int) -> Iterator[tuple[str, int, int]]:
        for entry in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{parent}", allow_not_found=True)
        ):
            key = f"{parent}/{entry.base_name}"
            if entry.is_file != (key.count("/") == _FILE_DEPTH) or not scope.reaches(
                key
            ):
                continue
            if remaining_levels > 1:
                yield from walk(key, remaining_levels - 1)
            else:
                yield key, entry.size or 0, (entry.mtime_ns or 0) // 1000

    entries = (
        entry
        for batch in batches
        for key in batch["object_key"].to_pylist()
        for entry in walk(key, levels)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))),
            names=["object_key", "size_bytes", "modified_micros"],
        )


def _fetch_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for offset in range(0, batch.num_rows, _FILES_PER_FETCH):
            entries = batch.slice(offset, _FILES_PER_FETCH)
            bodies = [
                _decompress(read_file(filesystem, f"{base_path}/{key}"))
                for key in entries["object_key"].to_pylist()
            ]
            yield entries.append_column("body", pa.array(bodies, pa.string()))


def _decompress(compressed: bytes | None) -> str | None:
    try:
        return (
            None
            if compressed is None
            else gzip.decompress(compressed).decode("utf-8", errors="replace")
        )
    except (OSError, EOFError, zlib.error):
        return None
