"""Restore log files from a table of file contents."""

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from auditsift.sources.layout import is_log_file_key
from auditsift.sources.tables import load_deliveries
from auditsift.task_files import resolve_filesystem, write_file
from auditsift.workspace import make_folder, qualify_path, scratch_folder


def write_archive(files: DataFrame, root: str) -> int:
    """Gzip each ``body`` with a valid log file key to ``root/object_key`` and return the file count.

    Each file's modification time is set to its ``delivered_at`` if the filesystem supports it.
    """
    root_uri = qualify_path(files.sparkSession, root)
    make_folder(files.sparkSession, root_uri)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_dir = resolve_filesystem(root_uri)
        for batch in batches:
            for key, body, mtime_micros in zip(*batch.columns):
                compressed = gzip.compress(body.as_buffer(), compresslevel=1)
                write_file(
                    filesystem,
                    f"{root_dir}/{key.as_py()}",
                    [compressed],
                    mtime_micros.as_py() * 1000,
                )
            yield pa.record_batch({"files": [batch.num_rows]})

    log_files = files.filter(is_log_file_key()).select(
        "object_key", "body", unix_micros("delivered_at")
    )
    return (
        log_files.mapInArrow(write_batches, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``log_files`` table into a new scratch directory and return its path."""
    root = scratch_folder(spark, "deliveries")
    write_archive(load_deliveries(spark, data_dir), root)
    return root
