"""Checkpoint and scratch storage that survives executor loss.

All data is stored under the shared directory configured by ``spark.checkpoint.dir``. Scratch
directories are created inside a per-run directory, which is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER = f"auditsift-{uuid.uuid4().hex}"


class CheckpointResult(NamedTuple):
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]


def shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. A checkpoint directory must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = _delete_on_exit(spark, tempfile.mkdtemp(prefix="auditsift-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage, for files that back a returned DataFrame."""
    run_dir = _delete_on_exit(spark, f"{shared_root(spark)}/{_RUN_FOLDER}")
    return f"{run_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a unique directory, in shared storage by default, and delete it when the context exits."""
    temp_dir = (
        qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        if parent
        else scratch_folder(spark, label)
    )
    filesystem, path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse and truncate the lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> CheckpointResult:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return CheckpointResult(checkpoint(observed_df), observation.get)


def save(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table under ``folder`` (default: scratch storage) and read it back.

    Unlike a checkpoint, Parquet is compressed and supports column pruning. It also has accurate size
    statistics, whereas a checkpoint inherits an estimate that is squared by every self-join.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> CheckpointResult:
    """Write ``rows`` with ``save`` and compute global aggregates in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return CheckpointResult(save(observed_df, folder), observation.get)


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named global aggregates to be computed by the next action on the returned DataFrame.

    Do not add a downstream shuffle: if it is empty, Spark prunes it along with the observation.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[value.alias(name) for name, value in metrics.items()]
        ),
        observation,
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path that resolves identically on every node."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    filesystem, path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(path.getParent())
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}.")


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    filesystem, path = _resolve_hadoop_path(spark, temp_location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())
    move_file(spark, temp_location, location)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def _delete_on_exit(spark: SparkSession, new_dir: str) -> str:
    filesystem, path = _resolve_hadoop_path(spark, new_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
