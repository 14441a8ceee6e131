"""Quarantine malformed files and records so that they neither break threat-hunting queries nor get lost."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from auditsift.sinks.tables import DailyTable
from auditsift.sources.decode import select_valid_events, decode, select_rejects
from auditsift.sources.tables import load_deliveries
from auditsift.workspace import checkpoint_with_metrics, scratch_folder


class ValidationResult(NamedTuple):
    """The valid events and quarantine table for a batch of log files, and the partition dates they cover."""

    events: DataFrame
    quarantine: DailyTable
    days: list[str]
    days_with_events: list[str]


def validate_log_files(files_df: DataFrame, quarantine_path: str) -> ValidationResult:
    """Decode log files once, write rejects to the quarantine table and return the valid events.

    The rejection reasons are ``unreadable_file``, ``not_object``, ``bad_identity`` and ``bad_time``.
    Revalidating a day overwrites its quarantine partition.
    """
    decoded_df, metrics = checkpoint_with_metrics(
        decode(files_df),
        days=collect_set("dt"),
        days_with_events=collect_set(when(col("reason").isNull(), col("dt"))),
    )
    rejects_df = select_rejects(decoded_df)
    quarantine_table = DailyTable(
        quarantine_path, rejects_df.schema, sorted_by=("source_file", "record_index")
    )
    quarantine_table.replace_days(rejects_df, metrics["days"])
    return ValidationResult(
        select_valid_events(decoded_df),
        quarantine_table,
        sorted(metrics["days"]),
        sorted(metrics["days_with_events"]),
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending deliveries and return the quarantined files and records."""
    quarantined_df = validate_log_files(
        load_deliveries(spark, data_dir), scratch_folder(spark, "quarantine")
    ).quarantine.read(spark)
    return quarantined_df.select(
        col("source_file").alias("object_key"), "record_index", "reason"
    )
