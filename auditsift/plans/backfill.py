"""Resumable backfill that runs hunts over the full history, in batches, into one findings table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, max_by

from auditsift.hunts.base import FINDING_SCHEMA, Hunt
from auditsift.hunts.pack import DEFAULT_HUNTS, get_findings
from auditsift.operators.frames import create_literal_df
from auditsift.sinks.tables import DailyTable
from auditsift.sources.days import list_partition_days
from auditsift.sources.tables import load_events
from auditsift.workspace import exists, scratch_folder

_PROGRESS_SCHEMA = "dt string, complete boolean"


@dataclass(frozen=True)
class FindingsStore:
    """A findings table partitioned by day, with a progress log of completed days."""

    root: str

    @property
    def findings(self) -> DailyTable:
        """The findings table."""
        return DailyTable(
            f"{self.root}/findings", FINDING_SCHEMA, sorted_by=("hunt", "severity")
        )

    def complete_days(self, spark: SparkSession) -> set[str]:
        """Return the days whose latest progress entry marks their findings as fully written."""
        if not exists(spark, f"{self.root}/progress"):
            return set()
        entries = spark.read.schema(f"{_PROGRESS_SCHEMA}, logged_at timestamp").parquet(
            f"{self.root}/progress"
        )
        latest = entries.groupBy("dt").agg(
            max_by("complete", "logged_at").alias("complete")
        )
        return {row.dt for row in latest.filter("complete").collect()}

    def log(self, spark: SparkSession, days: Collection[str], complete: bool) -> None:
        """Append a progress entry for each day in ``days``."""
        entries = create_literal_df(
            spark, [(dt, complete) for dt in days], _PROGRESS_SCHEMA
        )
        entries.withColumn("logged_at", current_timestamp()).write.parquet(
            f"{self.root}/progress", "append"
        )


def backfill(
    events: DataFrame,
    store: FindingsStore,
    hunts: Sequence[Hunt] = DEFAULT_HUNTS,
    redo: Collection[str] = (),
    days_per_step: int = 20,
) -> list[str]:
    """Write findings for all incomplete days and the days in ``redo``, and return the days processed.

    A day is marked complete only after its findings are written, and reprocessing it overwrites its
    partition. A run can therefore be interrupted at any point, and the next repeats at most one batch.
    """
    spark = events.sparkSession
    if redo:
        store.log(spark, redo, complete=False)
    pending_days = sorted(
        {*list_partition_days(events), *redo} - store.complete_days(spark)
    )
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        store.findings.replace_days(
            get_findings(events.filter(col("dt").isin(batch_days)), hunts), batch_days
        )
        store.log(spark, batch_days, complete=True)
    return pending_days


def backfill_hunt_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the default hunts for every account and day into a new store, and return the stored findings."""
    store = FindingsStore(scratch_folder(spark, "backfill"))
    backfill(load_events(spark, data_dir), store)
    return store.findings.read(spark)
