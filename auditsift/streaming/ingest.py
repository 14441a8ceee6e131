"""Streaming ingestion of log files into the event table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from auditsift.functions import fields
from auditsift.functions.columns import first_match
from auditsift.schema import EVENT_SCHEMA, RECORD_SCHEMA, REJECT_SCHEMA
from auditsift.sinks.archive import write_archive
from auditsift.sinks.tables import DailyTable
from auditsift.sources.decode import select_valid_events, decode, select_rejects
from auditsift.sources.layout import LogScope
from auditsift.sources.log_files import list_files, read_listed_files
from auditsift.sources.tables import SCHEMAS, load_deliveries
from auditsift.streaming.feed import (
    UNBOUNDED_LATENESS_SECONDS,
    DEFAULT_LATENESS_SECONDS,
    batch_table,
    run_available_now,
    store_batch,
)
from auditsift.workspace import make_folder, scratch_folder, temporary_folder

FILES_PER_BATCH = 100_000


@dataclass(frozen=True)
class Ingest:
    """A streaming ingestion job that stores its inbox, event table, quarantine and checkpoint under ``root``.

    New log files are registered in the inbox, a Parquet manifest table. The stream reads that table and its
    tasks open the log files, so it tracks one manifest file per batch and never lists the bucket itself.

    Deduplication state is retained for ``lateness_seconds`` after an event is first loaded. Watermarking on load
    time means old data, including restored files, is never dropped as late, and bad timestamps can't affect other events.
    """

    root: str
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS
    files_per_batch: int = FILES_PER_BATCH

    @property
    def events(self) -> DailyTable:
        """The deduplicated event table, with one row per event."""
        return batch_table(f"{self.root}/events", EVENT_SCHEMA, "dt", "region")

    @property
    def quarantine(self) -> DailyTable:
        """The table of unreadable files and of records missing the ID or timestamp needed for deduplication."""
        return batch_table(f"{self.root}/quarantine", REJECT_SCHEMA, "dt")

    def load(
        self, spark: SparkSession, log_root: str, scope: LogScope = LogScope()
    ) -> None:
        """Discover new log files in ``scope`` and run the stream until they are ingested."""
        self.announce(list_files(spark, log_root, scope))
        run_available_now(spark, self.writer(spark, log_root))

    def announce(self, listing: DataFrame) -> None:
        """Register the listed files in the inbox, skipping any that are already registered."""
        make_folder(listing.sparkSession, self._inbox)
        registered_files = listing.sparkSession.read.schema(
            SCHEMAS["log_listing"]
        ).parquet(self._inbox)
        new_files = (
            listing.select(*registered_files.columns)
            .join(registered_files, "object_key", "left_anti")
            .hint("rebalance")
        )
        new_files.write.option("maxRecordsPerFile", self.files_per_batch).parquet(
            self._inbox, "append"
        )

    def writer(self, spark: SparkSession, log_root: str) -> DataStreamWriter:
        """Build the writer that ingests the files in the inbox, decoding each once for both output tables."""
        inbox = (
            spark.readStream.schema(SCHEMAS["log_listing"])
            .option("maxFilesPerTrigger", 1)
            .parquet(self._inbox)
        )
        files = read_listed_files(inbox, log_root)
        reject_reason = first_match(
            [
                (~col("is_object"), col("reason")),
                (col("event_time").isNull(), "bad_time"),
                (col("eventId").isNull(), "no_event_id"),
            ]
        )
        is_rejected = col("reason").isNotNull()
        record_json = to_json(struct(*RECORD_SCHEMA.names))
        records = (
            decode(files)
            .withColumn("event_time", fields.event_time())
            .withColumn("reason", reject_reason)
            .withColumns(
                {
                    "content": when(
                        is_rejected,
                        coalesce("content", when(col("is_object"), record_json)),
                    ),
                    # Key rejected records by source file and record index so they aren't dropped as duplicates.
                    "place": when(is_rejected, struct("source_file", "record_index")),
                    "loaded_at": current_timestamp(),
                }
            )
        )
        watermarked = records.withWatermark(
            "loaded_at", f"{self.lateness_seconds} seconds"
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(
            ["account", "eventId", "event_time", "eventName", "place"]
        )
        return deduplicated.writeStream.foreachBatch(self._store).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )

    @property
    def _inbox(self) -> str:
        return f"{self.root}/inbox"

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for table, df in (
                (self.events, select_valid_events(batch_df)),
                (self.quarantine, select_rejects(batch_df)),
            ):
                # Spark doesn't rebalance stateful streams. Repartition, or every task would write to every table partition.
                store_batch(
                    table,
                    df.repartitionByRange("dt", "region", "source_file"),
                    batch_id,
                )
        finally:
            batch_df.unpersist()


def stream_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest the pending deliveries as a stream of gzip files and return the stored events."""
    with temporary_folder(spark, "deliveries") as log_root:
        file_count = write_archive(load_deliveries(spark, data_dir), log_root)
        job = Ingest(
            scratch_folder(spark, "ingest"),
            UNBOUNDED_LATENESS_SECONDS,
            min(FILES_PER_BATCH, file_count // num_batches + 1),
        )
        job.load(spark, log_root)
    return job.events.read(spark).select(
        "account", "eventId", fields.event_time(), "eventName", "source_file"
    )
