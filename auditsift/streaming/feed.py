"""Shared streaming utilities: the event source, watermarking, sinks and available-now execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from auditsift.functions import fields
from auditsift.functions.columns import ColumnOrName, all_not_null
from auditsift.functions.times import DAY, shift_timestamp
from auditsift.schema import EVENT_SCHEMA
from auditsift.session import MERGE_SESSIONS_LOCALLY
from auditsift.sinks.tables import DailyTable

# Nearly all events arrive within twenty minutes, and late events within two days.
DEFAULT_LATENESS_SECONDS = 3 * DAY

# A watermark delay longer than the range of four-digit years, for runs that must not drop late events.
UNBOUNDED_LATENESS_SECONDS = 20_000 * 366 * DAY

BYTES_PER_BATCH = 64 << 30

# Spark's initial watermark treats timestamps up to the Unix epoch as late. The ``clock`` column is event time
# plus this offset, which moves every four-digit year past the epoch.
CLOCK_OFFSET_SECONDS = 2_000 * 366 * DAY


def stream_events(
    spark: SparkSession, path: str, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Stream events from a Parquet directory. ``bytes_per_batch=None`` reads all new files in one micro-batch.

    A partitioned directory, such as the ingest job's event table, must contain a file before the query starts.
    """
    read_options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return spark.readStream.schema(EVENT_SCHEMA).options(**read_options).parquet(path)


def watermark_events(
    stream: DataFrame,
    condition: Column,
    columns: Sequence[ColumnOrName],
    lateness_seconds: int,
) -> DataFrame:
    """Select ``columns``, ``event_time`` and a watermarked ``clock`` for timestamped events matching ``condition``.

    Stateful operators drop rows more than ``lateness_seconds`` behind the latest event and evict older
    state. All events advance the watermark, matching or not; otherwise it would stall in a query that
    filters for rare events. Heartbeats, which are rows with only a delivery time, also advance it.

    An event dated far beyond its delivery would make all other events late, so its delivery time drives the
    watermark instead. Windows always use event time, so its window stays open until the watermark catches up.
    """
    is_heartbeat = col("account").isNull()
    is_future_dated = col("event_time") > shift_timestamp(
        "delivered_at", lateness_seconds // 2
    )
    trusted_time = when(is_heartbeat | is_future_dated, col("delivered_at")).otherwise(
        col("event_time")
    )
    watermark_time = coalesce(
        shift_timestamp(trusted_time, CLOCK_OFFSET_SECONDS), timestamp_seconds(lit(0))
    )
    matched_event = when(
        condition & all_not_null("event_time"), struct("event_time", *columns)
    )
    watermarked = (
        stream.withColumn("event_time", fields.event_time())
        .select(watermark_time.alias("progress"), matched_event.alias("kept"))
        .withWatermark("progress", f"{lateness_seconds} seconds")
    )
    # Stateful operators apply the watermark to whichever column carries the watermark metadata.
    clock = shift_timestamp("event_time", CLOCK_OFFSET_SECONDS).alias(
        "clock", metadata=watermarked.schema["progress"].metadata
    )
    # Drop non-matching rows with a generator, because Spark would push a filter down below the watermark.
    return watermarked.select(inline(when(all_not_null("kept"), array("kept")))).select(
        clock, "*"
    )


def append_to_table(
    stream: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet table exactly once, even across restarts."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def batch_table(path: str, schema: StructType, *partition_columns: str) -> DailyTable:
    """Define a table with ``batch`` as its last partition column, so a replayed batch overwrites its own output."""
    return DailyTable(
        path,
        StructType([*schema, StructField("batch", StringType())]),
        (*partition_columns, "batch"),
    )


def store_batch(table: DailyTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to a ``batch_table``."""
    table.replace_folders(batch_df.withColumn("batch", lit(str(batch_id))))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop.

    The number of ``state_partitions`` is fixed on the query's first run and defaults to one per core.
    """
    conf_overrides = {
        "spark.sql.shuffle.partitions": state_partitions
        or spark.sparkContext.defaultParallelism,
        MERGE_SESSIONS_LOCALLY: "true",
    }
    # A query copies the session config when it starts, so the original values can be restored immediately.
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    query.awaitTermination()
