"""Replay stored events through a streaming job to backtest its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from auditsift.operators.frames import union_all
from auditsift.schema import EVENT_SCHEMA
from auditsift.streaming.feed import (
    UNBOUNDED_LATENESS_SECONDS,
    append_to_table,
    run_available_now,
    stream_events,
)
from auditsift.workspace import scratch_folder, temporary_folder


def replay(
    events: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay stored events through a streaming query in delivery order, restarting the query for each batch.

    A far-future heartbeat marks the end of the input and advances the watermark past all open windows.
    """
    spark = events.sparkSession
    delivered_at = col("delivered_at")
    percentiles = [i / num_batches for i in range(num_batches)]
    batch_start_micros = events.agg(
        percentile_approx(unix_micros(delivered_at), percentiles, 100)
    ).first()[0]
    boundaries = [
        timestamp_micros(lit(micros)) for micros in (batch_start_micros or [])[1:]
    ]
    heartbeat = spark.range(1, numPartitions=1).select(
        timestamp_seconds(lit(2 * UNBOUNDED_LATENESS_SECONDS)).alias("delivered_at")
    )

    with temporary_folder(spark, "inbox") as input_dir:
        # Read each write as one micro-batch, or the heartbeat could be processed before the events written with it.
        writer = build_writer(stream_events(spark, input_dir, bytes_per_batch=None))

        def replay_batch(batch_df: DataFrame) -> None:
            batch_df.write.parquet(input_dir, "append")
            run_available_now(spark, writer)

        remaining = events
        for boundary in boundaries:
            replay_batch(remaining.filter(delivered_at < boundary))
            remaining = events.filter(delivered_at >= boundary)
        replay_batch(union_all([remaining, heartbeat]))


def replay_to_table(
    events: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay events through a streaming transformation and return its output table."""
    spark = events.sparkSession
    scratch_dir = scratch_folder(spark, "stream")
    replay(
        events,
        lambda stream: append_to_table(
            transform(stream), f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
        ),
    )
    return spark.read.schema(
        transform(spark.createDataFrame([], EVENT_SCHEMA)).schema
    ).parquet(f"{scratch_dir}/table")
