"""Spark session configuration for auditsift jobs."""

from pyspark.sql import SparkSession

# Each caller's session windows are merged in one task. Pre-merging locally shuffles sessions instead of raw calls.
MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

SETTINGS = {
    MERGE_SESSIONS_LOCALLY: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worth an extra downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log files are a few kilobytes each; the default open cost would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(local_cores: int | None = None) -> SparkSession.Builder:
    """Return a session builder for a cluster, or for local mode when ``local_cores`` is given."""
    builder = SparkSession.builder.appName("auditsift").config(map=SETTINGS)
    if local_cores is None:
        # Use RocksDB because days of streaming state don't fit in the executor heap.
        return builder.config(
            "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE
        )
    return builder.master(f"local[{local_cores}]").config(
        map={
            "spark.sql.shuffle.partitions": local_cores,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": local_cores,
            "spark.ui.showConsoleProgress": "false",
            # The Spark UI is disabled, so minimize the plan rendering and job history kept for it.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": 10,
            "spark.ui.retainedJobs": 50,
            "spark.ui.retainedStages": 50,
        }
    )
