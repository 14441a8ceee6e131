"""Heavy hitter detection: caller/API pairs that account for a large share of log volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
)

from auditsift.functions import fields
from auditsift.functions.columns import all_not_null
from auditsift.sources.tables import load_events

_CALLER_API_SCHEMA = "account string, principal string, api string"
_MERGE_GROUPS = 256


def find_heavy_hitters(events: DataFrame, k: int = 500) -> DataFrame:
    """Return every caller/API pair with at least ``1/k`` of all calls, and none with less than half that share.

    Each task builds a frequent-items sketch, so the long tail of infrequent pairs is never shuffled.
    Sketches are sized to keep the error below a tenth of the threshold, and are merged in two stages
    so that no single task has to read them all.
    """
    max_items_tracked = lit(k * 32)
    calls = events.filter(
        all_not_null(fields.principal(), "eventSource", "eventName")
    ).select(
        to_json(struct("account", fields.principal(), fields.api())).alias(
            "combination"
        )
    )
    partial_df = (
        calls.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", "combination", max_items_tracked
            ).alias("sketch"),
            count("combination").alias("total_calls"),
        )
    )
    # Group by a constant: without a grouping key, the merge fails if any task has no sketch.
    merged_df = partial_df.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total_calls").alias("total_calls"),
    )
    top_df = merged_df.select(
        inline(call_function("approx_top_k_estimate", "sketch", lit(k * 2))),
        "total_calls",
    )
    return (
        top_df.filter(
            all_not_null("item") & (col("count") * k >= col("total_calls") * 0.75)
        )
        .withColumn("item", from_json("item", _CALLER_API_SCHEMA))
        .select("item.*", col("count").alias("approx_calls"), "total_calls")
    )


def approx_noisy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caller/API pairs that each account for at least 0.2% of the event table."""
    return find_heavy_hitters(load_events(spark, data_dir))
