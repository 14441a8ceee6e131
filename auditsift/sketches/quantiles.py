"""Approximate quantiles of read activity and delivery lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from auditsift.functions import fields
from auditsift.functions.columns import all_not_null
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.sources.tables import load_events, load_table
from auditsift.triage.cases import with_environment

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2_000


def _percentiles(col_name: str, pcts: Sequence[int]) -> Column:
    return percentile_approx(col_name, [pct / 100 for pct in pcts], ACCURACY)


def estimate_burst_quantiles(
    events: DataFrame,
    accounts: DataFrame,
    pcts: Sequence[int] = (50, 90, 99),
    hunt: DiscoveryBurst = DiscoveryBurst(),
) -> DataFrame:
    """Estimate percentiles of call count and distinct API count per discovery bucket, by environment."""
    metrics = ["call_count", "distinct_apis"]
    buckets = (
        hunt.buckets(events)
        .filter(all_not_null("bucket_start"))
        .select("account", *metrics)
    )
    summaries = (
        with_environment(buckets, accounts)
        .groupBy("environment")
        .agg(
            count("*").alias("bucket_count"),
            *[
                map_from_arrays(lit(list(pcts)), _percentiles(metric, pcts)).alias(
                    metric
                )
                for metric in metrics
            ],
        )
    )
    return (
        summaries.unpivot(
            ["environment", "bucket_count"], metrics, "metric", "estimates"
        )
        .select("*", explode("estimates").alias("pct", "approx_value"))
        .select("environment", "metric", "pct", "bucket_count", "approx_value")
    )


def estimate_lag_quantiles(
    events: DataFrame, pcts: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of delivery lag per region and day."""
    estimates = _percentiles("lag", pcts)
    return (
        events.select("region", "dt", fields.delivery_lag())
        .groupBy("region", "dt")
        .agg(
            count("lag").alias("event_count"),
            *[
                estimates[index].alias(f"p{pct}_lag_s")
                for index, pct in enumerate(pcts)
            ],
            F.max("lag").alias("max_lag_s"),
        )
        .filter(col("event_count") > 0)
    )


def approx_burst_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline five-minute read activity for tuning discovery thresholds."""
    return estimate_burst_quantiles(
        load_events(spark, data_dir), load_table(spark, data_dir, "org_accounts")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail delivery lag to determine how long hunts and streams should wait for late data."""
    return estimate_lag_quantiles(load_events(spark, data_dir))
