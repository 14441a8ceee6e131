"""Bucket exposure periods and resource change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    unix_micros,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_of, nulls_last_key, all_not_null
from auditsift.functions.times import seconds_between
from auditsift.operators.frames import complete_in
from auditsift.operators.intervals import find_open_periods
from auditsift.sources.tables import load_events

# The four S3 Block Public Access settings, and the API calls that change bucket permissions.
PUBLIC_ACCESS_BLOCK_FLAGS = (
    "BlockPublicAcls",
    "IgnorePublicAcls",
    "BlockPublicPolicy",
    "RestrictPublicBuckets",
)
ACCESS_CALLS = ("PutBucketPolicy", "DeleteBucketPolicy", "PutBucketAcl")

_PUT_BLOCK = "PutBucketPublicAccessBlock"
_DELETE_BLOCK = "DeleteBucketPublicAccessBlock"


def build_exposure_periods(events: DataFrame) -> DataFrame:
    """Return the periods when a bucket's Block Public Access wasn't fully enabled, with access change counts."""
    is_fully_blocked = all_of(
        fields.request("PublicAccessBlockConfiguration", flag).eqNullSafe("true")
        for flag in PUBLIC_ACCESS_BLOCK_FLAGS
    )
    is_relevant_call = filters.calls_to(
        "s3", _PUT_BLOCK, _DELETE_BLOCK, "DeleteBucket", *ACCESS_CALLS
    )
    calls = (
        events.filter(is_relevant_call & filters.successful())
        .select(
            "account",
            fields.request("bucketName").alias("bucket_name"),
            fields.event_time(),
            "eventName",
            (
                filters.named("DeleteBucket")
                | (filters.named(_PUT_BLOCK) & is_fully_blocked)
            ).alias("closes"),
        )
        .withColumn("opens", filters.named(_PUT_BLOCK, _DELETE_BLOCK) & ~col("closes"))
        .transform(complete_in, "bucket_name", "event_time")
    )
    return find_open_periods(
        calls, ["account", "bucket_name"], "event_time", "opens", "closes"
    ).select(
        "account",
        "bucket_name",
        col("opened").alias("opened_time"),
        col("closed").alias("closed_time"),
        seconds_between("opened", "closed").alias("exposed_seconds"),
        col("rows_inside").alias("access_changes"),
    )


def summarise_resource_changes(events: DataFrame) -> DataFrame:
    """Aggregate successful write calls per resource: change count, distinct principals and latest change."""
    changes = (
        events.filter(
            filters.changing() & filters.successful() & all_not_null("resources")
        )
        .select(
            "account",
            col("resources.arn").alias("arns"),
            fields.event_time(),
            fields.api(),
            fields.principal(),
        )
        .transform(complete_in, "event_time")
    )
    resource_changes = changes.withColumns(
        {
            "resource_arn": explode(array_distinct("arns")),
            "age": -unix_micros("event_time"),
        }
    ).filter(all_not_null("resource_arn"))
    latest_change = F.min(nulls_last_key("age", "api", "principal"))
    return resource_changes.groupBy("account", "resource_arn").agg(
        count("*").alias("change_count"),
        count_distinct("principal").alias("principals"),
        F.min("event_time").alias("first_change"),
        F.max("event_time").alias("last_change"),
        latest_change["api"].alias("last_api"),
        latest_change["principal"].alias("last_principal"),
    )


def bucket_exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bucket's periods without full Block Public Access and count the access changes in them."""
    return build_exposure_periods(load_events(spark, data_dir))


def resource_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the changes to every resource named in the event table."""
    return summarise_resource_changes(load_events(spark, data_dir))
