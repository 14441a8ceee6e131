"""Data profiling for audit records: quality metrics, identity field coverage and request fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null
from auditsift.functions.payloads import is_json, json_members, json_type
from auditsift.functions.times import format_folder_day, utc_date
from auditsift.sources.tables import load_events

# Maps each label used in the `shape` column to its field path under `userIdentity`.
IDENTITY_LEAF_FIELDS = {
    "principalId": "principalId",
    "arn": "arn",
    "accountId": "accountId",
    "invokedBy": "invokedBy",
    "accessKeyId": "accessKeyId",
    "userName": "userName",
    "mfaAuthenticated": "sessionContext.attributes.mfaAuthenticated",
    "issuerArn": "sessionContext.sessionIssuer.arn",
}


def count_defects(events: DataFrame) -> DataFrame:
    """Count data quality issues that cause hunts to silently miss or double-count events, per day and region."""
    request_params = col("requestParameters")
    flagged_df = events.select(
        "dt",
        "region",
        "eventId",
        fields.event_time(),
        "delivered_at",
        "userIdentity.type",
        "readOnly",
        (request_params.isNotNull() & ~is_json(request_params)).alias("broken"),
    )
    event_time = col("event_time")
    total_count = count("*")
    return flagged_df.groupBy("dt", "region").agg(
        total_count.alias("event_count"),
        (total_count - count("eventId")).alias("no_event_id"),
        (count("eventId") - count_distinct("eventId")).alias("repeated_ids"),
        (total_count - count(event_time)).alias("bad_time"),
        count_if(format_folder_day(utc_date(event_time)) != col("dt")).alias(
            "other_day"
        ),
        count_if(event_time > col("delivered_at")).alias("ahead_of_delivery"),
        (total_count - count("type")).alias("no_identity_type"),
        (total_count - count_if(filters.read_only() | filters.changing())).alias(
            "odd_read_only"
        ),
        count_if("broken").alias("broken_request"),
    )


def profile_identity_fields(events: DataFrame) -> DataFrame:
    """Count events and actor filter matches by identity type, event type and populated identity fields."""
    populated_fields = concat_ws(
        ",",
        *[
            when(col(f"userIdentity.{path}").isNotNull(), name)
            for name, path in IDENTITY_LEAF_FIELDS.items()
        ],
    )
    group_cols = [
        col("userIdentity.type").alias("identity_type"),
        "eventType",
        populated_fields.alias("shape"),
    ]
    return events.groupBy(*group_cols).agg(
        count("*").alias("event_count"),
        count_if(filters.direct()).alias("direct_count"),
        count_if(filters.strictly_direct()).alias("strictly_direct_count"),
        count_distinct(fields.service()).alias("services"),
    )


def profile_request_fields(events: DataFrame) -> DataFrame:
    """Profile each API's top-level request fields by JSON type. A field with type drift has multiple rows."""
    requests = events.filter(
        all_not_null("eventSource", "eventName", "requestParameters")
    )
    entries = explode(json_members("requestParameters")).alias("member_name", "value")
    return (
        requests.select(fields.api(), "dt", entries)
        .groupBy("api", "member_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("calls"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid timestamps, duplicate IDs and other issues that cause hunts to miss or double-count events."""
    return count_defects(load_events(spark, data_dir))


def identity_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which identity fields are populated, to check coverage before a hunt relies on one."""
    return profile_identity_fields(load_events(spark, data_dir))


def payload_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog each API's request fields and types, for writing hunts and detecting schema drift."""
    return profile_request_fields(load_events(spark, data_dir))
