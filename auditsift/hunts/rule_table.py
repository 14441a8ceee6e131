"""Table-driven hunts: first-match rules that analysts can add without code changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    rank,
    sha2,
    spark_partition_id,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.payloads import json_member_scalar
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.operators.joins import join_patterns
from auditsift.sources.tables import load_events, load_table

# Maps each event column that a rule can match on to the corresponding rule column.
_RULE_MATCH_COLUMNS = {
    "event_service": "service",
    "eventName": "event_name",
    "errorCode": "error_code",
}
_OUTPUT_COLUMNS = (
    *SCOPE_COLUMNS,
    "hunt",
    "rule_id",
    "technique",
    "eventId",
    "event_time",
    "eventName",
    "principal",
    "sourceIPAddress",
    "assessment",
)


def apply_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per direct event and hunt with a matching enabled rule.

    A rule can match on service, event name, error code and a substring of a request field;
    null acts as a wildcard. Within a hunt, the lowest priority value wins, then the lowest rule ID.
    """
    calls = events.filter(filters.direct()).select(
        *SCOPE_COLUMNS,
        "eventId",
        "eventTime",
        "eventName",
        fields.principal(),
        "sourceIPAddress",
        fields.service().alias("event_service"),
        "errorCode",
        col("requestParameters").alias("request"),
        spark_partition_id().alias("_task"),
    )
    request = col("request")
    request_field = col("request_field")
    # Cheap prefilter before parsing: JSON without escapes can only contain a field whose name appears verbatim.
    may_contain_field = request.contains(request_field) | request.contains("\\")
    field_matches = when(
        may_contain_field,
        json_member_scalar(request, request_field).contains(
            coalesce("needle", lit(""))
        ),
    )
    matches = join_patterns(
        calls,
        rules.filter(col("enabled")),
        _RULE_MATCH_COLUMNS,
        request_field.isNull() | field_matches,
    )

    # Duplicate events match the same rules, so they tie at rank 1 and are all retained. Duplicates from
    # different input partitions are ranked separately.
    priority_window = Window.partitionBy(*calls.columns, "hunt").orderBy(
        asc_nulls_last("priority"), "rule_id"
    )
    return (
        matches.withColumn("request", sha2(request, 256))
        .withColumn("_place", rank().over(priority_window))
        .filter(col("_place") == 1)
        .withColumn("event_time", fields.event_time())
        .select(*_OUTPUT_COLUMNS)
    )


def hunt_from_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hunts defined in the ``hunt_rules`` table across all accounts and days."""
    return apply_rules(
        load_events(spark, data_dir), load_table(spark, data_dir, "hunt_rules")
    )
