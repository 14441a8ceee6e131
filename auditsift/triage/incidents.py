"""Correlate individual findings into incidents, attack chains and timelines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lag,
    least,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from auditsift.functions import fields
from auditsift.functions.columns import first_match, join_sorted, all_not_null
from auditsift.functions.severity import serious, severity_from_weight, weight
from auditsift.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    shift_timestamp,
    seconds_between,
)
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.bucket_weakening import BucketWeakening
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.hunts.logging_tamper import LoggingTamper
from auditsift.hunts.pack import load_counted_findings, load_findings
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.operators.frames import (
    COPIES_COLUMN,
    collapse_copies,
    row_weight,
    explode_copies,
)
from auditsift.operators.intervals import prefilter_points
from auditsift.operators.joins import lookup_join
from auditsift.operators.sequences import (
    max_aggregate,
    min_aggregate,
    total,
    with_running_aggregates,
)
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint

_PRINCIPAL_KEYS = ["account", "principal"]
_STAGES = ("discovery", "creation", "escalation", "evasion")


def group_into_incidents(
    findings: DataFrame, gap_seconds: int = 30 * MINUTE, min_severity: str = "MEDIUM"
) -> DataFrame:
    """Sessionize each principal's findings into incidents and keep those that reach ``min_severity``.

    A gap longer than ``gap_seconds`` starts a new incident, so findings in one time bucket of that width
    always share an incident. Only the buckets need sorting, and the time range bounds their count per principal.
    """
    bucket_keys = [*_PRINCIPAL_KEYS, "bucket"]
    partial_aggs = checkpoint(
        findings.filter(all_not_null("principal", "event_time"))
        .withColumn("bucket", bucket_number("event_time", gap_seconds))
        .groupBy(*bucket_keys, "sourceIPAddress", "technique")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum(row_weight(findings)).alias("finding_count"),
            F.max(weight()).alias("weight"),
        )
    )
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    principal_window = Window.partitionBy(*_PRINCIPAL_KEYS).orderBy("bucket")
    incident_ids = (
        partial_aggs.groupBy(*bucket_keys)
        .agg(*time_bounds)
        .withColumn(
            "after_gap",
            col("first_time")
            > shift_timestamp(lag("last_time").over(principal_window), gap_seconds),
        )
        .select(
            *bucket_keys, count_if("after_gap").over(principal_window).alias("incident")
        )
    )
    return (
        lookup_join(partial_aggs, incident_ids, bucket_keys, "inner")
        .groupBy(*_PRINCIPAL_KEYS, "incident")
        .agg(
            *time_bounds,
            F.sum("finding_count").alias("finding_count"),
            count_distinct("sourceIPAddress").alias("source_ips"),
            join_sorted(collect_set("technique")).alias("techniques"),
            severity_from_weight(F.max("weight")).alias("worst_severity"),
        )
        .filter(weight("worst_severity") >= weight(lit(min_severity)))
        .drop("incident")
    )


def trace_attack_chains(
    findings: DataFrame, within_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find discovery bursts followed in order by account creation, serious escalation and optional defence evasion.

    A chain spans at most two consecutive buckets of ``within_seconds``. Each finding is therefore
    assigned to its own bucket and the previous one, so that buckets can be searched independently.
    """
    hunt = col("hunt")
    stage = first_match(
        [
            (hunt == DiscoveryBurst.name, "discovery"),
            (hunt == AccountCreation.name, "creation"),
            ((hunt == PrivilegeEscalation.name) & serious(), "escalation"),
            (
                hunt.isin(LoggingTamper.name, BucketWeakening.name) & serious(),
                "evasion",
            ),
        ]
    )
    event_bucket = bucket_number("event_time", within_seconds)
    steps = (
        findings.select(*_PRINCIPAL_KEYS, "event_time", stage.alias("stage"))
        .filter(all_not_null("principal", "event_time", "stage"))
        .distinct()
        .withColumn("bucket", explode(array(event_bucket, event_bucket - 1)))
    )
    # Process the stages in reverse; ``chain`` holds the timestamps of the earliest sequence of remaining stages.
    lookahead_window = Window.partitionBy(*_PRINCIPAL_KEYS, "bucket").orderBy(
        desc("event_time")
    )
    steps = steps.withColumn("chain", array().cast("array<timestamp>"))
    for stage_name in reversed(_STAGES[1:]):
        candidate_chain = when(
            col("stage") == stage_name, array_prepend("chain", col("event_time"))
        )
        steps = steps.withColumn(
            "chain", coalesce(F.min(candidate_chain).over(lookahead_window), array())
        )

    times_in_range = F.filter(
        "chain", lambda time: time <= shift_timestamp("event_time", within_seconds)
    )
    chain = array_prepend(times_in_range, col("event_time"))
    return (
        steps.filter((col("stage") == "discovery") & (col("bucket") == event_bucket))
        .select(
            *_PRINCIPAL_KEYS,
            *[
                get(chain, position).alias(f"{name}_time")
                for position, name in enumerate(_STAGES)
            ],
            size(chain).alias("stages"),
        )
        .filter(all_not_null("escalation_time"))
    )


def build_timelines(
    events: DataFrame, findings: DataFrame, context_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return each principal's calls within ``context_seconds`` of one of its findings, numbered chronologically.

    Each call is assigned to the nearest finding (its anchor). Ties go to the earlier finding.
    """
    event_time = col("event_time")
    anchors = checkpoint(
        findings.filter(all_not_null("principal", event_time))
        .select(*_PRINCIPAL_KEYS, event_time)
        .distinct()
    )
    detail_columns = ["eventId", "api", "sourceIPAddress", "errorCode"]
    calls = events.withColumn("api", fields.api()).select(
        "account", fields.principal(), fields.event_time(), *detail_columns
    )
    candidate_calls = prefilter_points(
        calls,
        anchors,
        _PRINCIPAL_KEYS,
        "event_time",
        shift_timestamp(event_time, -context_seconds),
        shift_timestamp(event_time, context_seconds),
        cell_seconds=context_seconds,
    )

    calls_and_anchors = collapse_copies(candidate_calls).unionByName(
        anchors.withColumn("anchor", event_time), allowMissingColumns=True
    )
    with_adjacent_anchors = with_running_aggregates(
        calls_and_anchors,
        _PRINCIPAL_KEYS,
        "event_time",
        past={"before": max_aggregate("anchor")},
        future={"after": min_aggregate("anchor")},
    )
    nearest_anchor = least(
        *[
            when(
                all_not_null(side),
                struct(
                    F.abs(unix_micros(side) - unix_micros(event_time)),
                    col(side).alias("time"),
                ),
            )
            for side in ("before", "after")
        ]
    )["time"]
    matched_calls = with_adjacent_anchors.filter(
        all_not_null(COPIES_COLUMN)
        & event_time.between(
            shift_timestamp(nearest_anchor, -context_seconds),
            shift_timestamp(nearest_anchor, context_seconds),
        )
    ).select(
        *_PRINCIPAL_KEYS,
        nearest_anchor.alias("anchor_time"),
        event_time,
        *detail_columns,
        COPIES_COLUMN,
    )

    timeline_keys = [*_PRINCIPAL_KEYS, "anchor_time"]
    with_running_count = with_running_aggregates(
        matched_calls,
        timeline_keys,
        "event_time",
        ties=detail_columns,
        past={"steps": total(COPIES_COLUMN)},
        slice_seconds=1,
    )
    return explode_copies(with_running_count).select(
        *timeline_keys,
        (col("steps") - col(COPIES_COLUMN) + col("copy_number")).alias("step_number"),
        event_time,
        seconds_between("anchor_time", event_time).alias("offset_seconds"),
        *detail_columns,
    )


def findings_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the findings of the default hunts into incidents."""
    return group_into_incidents(load_counted_findings(spark, data_dir))


def attack_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals that go from discovery to escalation within two hours."""
    return trace_attack_chains(load_findings(spark, data_dir, all_repeats=False))


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build timelines of each principal's calls within 15 minutes of its critical findings."""
    # Filter on assessment rather than severity so that Spark can prune hunts that cannot match.
    critical_findings = load_findings(spark, data_dir).filter(
        col("assessment").startswith("CRITICAL")
    )
    return build_timelines(load_events(spark, data_dir), critical_findings)
