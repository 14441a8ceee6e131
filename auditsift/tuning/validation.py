"""Evaluate hunts against analyst verdicts and sample findings for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    sha2,
    try_divide,
    unix_micros,
    zeroifnull,
)

from auditsift.functions import fields
from auditsift.functions.severity import SEVERITIES, weight
from auditsift.hunts.auth_anomalies import AuthAnomalies
from auditsift.hunts.base import SCOPE_COLUMNS
from auditsift.hunts.pack import DEFAULT_HUNTS, load_findings
from auditsift.operators.frames import create_literal_df
from auditsift.operators.joins import lookup_join
from auditsift.operators.ranks import top_per_group
from auditsift.sources.tables import load_events, load_table
from auditsift.triage.cases import CASE_KEYS, get_labelled_cases
from auditsift.workspace import checkpoint

_STRATUM_KEYS = ["hunt", "severity"]


def score_hunts(
    findings: DataFrame, verdicts: DataFrame, hunt_names: Sequence[str]
) -> DataFrame:
    """Compute each hunt's precision and recall on the labelled cases at every severity cutoff."""
    labelled_cases = get_labelled_cases(verdicts)
    malicious_count = lit(labelled_cases.filter("malicious").count()).cast("long")
    max_severities = findings.groupBy(*CASE_KEYS, "hunt").agg(
        F.max(weight()).alias("weight")
    )
    flagged_counts = (
        max_severities.join(labelled_cases, list(CASE_KEYS))
        .groupBy("hunt", "weight")
        .agg(
            count_if("malicious").alias("true_cases"),
            count_if(~col("malicious")).alias("false_cases"),
        )
    )
    cutoffs = create_literal_df(
        findings.sparkSession,
        [
            (hunt, severity, rank)
            for hunt in hunt_names
            for rank, severity in enumerate(SEVERITIES, start=1)
        ],
        "hunt string, min_severity string, weight bigint",
    )
    cumulative_window = Window.partitionBy("hunt").orderBy(desc("weight"))
    true_positives, false_positives = (
        F.sum(zeroifnull(name)).over(cumulative_window)
        for name in ("true_cases", "false_cases")
    )
    return cutoffs.join(flagged_counts, ["hunt", "weight"], "left").select(
        "hunt",
        "min_severity",
        true_positives.alias("true_cases"),
        false_positives.alias("false_cases"),
        (malicious_count - true_positives).alias("missed_cases"),
        try_divide(true_positives, true_positives + false_positives).alias(
            "case_precision"
        ),
        try_divide(true_positives, malicious_count).alias("case_recall"),
    )


def sample_findings(findings: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` distinct findings per hunt and severity.

    Findings are selected by content hash, so the sample is deterministic.
    """
    hash_columns = [
        *SCOPE_COLUMNS,
        "hunt",
        unix_micros("event_time").cast("string"),
        "eventName",
        "principal",
    ]
    hash_columns += ["sourceIPAddress", "assessment"]
    content_hash = sha2(
        concat_ws("|", *[coalesce(column, lit("<null>")) for column in hash_columns]),
        256,
    )
    distinct_findings = checkpoint(findings.drop("technique").distinct())
    stratum_sizes = distinct_findings.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("stratum_size")
    )
    sample = top_per_group(
        distinct_findings.withColumn("draw", content_hash),
        _STRATUM_KEYS,
        [col("draw")],
        per_stratum,
    )
    return sample.join(stratum_sizes, _STRATUM_KEYS).select(
        *_STRATUM_KEYS,
        "draw",
        *SCOPE_COLUMNS,
        "event_time",
        "eventName",
        "principal",
        "sourceIPAddress",
        "assessment",
        "stratum_size",
    )


def suggest_exclusions(
    events: DataFrame,
    verdicts: DataFrame,
    min_benign: int = 5,
    benign_per_malicious: int = 20,
    hunt: AuthAnomalies = AuthAnomalies(),
) -> DataFrame:
    """Flag the authentication hunt's (event name, error code) pairs whose labelled cases are nearly all benign."""
    group_keys = ["eventName", "errorCode"]
    counts_by_case = (
        events.filter(hunt.keeps())
        .groupBy(*group_keys, *SCOPE_COLUMNS, fields.principal())
        .count()
    )
    benign_count = count_if(~col("malicious"))
    malicious_count = count_if("malicious")
    return (
        lookup_join(counts_by_case, get_labelled_cases(verdicts), CASE_KEYS)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("finding_count"),
            benign_count.alias("benign_cases"),
            malicious_count.alias("malicious_cases"),
            (
                (benign_count >= min_benign)
                & (benign_count >= malicious_count * benign_per_malicious)
            ).alias("suggested"),
        )
    )


def hunt_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the default hunts against analyst verdicts."""
    verdicts = load_table(spark, data_dir, "analyst_verdicts")
    return score_hunts(
        load_findings(spark, data_dir, all_repeats=False),
        verdicts,
        [hunt.name for hunt in DEFAULT_HUNTS],
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample findings of the default hunts for manual false positive review."""
    return sample_findings(load_findings(spark, data_dir, all_repeats=False))


def suggest_noise_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional entries for the authentication hunt's noise list."""
    return suggest_exclusions(
        load_events(spark, data_dir), load_table(spark, data_dir, "analyst_verdicts")
    )
