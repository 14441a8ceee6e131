"""Unsupervised anomaly scoring of daily activity against per-principal and organisation-wide baselines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, log, posexplode, xxhash64

from auditsift.functions import fields
from auditsift.functions.columns import all_not_null
from auditsift.functions.times import parse_folder_day
from auditsift.operators.joins import lookup_join
from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events
from auditsift.triage.cases import CASE_KEYS
from auditsift.workspace import checkpoint, checkpoint_with_metrics

RECENT_DAYS = 10

# Categorical features of a call: the action and its outcome, the user agent and the source IP.
TRAITS = {
    "action": ("eventSource", "eventName", "errorCode"),
    "agent": ("userAgent",),
    "address": ("sourceIPAddress",),
}


def compute_case_statistics(
    events: DataFrame,
    first_recent_dt: str,
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each case's ``calls``, a count per condition in ``counters``, and two statistics per trait.

    ``<trait>_variety`` is the distinct value count. ``<trait>_surprise`` is the negative log probability
    of the case's least likely value. That probability is the fraction of the principal's baseline days
    with the value, smoothed with one pseudo-observation at the organisation-wide rate, so a new
    principal is scored on that prior alone. The baseline uses only days before ``first_recent_dt``,
    and each of those days is excluded from its own baseline (leave-one-out).
    """
    case_key_exprs = ["account", fields.principal(), "dt"]
    calls = events.filter(all_not_null(fields.principal(), parse_folder_day()))
    baseline_flag = (col("dt") < first_recent_dt).cast("int")

    count_exprs = [
        count_if(condition).alias(name) for name, condition in (counters or {}).items()
    ]
    cases, metrics = checkpoint_with_metrics(
        calls.groupBy(*case_key_exprs).agg(count("*").alias("calls"), *count_exprs),
        learned=F.sum(baseline_flag),
    )
    trait_hashes = array(*[xxhash64(*columns) for columns in TRAITS.values()])
    traits = checkpoint(
        calls.select(
            *case_key_exprs, posexplode(trait_hashes).alias("trait", "value")
        ).distinct()
    )

    trait_keys = ["trait", "value"]
    days_with_value = (
        F.sum(baseline_flag).over(
            Window.partitionBy("account", "principal", *trait_keys)
        )
        - baseline_flag
    )
    global_prior = (col("cases_with_value") - baseline_flag + 1) / (
        (metrics["learned"] or 0) + 1
    )
    trait_stats = (
        lookup_join(
            traits,
            traits.groupBy(*trait_keys).agg(
                F.sum(baseline_flag).alias("cases_with_value")
            ),
            trait_keys,
            "inner",
        )
        .withColumn("days_seen", days_with_value + global_prior)
        .groupBy(*CASE_KEYS)
        .pivot("trait", list(range(len(TRAITS))))
        .agg(F.min("days_seen").alias("days_seen"), count("value").alias("variety"))
    )
    baseline_days = (
        F.sum(baseline_flag).over(Window.partitionBy("account", "principal"))
        - baseline_flag
    )
    return (
        cases.withColumn("history", baseline_days)
        .join(trait_stats, list(CASE_KEYS))
        .select(
            *cases.columns,
            *[
                col(f"{index}_variety").alias(f"{name}_variety")
                for index, name in enumerate(TRAITS)
            ],
            *[
                log((col("history") + 1) / col(f"{index}_days_seen")).alias(
                    f"{name}_surprise"
                )
                for index, name in enumerate(TRAITS)
            ],
        )
    )


def score_anomalies(events: DataFrame, first_recent_dt: str) -> DataFrame:
    """Score each case from ``first_recent_dt`` onwards by summing its per-trait surprisal."""
    score = sum(col(f"{name}_surprise") for name in TRAITS)
    recent_cases = compute_case_statistics(events, first_recent_dt).filter(
        col("dt") >= first_recent_dt
    )
    return recent_cases.select(*CASE_KEYS, "calls", score.alias("score"))


def behaviour_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each principal's daily anomaly scores for the last ten days."""
    events = load_events(spark, data_dir)
    return score_anomalies(events, DaySpan.of(events).start_of_last(RECENT_DAYS))
