"""Sequence modelling and frequent itemset mining for API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    log,
    size,
    zeroifnull,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import join_sorted, all_not_null
from auditsift.functions.times import MINUTE, bucket_number
from auditsift.operators.frames import complete_in
from auditsift.operators.itemsets import find_frequent_itemsets
from auditsift.operators.joins import lookup_join
from auditsift.operators.sequences import with_lead
from auditsift.sources.days import DaySpan, before_day, from_day
from auditsift.sources.tables import load_events
from auditsift.triage.cases import CASE_KEYS
from auditsift.workspace import checkpoint


def _get_direct_calls(events: DataFrame) -> DataFrame:
    return (
        events.filter(filters.strictly_direct())
        .select("account", fields.principal(), "dt", fields.event_time(), fields.api())
        .transform(complete_in, "principal", "api", "event_time")
    )


def score_sequence_surprisal(events: DataFrame, first_recent_dt: str) -> DataFrame:
    """Score each case from ``first_recent_dt`` onwards by the surprisal of its call sequence.

    The model is a first-order Markov chain over APIs with add-one smoothing, fitted to the earlier
    cases. A transition's surprisal is its negative log probability.
    """
    transition_keys = ["api", "next_api"]
    sequences = with_lead(
        _get_direct_calls(events).distinct(),
        CASE_KEYS,
        "event_time",
        {"next_api": "api"},
        ties=["api"],
    )
    transitions = checkpoint(sequences.groupBy(*CASE_KEYS, *transition_keys).count())

    model = checkpoint(
        transitions.filter(before_day(first_recent_dt))
        .groupBy(*transition_keys)
        .agg(F.sum("count").alias("taken"))
    )
    outgoing_counts = (
        model.filter(all_not_null("next_api"))
        .groupBy("api")
        .agg(F.sum("taken").alias("left"))
    )
    vocabulary_size = model.agg(count_distinct("api") + 1).scalar()

    recent_transitions = transitions.filter(
        from_day(first_recent_dt) & all_not_null("next_api")
    )
    return (
        lookup_join(
            lookup_join(recent_transitions, model, transition_keys),
            outgoing_counts,
            ["api"],
        )
        .withColumn(
            "surprise",
            log((zeroifnull("left") + vocabulary_size) / (zeroifnull("taken") + 1)),
        )
        .groupBy(*CASE_KEYS)
        .agg(
            F.sum("count").alias("transitions"),
            (F.sum(col("surprise") * col("count")) / F.sum("count")).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
        )
    )


def mine_frequent_api_sets(
    events: DataFrame,
    bucket_seconds: int = 5 * MINUTE,
    min_baskets: int = 3,
    support_denominator: int = 100,
    max_size: int = 3,
) -> DataFrame:
    """Find sets of APIs that principals frequently call in the same time bucket, typical of consoles and tools."""
    baskets = (
        _get_direct_calls(events)
        .groupBy("account", "principal", bucket_number("event_time", bucket_seconds))
        .agg(collect_set("api").alias("items"))
    )
    return (
        find_frequent_itemsets(baskets, min_baskets, support_denominator, max_size)
        .filter(size("itemset") > 1)
        .select(
            join_sorted("itemset").alias("api_set"),
            size("itemset").alias("set_size"),
            "basket_count",
            "lift",
        )
    )


def api_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the surprisal of each principal's call sequences over the last seven days."""
    events = load_events(spark, data_dir)
    return score_sequence_surprisal(events, DaySpan.of(events).start_of_last(7))


def frequent_api_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the pairs and triples of APIs that frequently co-occur."""
    return mine_frequent_api_sets(load_events(spark, data_dir))
