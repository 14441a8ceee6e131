"""Similarity search for enumeration that resembles a confirmed intrusion, such as reuse of the same tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    md5,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from auditsift.functions import fields
from auditsift.functions.columns import all_not_null
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.operators.joins import lookup_join
from auditsift.operators.similarity import find_similar_marked_sets
from auditsift.sources.tables import load_events, load_table
from auditsift.triage.cases import CASE_KEYS, get_labelled_cases
from auditsift.workspace import checkpoint


def find_similar_cases(
    events: DataFrame,
    verdicts: DataFrame,
    min_apis: int = 10,
    min_similarity: float = 0.6,
    hunt: DiscoveryBurst = DiscoveryBurst(),
) -> DataFrame:
    """Find cases whose read-only API set is similar to that of another case labelled malicious, with one match each.

    Uses Jaccard similarity. Identical sets are deduplicated before the search.
    """
    cases = checkpoint(
        events.filter(hunt.keeps() & all_not_null(fields.principal()))
        .groupBy("account", fields.principal(), "dt")
        .agg(sort_array(collect_set(fields.api())).alias("items"))
        .filter(size("items") >= min_apis)
        .join(get_labelled_cases(verdicts), list(CASE_KEYS), "left")
        .select(
            struct(*CASE_KEYS).alias("case"),
            "items",
            "malicious",
            unhex(md5(to_json("items"))).alias("set_id"),
        )
    )
    # Keeping two malicious cases per set is enough to give every case in the set a match other than itself.
    malicious_case = when(col("malicious"), col("case"))
    api_sets = checkpoint(
        cases.groupBy("set_id", "items").agg(
            F.min(malicious_case).alias("first_known"),
            F.max(malicious_case).alias("last_known"),
        )
    )
    similar_sets = find_similar_marked_sets(
        api_sets.select("set_id", "items", all_not_null("first_known").alias("marked")),
        min_similarity,
    )
    malicious_sets = api_sets.filter(all_not_null("first_known")).drop("items")
    reference_cases = malicious_sets.select(
        col("set_id").alias("match_id"), col("first_known").alias("near_known")
    )
    near_matches = lookup_join(similar_sets, reference_cases, ["match_id"], "inner")

    exact_match = coalesce(
        *[nullif(col(name), col("case")) for name in ("first_known", "last_known")]
    )
    match = coalesce(exact_match, "near_known")
    return (
        lookup_join(
            cases,
            malicious_sets.join(near_matches, "set_id", "full"),
            ["set_id"],
            "inner",
        )
        .filter(all_not_null(match))
        .select(
            "case.*",
            size("items").cast("long").alias("api_count"),
            *[match[name].alias(f"match_{name}") for name in CASE_KEYS],
            when(all_not_null(exact_match), 1.0)
            .otherwise(col("similarity"))
            .alias("similarity"),
        )
    )


def lookalike_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals whose daily enumeration activity resembles a confirmed malicious case."""
    return find_similar_cases(
        load_events(spark, data_dir), load_table(spark, data_dir, "analyst_verdicts")
    )
