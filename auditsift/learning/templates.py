"""Log template mining for free-text error messages, e.g. ``Caller <*> lacks a grant for <*>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from auditsift.functions.columns import all_not_null
from auditsift.operators.joins import lookup_join
from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint

WILDCARD = "<*>"

# Matches clearly variable tokens: those with a digit, or with a separator between other characters.
_VARIABLE_TOKEN_PATTERN = r"\d|\S[:/@=_.]+\w"


def learn_templates(
    shapes: DataFrame, min_variants: int = 4, passes: int = 2
) -> DataFrame:
    """Map each distinct ``shape`` (an array of tokens) to its template tokens in ``words``.

    A position becomes a wildcard when at least ``min_variants`` shapes differ only at that position,
    or when one such shape already has a wildcard there. Each pass runs on the previous pass's output
    and may add more wildcards. Shapes are grouped by a hash of their other tokens to avoid pairwise comparison.
    """
    templates = shapes.withColumn("words", col("shape"))
    for _ in range(passes):
        templates = _insert_wildcards(templates, min_variants)
    return templates


def _insert_wildcards(templates: DataFrame, min_variants: int) -> DataFrame:
    # A template's hash is the XOR of its token hashes, so any one token can be removed with another XOR.
    token_hashes = transform("words", lambda token, position: xxhash64(position, token))
    template_hash = aggregate(
        "hashes", size("hashes").cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed_templates = checkpoint(
        templates.withColumn("hashes", token_hashes).withColumn("whole", template_hash)
    )
    token_contexts = (
        hashed_templates.select("whole", "hashes")
        .distinct()
        .select("whole", posexplode("hashes").alias("position", "word_hash"))
        .select(
            "whole",
            "position",
            col("whole").bitwiseXOR(col("word_hash")).alias("context"),
            (col("word_hash") == xxhash64("position", lit(WILDCARD))).alias("is_slot"),
        )
    )
    variant_threshold = when(bool_or("is_slot"), 2).otherwise(min_variants)
    variable_contexts = (
        token_contexts.groupBy("position", "context")
        .agg((count("*") >= variant_threshold).alias("varies"))
        .filter("varies")
    )
    wildcard_positions = (
        lookup_join(
            token_contexts, variable_contexts, ["position", "context"], "left_semi"
        )
        .groupBy("whole")
        .agg(collect_list("position").alias("slots"))
    )
    masked_tokens = transform(
        "words",
        lambda token, position: when(
            array_contains("slots", position), WILDCARD
        ).otherwise(token),
    )
    # Require at least one literal token, otherwise all short messages would merge into one template.
    has_literal_token = exists(masked_tokens, lambda token: token != WILDCARD)
    return lookup_join(hashed_templates, wildcard_positions, ["whole"]).select(
        "shape",
        when(has_literal_token, masked_tokens).otherwise(col("words")).alias("words"),
    )


def summarise_message_templates(events: DataFrame, first_recent_dt: str) -> DataFrame:
    """Return one row per error code and template, with call, message and account counts and an ``is_new`` flag.

    Clearly variable tokens are masked first, and ``learn_templates`` infers the remaining wildcards.
    Every event with an error message is counted under exactly one template.
    """
    tokens = regexp_extract_all("errorMessage", lit(r"\S+"), 0)
    messages = checkpoint(
        events.filter(all_not_null("errorMessage"))
        .groupBy("errorCode", "errorMessage", "account")
        .agg(
            count("*").alias("calls"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn(
            "shape",
            transform(
                tokens,
                lambda token: when(
                    token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD
                ).otherwise(token),
            ),
        )
    )
    templates = learn_templates(messages.select("shape").distinct())
    return (
        lookup_join(messages, templates, ["shape"], "inner")
        .groupBy("errorCode", array_join("words", " ").alias("template"))
        .agg(
            F.sum("calls").alias("calls"),
            count_distinct("errorMessage").alias("messages"),
            count_distinct("account").alias("accounts"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            (F.min("first_dt") >= first_recent_dt).alias("is_new"),
            F.min("errorMessage").alias("example"),
        )
    )


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all error messages by template, flagging the templates first seen in the last seven days."""
    events = load_events(spark, data_dir)
    return summarise_message_templates(events, DaySpan.of(events).start_of_last(7))
