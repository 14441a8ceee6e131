"""Flag findings caused by accepted activity as suppressed, retaining them for audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from auditsift.hunts.pack import load_findings
from auditsift.operators.joins import join_patterns, lookup_join
from auditsift.sources.tables import load_table
from auditsift.workspace import checkpoint

# Maps each finding column to the suppression rule column it is matched against.
_PATTERN_COLUMNS = {
    "hunt": "only_hunt",
    "principal": "only_principal",
    "sourceIPAddress": "only_address",
}


def apply_suppressions(findings: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag, plus the id and reason of the matching rule with the lowest id.

    A rule may specify a hunt, a principal, a source address and a validity period (start inclusive,
    end exclusive). Null fields act as wildcards.
    """
    rules = suppressions.select(
        "suppression_id",
        "reason",
        col("hunt").alias("only_hunt"),
        col("principal").alias("only_principal"),
        col("source_ip").alias("only_address"),
        "valid_from",
        "valid_to",
    )
    valid_from, event_time, valid_to = map(
        col, ("valid_from", "event_time", "valid_to")
    )
    in_period = (valid_from.isNull() | (valid_from <= event_time)) & (
        valid_to.isNull() | (event_time < valid_to)
    )

    keyed_findings = checkpoint(findings).withColumn(
        "subject", struct(*_PATTERN_COLUMNS, "event_time")
    )
    matches = join_patterns(
        keyed_findings.select("subject", "subject.*"),
        rules,
        _PATTERN_COLUMNS,
        in_period,
    )
    first_matches = matches.groupBy("subject").agg(
        F.min(struct("suppression_id", "reason")).alias("entry")
    )
    with_rules = lookup_join(keyed_findings, first_matches, ["subject"])
    return with_rules.select(
        *findings.columns, col("entry").isNotNull().alias("suppressed"), "entry.*"
    )


def suppress_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag findings of the default hunts that match a rule in the ``suppressions`` table."""
    findings = load_findings(spark, data_dir).drop("technique", "assessment")
    return apply_suppressions(findings, load_table(spark, data_dir, "suppressions"))
