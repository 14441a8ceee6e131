"""Analyst verdicts for cases, and environment lookups from the account registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from auditsift.operators.joins import lookup_join

# A case is one principal's activity on one partition date.
CASE_KEYS = ("account", "principal", "dt")


def final_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each case, breaking ties by the highest ``verdict_id``."""
    latest = F.max(struct("decided_at", "verdict_id", "verdict"))
    return verdicts.groupBy(*CASE_KEYS).agg(latest["verdict"].alias("verdict"))


def get_labelled_cases(verdicts: DataFrame) -> DataFrame:
    """Return the cases whose latest verdict is malicious or benign, with a boolean ``malicious`` label."""
    return (
        final_verdicts(verdicts)
        .filter(col("verdict").isin("malicious", "benign"))
        .select(*CASE_KEYS, (col("verdict") == "malicious").alias("malicious"))
    )


def with_environment(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``environment`` of each row's account, defaulting to ``unknown`` if ``accounts`` has no value."""
    enriched = lookup_join(df, accounts.select("account", "environment"), ["account"])
    return enriched.fillna({"environment": "unknown"})
