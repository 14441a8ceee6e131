"""Aggregate findings by environment, principal and network. Counts are weighted by ``copies`` when present."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode_outer,
    lit,
    struct,
    substring_index,
    when,
)

from auditsift.functions.columns import all_not_null
from auditsift.functions.network import cidr_prefix_length, ipv4_to_long, network_prefix
from auditsift.functions.severity import serious, weight
from auditsift.hunts.pack import load_counted_findings, load_findings
from auditsift.operators.frames import COPIES_COLUMN, row_weight, weighted_count_if
from auditsift.operators.joins import lookup_join
from auditsift.operators.ranks import top_per_group
from auditsift.sources.tables import load_table
from auditsift.triage.cases import CASE_KEYS, with_environment


def roll_up_findings(findings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count findings, accounts and principals by environment, technique and severity, with all subtotals."""
    dimensions = ["environment", "technique", "severity"]
    per_principal = findings.groupBy(
        "account", "principal", "technique", "severity"
    ).agg(F.sum(row_weight(findings)).alias("count"))
    per_account = (
        with_environment(per_principal, accounts)
        .groupingSets(
            [[*subset, "account"] for subset in _subsets(dimensions)],
            *dimensions,
            "account",
        )
        .agg(
            F.sum("count").alias("finding_count"),
            count_distinct("principal").alias("principals"),
        )
    )
    # A principal belongs to one account, so summing the per-account distinct counts is exact.
    return per_account.groupBy(*dimensions).agg(
        F.sum("finding_count").alias("finding_count"),
        count("*").alias("accounts"),
        F.sum("principals").alias("principals"),
    )


def _subsets(names: list[str]) -> list[list[str]]:
    return [
        [name for bit, name in enumerate(names) if mask >> bit & 1]
        for mask in range(1 << len(names))
    ]


def rank_cases_by_risk(findings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` principals by risk. Each hunt adds its highest severity once, regardless of volume."""
    case_scores = (
        findings.filter(all_not_null("principal"))
        .groupBy(*CASE_KEYS, "hunt")
        .agg(F.max(weight()).alias("weight"))
        .groupBy(*CASE_KEYS)
        .agg(F.sum("weight").alias("risk_score"), count("*").alias("hunt_count"))
    )
    sort_order = [desc("risk_score"), col("account"), col("principal")]
    return top_per_group(
        case_scores, ["dt"], sort_order, top_n, rank="day_rank"
    ).select("dt", "day_rank", "account", "principal", "risk_score", "hunt_count")


def match_network_ranges(findings: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count findings per source IP and look up each address's known CIDR range by longest prefix match.

    Each address is looked up once per prefix length in use (at most 33), which allows an equi-join.
    """
    range_columns = ["range_id", "cidr", "network_kind"]
    valid_ranges = ip_ranges.withColumn("length", cidr_prefix_length("cidr")).filter(
        all_not_null("length")
    )
    networks = valid_ranges.groupBy(
        "length",
        network_prefix(ipv4_to_long(substring_index("cidr", "/", 1)), "length").alias(
            "prefix"
        ),
    ).agg(
        F.min(struct((-col("length")).alias("generality"), *range_columns)).alias(
            "network"
        )
    )
    prefix_lengths = lit(
        [row.length for row in valid_ranges.select("length").distinct().collect()]
    ).cast("array<int>")

    findings_with_ip = findings.withColumn(COPIES_COLUMN, row_weight(findings)).filter(
        all_not_null("sourceIPAddress")
    )
    per_address = findings_with_ip.groupBy("sourceIPAddress").agg(
        F.sum(COPIES_COLUMN).alias("finding_count"),
        weighted_count_if(serious()).alias("serious_count"),
    )
    candidate_prefixes = (
        per_address.withColumn("number", ipv4_to_long("sourceIPAddress"))
        .withColumn(
            "length", explode_outer(when(all_not_null("number"), prefix_lengths))
        )
        .withColumn("prefix", network_prefix("number", "length"))
    )
    return (
        lookup_join(candidate_prefixes, networks, ["length", "prefix"])
        .groupBy(*per_address.columns)
        .agg(F.min("network").alias("network"))
        .select(
            "sourceIPAddress",
            *[f"network.{name}" for name in range_columns],
            "finding_count",
            "serious_count",
        )
    )


def findings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard hunt pack's findings for a coverage dashboard."""
    return roll_up_findings(
        load_counted_findings(spark, data_dir),
        load_table(spark, data_dir, "org_accounts"),
    )


def top_risk_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-risk principals for each day."""
    return rank_cases_by_risk(load_findings(spark, data_dir, all_repeats=False))


def findings_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the source IPs of the standard hunt pack's findings to known network ranges."""
    return match_network_ranges(
        load_counted_findings(spark, data_dir), load_table(spark, data_dir, "ip_ranges")
    )
