"""End-to-end pipeline from delivered log files to daily reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, explode, lit

from auditsift.functions.columns import fill_nulls_with_zero
from auditsift.functions.severity import serious
from auditsift.hunts.base import Hunt
from auditsift.hunts.pack import DEFAULT_HUNTS, build_reports
from auditsift.maintenance.quarantine import validate_log_files
from auditsift.sinks.archive import restore_deliveries
from auditsift.sinks.reports import write_reports
from auditsift.sinks.tables import event_table
from auditsift.sources.log_files import read_files
from auditsift.workspace import scratch_folder


def process_logs(
    files: DataFrame, output_dir: str, hunts: Sequence[Hunt] = DEFAULT_HUNTS
) -> DataFrame:
    """Validate log files, write their events and reports, and return counts per day and hunt.

    Writes to ``quarantine``, ``events`` and ``reports`` under ``output_dir``. The date partitions that
    the files cover are overwritten in all three, so pass all files for a day together.
    """
    validated = validate_log_files(files, f"{output_dir}/quarantine")
    table = event_table(f"{output_dir}/events")
    table.replace_days(validated.events, validated.days)
    events = table.read(files.sparkSession, validated.days)
    write_result = write_reports(
        build_reports(events, hunts),
        validated.days_with_events,
        f"{output_dir}/reports",
    )
    return daily_counts(events, write_result.carried, hunts)


def daily_counts(
    events: DataFrame, findings: DataFrame, hunts: Sequence[Hunt] = DEFAULT_HUNTS
) -> DataFrame:
    """Count events, findings, serious findings and flagged accounts per day and hunt."""
    finding_counts = findings.groupBy("dt", "hunt").agg(
        count("*").alias("finding_count"),
        count_if(serious()).alias("serious_count"),
        count_distinct("account").alias("accounts_flagged"),
    )
    return (
        events.groupBy("dt")
        .agg(count("*").alias("event_count"))
        .withColumn("hunt", explode(lit([hunt.name for hunt in hunts])))
        .join(finding_counts, ["dt", "hunt"], "left")
        .withColumns(
            fill_nulls_with_zero("finding_count", "serious_count", "accounts_flagged")
        )
    )


def raw_logs_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the pending deliveries, from gzip files to reports."""
    files = read_files(spark, restore_deliveries(spark, data_dir))
    return process_logs(files, scratch_folder(spark, "processed"))
