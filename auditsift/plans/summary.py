"""Run summary for the hunt pack: status, finding count and input size per hunt and day."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from auditsift.functions.columns import integer_divide
from auditsift.hunts.base import CustomHunt, Hunt
from auditsift.hunts.pack import (
    FAILED,
    DEFAULT_HUNTS,
    SUCCEEDED,
    get_counted_findings,
    run_isolated,
)
from auditsift.operators.frames import COPIES_COLUMN, union_all
from auditsift.sources.layout import is_log_file_key, extract_partition_columns
from auditsift.sources.tables import load_events, load_table
from auditsift.workspace import checkpoint

# This hunt always fails. A summary that doesn't show it as FAILED would hide real failures too.
CANARY_HUNT = CustomHunt(
    "broken_hunt", "none", lambda events: events.select(events["no_such_column"])
)


def summarise_runs(
    events: DataFrame, listing: DataFrame, hunts: Sequence[Hunt] = DEFAULT_HUNTS
) -> DataFrame:
    """Return the status, finding count and total log file size in KB for each hunt and day.

    A hunt that fails during planning or execution has a failure reason and null metrics.
    """

    def count_findings(batch: Sequence[Hunt]) -> DataFrame:
        return (
            get_counted_findings(events, batch)
            .groupBy("dt", "hunt")
            .agg(F.sum(COPIES_COLUMN).alias("count"))
        )

    def validate_hunt(hunt: Hunt) -> Hunt:
        hunt.detect(events)
        return hunt

    finding_counts: list[DataFrame] = []
    planners = {hunt.name: partial(validate_hunt, hunt) for hunt in hunts}
    _, failures = run_isolated(
        planners, lambda batch: finding_counts.append(checkpoint(count_findings(batch)))
    )

    outcomes = array(
        *[
            struct(
                lit(hunt.name).alias("hunt"),
                lit(failures.get(hunt.name)).cast("string").alias("reason"),
            )
            for hunt in hunts
        ]
    )
    log_files = listing.filter(is_log_file_key()).select(
        *extract_partition_columns(), "size_bytes"
    )
    summary = (
        events.select("dt")
        .distinct()
        .join(
            log_files.groupBy("dt").agg(F.sum("size_bytes").alias("input_bytes")),
            "dt",
            "left",
        )
        .select("*", inline(outcomes))
        .join(union_all(finding_counts or [count_findings([])]), ["dt", "hunt"], "left")
    )
    succeeded = col("reason").isNull()
    return summary.select(
        "dt",
        "hunt",
        when(succeeded, SUCCEEDED).otherwise(FAILED).alias("status"),
        when(succeeded, zeroifnull("count")).alias("finding_count"),
        when(succeeded, integer_divide(zeroifnull("input_bytes"), 1024)).alias(
            "input_kb"
        ),
        "reason",
    )


def hunt_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status, finding count and input size per hunt and day, including a canary hunt that must fail."""
    listing = load_table(spark, data_dir, "log_listing")
    return summarise_runs(
        load_events(spark, data_dir), listing, (CANARY_HUNT, *DEFAULT_HUNTS)
    )
