"""Daily job that runs every hunt over one day and writes one CSV report per hunt."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from auditsift.hunts.base import Hunt
from auditsift.hunts.pack import (
    FAILED,
    DEFAULT_HUNTS,
    SUCCEEDED,
    get_findings,
    picked_calls,
    build_reports,
    run_isolated,
)
from auditsift.operators.frames import union_all
from auditsift.sinks.reports import (
    Report,
    WriteResult,
    read_records,
    invalidate_report,
    write_reports,
)
from auditsift.sources.days import (
    DaySpan,
    list_partition_days,
    kilobytes_by_day,
    on_day,
    today,
)
from auditsift.sources.tables import load_events
from auditsift.workspace import scratch_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of one hunt: its report, row count and input size, or its failure reason."""

    name: str
    report: Report | None = None
    rows: int | None = None
    input_kb: int | None = None
    reason: str | None = None

    @property
    def status(self) -> str:
        """SUCCEEDED or FAILED."""
        return FAILED if self.reason else SUCCEEDED

    def __str__(self) -> str:
        size_suffix = "" if self.input_kb is None else f", {self.input_kb} KB of input"
        return f"{self.name}: {self.status}, {self.reason or f'{self.rows} rows{size_suffix}'}"


class ReportPlan(NamedTuple):
    """A report name and a callable that builds the report and may raise."""

    report_name: str
    plan: Callable[[], Report]


class DailyRunResult(NamedTuple):
    """The outcome of each hunt, and the findings of those that succeeded."""

    outcomes: list[Outcome]
    findings: DataFrame


def run_day(
    events: DataFrame,
    output_dir: str,
    dt: str | None = None,
    hunts: Sequence[Hunt] = DEFAULT_HUNTS,
    input_kb: int | None = None,
) -> DailyRunResult:
    """Run the hunts on one date partition (today by default) and write the reports under ``output_dir``.

    Each hunt runs once to produce both its report and its findings. A failure is recorded with its reason
    and doesn't stop other hunts. ``input_kb`` is the size of the day's files, reported in the outcomes.
    """
    dt = today() if dt is None else dt
    day_events = on_day(events, dt)
    get_rare_calls = cache(partial(picked_calls, day_events, hunts))

    def build_report(hunt: Hunt) -> Report:
        return hunt.report(get_rare_calls() if hunt.rare_calls() else day_events)

    plans = {
        hunt.name: ReportPlan(hunt.report_name, partial(build_report, hunt.on_day(dt)))
        for hunt in hunts
    }
    outcomes, write_results = save_reports_isolated(
        events.sparkSession, plans, output_dir, dt, input_kb
    )
    return DailyRunResult(
        outcomes,
        union_all(
            [result.carried for result in write_results]
            or [get_findings(day_events, [])]
        ),
    )


def save_reports_isolated(
    spark: SparkSession,
    plans: Mapping[str, ReportPlan],
    output_dir: str,
    dt: str,
    input_kb: int | None,
) -> tuple[list[Outcome], list[WriteResult]]:
    """Write a day's reports, isolating failures and invalidating any stale output of a failed report."""
    write_results: list[WriteResult] = []
    reports, failures = run_isolated(
        {name: report_plan.plan for name, report_plan in plans.items()},
        lambda batch: write_results.append(write_reports(batch, [dt], output_dir)),
    )
    row_counts = {
        name: count
        for result in write_results
        for (_, name), count in result.rows.items()
    }
    outcomes = []
    for name, (report_name, _) in plans.items():
        if name in failures:
            invalidate_report(spark, output_dir, dt, report_name, failures[name])
            outcomes.append(Outcome(name, reason=failures[name]))
        else:
            outcomes.append(
                Outcome(name, reports[name], row_counts[report_name], input_kb)
            )
        logger.info("%s %s", dt, outcomes[-1])
    return outcomes, write_results


def run_hunt_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest day's reports, and return the findings of the hunts that succeeded."""
    events = load_events(spark, data_dir)
    kb_by_day = kilobytes_by_day(events)
    dt = DaySpan.covering(list(kb_by_day)).latest_dt
    return run_day(
        events, scratch_folder(spark, "reports"), dt, input_kb=kb_by_day.get(dt, 0)
    ).findings


def sink_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports for every day, and return the records read back from the CSV files."""
    events = load_events(spark, data_dir)
    reports = [replace(report, carried=None) for report in build_reports(events)]
    output_dir = scratch_folder(spark, "reports")
    write_reports(reports, list_partition_days(events), output_dir)
    return read_records(spark, output_dir, reports)
