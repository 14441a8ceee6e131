"""Run a folder of SQL files as a hunt pack. Files are discovered on each run, and each produces one report."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    regexp_extract,
)

from auditsift.operators.frames import create_literal_df
from auditsift.plans.daily import Outcome, ReportPlan, save_reports_isolated
from auditsift.sinks.reports import Report, read_records
from auditsift.sources.days import DaySpan, today
from auditsift.sources.layout import listed_kilobytes
from auditsift.sources.tables import load_events, load_table
from auditsift.sources.view import run_sql
from auditsift.workspace import scratch_folder

EXAMPLE_HUNTS = Path(__file__).parent / "example_hunts"


def run_folder(
    events: DataFrame,
    sql_dir: str | Path,
    output_dir: str,
    dt: str | None = None,
    input_kb: int | None = None,
) -> list[Outcome]:
    """Run each ``.sql`` file in ``sql_dir`` for one day (today by default) and write a report named after it.

    Queries are planned in filename order and then run together. Each report preserves its query's
    columns and row order. A failure is recorded with its reason and doesn't stop other queries.
    See ``run_sql`` for how a query references the event view and the date parameter.
    """
    dt = today() if dt is None else dt

    def build_report(file: Path) -> Report:
        df = run_sql(events, file.read_text(encoding="utf-8"), dt)
        return Report(file.stem, df, [monotonically_increasing_id()], day=dt)

    files = sorted(
        path
        for path in Path(sql_dir).iterdir()
        if path.suffix == ".sql" and path.is_file()
    )
    plans = {
        file.stem: ReportPlan(file.stem, partial(build_report, file)) for file in files
    }
    return save_reports_isolated(events.sparkSession, plans, output_dir, dt, input_kb)[
        0
    ]


def run_sql_folder(
    spark: SparkSession, data_dir: str, sql_dir: str | Path = EXAMPLE_HUNTS
) -> DataFrame:
    """Run a folder of SQL hunts for the latest day, and return each hunt's status and written CSV records."""
    events = load_events(spark, data_dir)
    output_dir = scratch_folder(spark, "reports")
    dt = DaySpan.of(events).latest_dt
    outcomes = run_folder(
        events,
        sql_dir,
        output_dir,
        dt,
        listed_kilobytes(load_table(spark, data_dir, "log_listing"), dt),
    )
    summary = create_literal_df(
        spark,
        [
            (outcome.name, outcome.status, outcome.rows, outcome.input_kb)
            for outcome in outcomes
        ],
        "hunt string, status string, row_count bigint, input_kb bigint",
    )
    records = read_records(
        spark, output_dir, [outcome.report for outcome in outcomes if outcome.report]
    ).select(
        regexp_extract("report", r"(?s)/(.*)\.csv", 1).alias("hunt"),
        "is_header",
        "csv_record",
    )
    # The summary has one row per SQL file, so it is small enough to broadcast.
    return (
        broadcast(summary)
        .join(records, "hunt")
        .unionByName(
            summary.filter(col("row_count").isNull()), allowMissingColumns=True
        )
    )
