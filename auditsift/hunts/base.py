"""Base classes for hunts, which produce hunt-specific report rows and findings in a common schema."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from auditsift.functions import fields
from auditsift.functions.columns import any_of, quoted_column
from auditsift.functions.severity import parse_severity
from auditsift.operators.frames import COPIES_COLUMN, sort_rows, sort_scanned_rows
from auditsift.sinks.reports import Report
from auditsift.sources.view import run_sql

# Hunts process each account and partition date independently, so one job can cover many days.
SCOPE_COLUMNS = ("account", "dt")

# Event columns required by the hunts that target rare API calls.
SELECTED_COLUMNS = (
    *SCOPE_COLUMNS,
    "eventId",
    "eventTime",
    "eventSource",
    "eventName",
    "userIdentity",
    "sourceIPAddress",
    "userAgent",
    "errorCode",
    "requestParameters",
)

FINDING_SCHEMA = StructType(
    [
        StructField(name, TimestampType() if name == "event_time" else StringType())
        for name in (
            *SCOPE_COLUMNS,
            "hunt",
            "technique",
            "event_time",
            "eventName",
            "principal",
            "sourceIPAddress",
            "assessment",
            "severity",
        )
    ]
)

SINGLE_COPY_EXPR = f"1L AS {COPIES_COLUMN}"


class Hunt(ABC):
    """Base class for detections. Calling a hunt on events returns its sorted report rows."""

    name: str
    technique: str
    report_name: str
    # The ``linked`` column used as the finding timestamp, and the columns excluded from the report.
    time_column = "event_time"
    beyond_report: tuple[str, ...] = ()

    @abstractmethod
    def linked(self, events: DataFrame) -> DataFrame:
        """Return unsorted report rows, including ``account``, ``dt`` and all other columns needed for findings."""

    def detect(self, events: DataFrame) -> DataFrame:
        """Return unsorted report rows, including ``account`` and ``dt``."""
        return self.linked(events).drop(*self.beyond_report)

    def findings(self, events: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return one finding per report row, conforming to ``FINDING_SCHEMA``."""
        return self.as_findings(self.linked(events), *extra_columns)

    def counted_findings(self, events: DataFrame) -> DataFrame:
        """Return findings with a ``copies`` occurrence count. Subclasses may provide a cheaper implementation."""
        return self.findings(events, expr(SINGLE_COPY_EXPR))

    def on_day(self, dt: str) -> "Hunt":
        """Return this hunt configured for the single partition date ``dt``."""
        return self

    def order(self) -> list[Column]:
        """Return the report's sort keys, applied in ascending order with nulls last."""
        return []

    def rare_calls(self) -> tuple[str, ...]:
        """Return the API names this hunt is limited to, if it needs only their ``SELECTED_COLUMNS``."""
        return ()

    def report(self, events: DataFrame) -> Report:
        """Build the report with its file name, sort order and a finding struct for each row."""
        df = self.linked(events)
        return Report(
            self.report_name,
            df,
            self.order(),
            self.beyond_report,
            struct(*self._finding(df)),
        )

    def as_findings(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Conform this hunt's rows to ``FINDING_SCHEMA``, filling missing columns with null."""
        return df.select(*self._finding(df), *extra_columns)

    def _finding(self, df: DataFrame) -> list[Column]:
        def cast_or_null(field: StructField) -> Column:
            name = self.time_column if field.name == "event_time" else field.name
            return expr(
                f"try_cast({name if name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
            )

        input_columns = df.columns
        derived = {
            "hunt": lit(self.name),
            "technique": lit(self.technique),
            "severity": parse_severity(cast_or_null(FINDING_SCHEMA["assessment"])),
        }
        return [
            (derived[f.name] if f.name in derived else cast_or_null(f)).alias(f.name)
            for f in FINDING_SCHEMA
        ]

    def __call__(self, events: DataFrame) -> DataFrame:
        df = self.detect(events)
        return sort_rows(df, *self.order()) if self.order() else df


class EventHunt(Hunt):
    """A hunt that flags and assesses each event independently, even if its report adds context."""

    @abstractmethod
    def keeps(self) -> Column:
        """Return the predicate that selects events as findings."""

    def assessment(self) -> Column:
        """Return the assessment expression for matching events."""
        return lit(None).cast("string")

    def findings(self, events: DataFrame, *extra_columns: Column) -> DataFrame:
        return event_findings(events, [self], *extra_columns)

    def __call__(self, events: DataFrame) -> DataFrame:
        return sort_scanned_rows(self.detect(events), *self.order())


@dataclass(frozen=True)
class CustomHunt(Hunt):
    """A user-defined hunt backed by a DataFrame transform whose output must include ``account`` and ``dt``."""

    name: str
    technique: str
    function: Callable[[DataFrame], DataFrame]

    @staticmethod
    def from_sql(name: str, technique: str, statement: str) -> "SqlHunt":
        """Create a user-defined hunt from a Spark SQL statement."""
        return SqlHunt(name, technique, statement)

    @property
    def report_name(self) -> str:
        return self.name

    def linked(self, events: DataFrame) -> DataFrame:
        return _move_scope_columns_first(self.function(events))


@dataclass(frozen=True)
class SqlHunt(Hunt):
    """A hunt defined by a ``run_sql`` statement whose output must include ``account`` and ``dt``.

    The ``audit_log`` view contains only the days being processed. The daily run sets ``dt`` to its partition date.
    """

    name: str
    technique: str
    statement: str
    dt: str | None = None

    @property
    def report_name(self) -> str:
        return self.name

    def on_day(self, dt: str) -> "SqlHunt":
        return replace(self, dt=dt)

    def linked(self, events: DataFrame) -> DataFrame:
        return _move_scope_columns_first(run_sql(events, self.statement, self.dt))


def _move_scope_columns_first(df: DataFrame) -> DataFrame:
    return df.select(
        *SCOPE_COLUMNS,
        *[quoted_column(name) for name in df.columns if name not in SCOPE_COLUMNS],
    )


def event_findings(
    events: DataFrame, hunts: Sequence[EventHunt], *extra_columns: Column
) -> DataFrame:
    """Compute findings for multiple event hunts in a single scan with no shuffle. Supports streaming DataFrames."""
    hunt_matches = array(
        *[
            when(
                hunt.keeps(),
                struct(
                    lit(hunt.name).alias("hunt"),
                    lit(hunt.technique).alias("technique"),
                    hunt.assessment().alias("assessment"),
                ),
            )
            for hunt in hunts
        ]
    )
    matched_events = events.filter(any_of(hunt.keeps() for hunt in hunts)).select(
        *SCOPE_COLUMNS,
        fields.event_time(),
        "eventName",
        fields.principal(),
        "sourceIPAddress",
        hunt_matches.alias("_flags"),
        *extra_columns,
    )
    extra_column_names = matched_events.columns[
        len(matched_events.columns) - len(extra_columns) :
    ]
    return (
        matched_events.select("*", inline_outer("_flags"))
        .filter(col("hunt").isNotNull())
        .withColumn("severity", parse_severity("assessment"))
        .select(*FINDING_SCHEMA.names, *extra_column_names)
    )
