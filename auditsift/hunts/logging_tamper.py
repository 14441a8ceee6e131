"""T1562.008: detect changes to the audit trail itself."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match
from auditsift.functions.times import seconds_between
from auditsift.hunts.base import SCOPE_COLUMNS, EventHunt
from auditsift.operators.frames import COPIES_COLUMN, collapse_copies, explode_copies
from auditsift.operators.sequences import with_lead
from auditsift.sources.tables import load_events

TRAIL_SERVICE = "cloudtrail"
STOP, START = "StopLogging", "StartLogging"

# Calls that modify a trail, and the severity ratings of those above INFO.
TRAIL_CALLS = (
    STOP,
    START,
    "DeleteTrail",
    "UpdateTrail",
    "PutEventSelectors",
    "RemoveTags",
)
TRAIL_RATINGS = (
    ("DeleteTrail", "CRITICAL - trail destroyed"),
    (STOP, "HIGH - logging disabled"),
    ("PutEventSelectors", "MEDIUM - capture scope changed"),
    ("UpdateTrail", "MEDIUM - trail reconfigured"),
)

_TIEBREAK_COLUMNS = ("eventId", "eventName", "actor", "sourceIPAddress", "errorCode")
_NEXT_EVENT_COLUMNS = {
    "next_trail_event_time": "event_time",
    "next_trail_event": "eventName",
}


@dataclass(frozen=True)
class LoggingTamper(EventHunt):
    """Assigns a severity to each trail change and adds the next event on the same trail.

    The time from a stop to the next event only bounds the logging gap, as logging continues for a while after the call.
    """

    name = "hunt_logging_tamper"
    technique = "T1562.008"
    report_name = "03-T1562.008-impair-logging"
    beyond_report = ("principal",)

    calls: tuple[str, ...] = TRAIL_CALLS
    ratings: tuple[tuple[str, str], ...] = TRAIL_RATINGS

    def keeps(self) -> Column:
        return filters.calls_to(TRAIL_SERVICE, *self.calls) & filters.direct()

    def assessment(self) -> Column:
        return first_match(
            [(filters.named(call), rating) for call, rating in self.ratings], "INFO"
        )

    def linked(self, events: DataFrame) -> DataFrame:
        """Return the report rows, plus the ``principal`` that made each change."""
        changes = events.filter(self.keeps()).select(
            *SCOPE_COLUMNS,
            fields.event_time(),
            "eventName",
            fields.actor(),
            fields.trail_name(),
            "sourceIPAddress",
            "errorCode",
            "eventId",
            fields.principal(),
        )
        changes_with_next = with_lead(
            collapse_copies(changes),
            [*SCOPE_COLUMNS, "trail_name"],
            "event_time",
            _NEXT_EVENT_COLUMNS,
            _TIEBREAK_COLUMNS,
        )
        # For every duplicate of a row except the last, the next event is another duplicate.
        is_last_copy = col("copy_number") == col(COPIES_COLUMN)
        next_event_exprs = [
            when(is_last_copy, col(name)).otherwise(col(source)).alias(name)
            for name, source in _NEXT_EVENT_COLUMNS.items()
        ]
        return (
            explode_copies(changes_with_next)
            .select(*changes.columns, *next_event_exprs)
            .drop("eventId")
            .withColumns(
                {
                    "seconds_until_next": when(
                        filters.named(STOP),
                        seconds_between("event_time", "next_trail_event_time"),
                    ),
                    "assessment": self.assessment(),
                }
            )
        )

    def rare_calls(self) -> tuple[str, ...]:
        return self.calls

    def order(self) -> list[Column]:
        return [col("event_time")]


def hunt_logging_tamper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and assess trail changes across all accounts and days."""
    return LoggingTamper()(load_events(spark, data_dir))
