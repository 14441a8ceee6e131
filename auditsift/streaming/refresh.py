"""Keep the findings of correlation hunts up to date, no matter how late events arrive.

These hunts correlate events across a whole day, so a late event can change findings that are already stored.
Instead of keeping streaming state, each micro-batch recomputes the findings for its affected accounts and days.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType, TimestampType

from auditsift.hunts.auth_anomalies import AuthAnomalies
from auditsift.hunts.base import FINDING_SCHEMA, SCOPE_COLUMNS
from auditsift.hunts.logging_tamper import LoggingTamper
from auditsift.hunts.pack import picked_calls
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.operators.frames import union_all
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.schema import EVENT_SCHEMA
from auditsift.sinks.tables import DailyTable
from auditsift.sources.days import list_partition_days
from auditsift.sources.tables import load_events
from auditsift.streaming.feed import batch_table, store_batch
from auditsift.streaming.replay import replay
from auditsift.workspace import checkpoint, scratch_folder

RELATED_FINDING_SCHEMA = StructType(
    [*FINDING_SCHEMA, StructField("related_time", TimestampType())]
)


def correlated_findings(events: DataFrame) -> DataFrame:
    """Run the three correlation hunts and return each finding with the timestamp of its related event."""
    escalation_hunt = PrivilegeEscalation()
    tamper_hunt = LoggingTamper()
    auth_hunt = AuthAnomalies()
    candidate_calls = picked_calls(events, [escalation_hunt, tamper_hunt])
    return union_all(
        [
            escalation_hunt.findings(
                candidate_calls, col("created_time").alias("related_time")
            ),
            tamper_hunt.as_findings(
                tamper_hunt.linked(candidate_calls),
                col("next_trail_event_time").alias("related_time"),
            ),
            auth_hunt.as_findings(
                auth_hunt.detect(events),
                col("ip_first_seen_today").alias("related_time"),
            ),
        ]
    )


@dataclass(frozen=True)
class DayRefreshJob:
    """An incremental refresh job that stores its events, findings and checkpoint under ``root``."""

    root: str

    @property
    def events(self) -> DailyTable:
        """The table of all events received so far."""
        return batch_table(f"{self.root}/events", EVENT_SCHEMA, "dt")

    @property
    def findings(self) -> DailyTable:
        """The table of findings computed from the stored events."""
        return DailyTable(f"{self.root}/findings", RELATED_FINDING_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that refreshes findings from a stream of events."""
        dated_events = stream.filter(col("dt").isNotNull())
        stream_writer = dated_events.writeStream.foreachBatch(
            partial(self.absorb, stream.sparkSession)
        )
        return stream_writer.option("checkpointLocation", f"{self.root}/checkpoint")

    def absorb(self, spark: SparkSession, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and recompute the findings for its accounts and days. This is idempotent."""
        affected_keys = broadcast_if_small(batch_df.select(*SCOPE_COLUMNS).distinct())
        if not (days := list_partition_days(affected_keys)):
            return
        is_retry = any(
            stored_batch_id == str(batch_id)
            for _, stored_batch_id in self.events.folders(spark, days)
        )
        store_batch(self.events, batch_df, batch_id)
        stored_events = self.events.read(spark, days)
        if is_retry:
            # The previous attempt may have failed while overwriting these days' findings, so recompute them all.
            updated_findings = correlated_findings(stored_events)
        else:
            unaffected_findings = checkpoint(
                lookup_join(
                    self.findings.read(spark, days),
                    affected_keys,
                    SCOPE_COLUMNS,
                    "left_anti",
                )
            )
            updated_findings = unaffected_findings.unionByName(
                correlated_findings(
                    lookup_join(
                        stored_events, affected_keys, SCOPE_COLUMNS, "left_semi"
                    )
                )
            )
        self.findings.replace_days(updated_findings, days)


def stream_refresh_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the refresh job, which corrects stored findings as late events arrive."""
    job = DayRefreshJob(scratch_folder(spark, "refresh"))
    replay(load_events(spark, data_dir), job.writer)
    return job.findings.read(spark)
