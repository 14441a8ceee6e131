"""Test streaming-specific behavior: late data, state eviction and batch replay after a restart."""

import os
import uuid
from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq

from auditsift.functions.times import DAY, HOUR
from auditsift.sinks.archive import write_archive
from auditsift.streaming.detectors import (
    activity_sessions,
    discovery_bursts,
    quick_grants,
    unrestored_trails,
)
from auditsift.streaming.feed import (
    UNBOUNDED_LATENESS_SECONDS,
    append_to_table,
    stream_events,
)
from auditsift.streaming.ingest import Ingest
from auditsift.streaming.refresh import DayRefreshJob
from auditsift.streaming.replay import replay_to_table
from tests.builders import (
    ACCOUNT,
    NOON,
    at,
    make_event,
    make_event_df,
    make_event_table,
    make_log_df,
    make_log_key,
)
from tests.compare import assert_same_rows, collect_rows


class StreamingJobRunner:
    """Run a streaming detector, restarting it from its checkpoint for each input file."""

    def __init__(self, spark, base_dir, transform):
        self.spark, self.folder = spark, base_dir
        (base_dir / "inbox").mkdir()
        self.rows = transform(stream_events(spark, str(base_dir / "inbox")))
        self.state_rows = 0

    def deliver(self, *events):
        """Write the events to an input file, run the query and return all output rows so far."""
        pq.write_table(
            make_event_table(list(events)),
            self.folder / "inbox" / f"{uuid.uuid4()}.parquet",
        )
        writer = append_to_table(
            self.rows, str(self.folder / "table"), str(self.folder / "checkpoint")
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        self.state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return collect_rows(
            self.spark.read.schema(self.rows.schema).parquet(str(self.folder / "table"))
        )


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a failure just before the last batch commits."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_watermark_advance_emits_alert_unless_late_event_restores_logging(
    spark, tmp_path
):
    def make_trail_event(action, seconds, trail):
        return make_event(
            f"cloudtrail:{action}Logging", seconds, request={"name": trail}
        )

    job = StreamingJobRunner(
        spark, tmp_path, partial(unrestored_trails, lateness_seconds=HOUR)
    )

    assert (
        job.deliver(
            make_trail_event("Stop", 30, "a"),
            make_trail_event("Stop", 30, "b"),
            make_event("s3:ListBuckets", HOUR),
        )
        == []
    )
    alerts = job.deliver(
        make_trail_event("Start", 930, "a"),
        make_trail_event("Start", 931, "b"),
        make_event("s3:ListBuckets", 2 * HOUR),
    )

    assert alerts == [(ACCOUNT, "b", at(30), at(930))]
    assert job.state_rows == 0


def test_quick_grants_joins_out_of_order_events_and_evicts_state(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, partial(quick_grants, lateness_seconds=HOUR)
    )

    assert (
        job.deliver(make_event("iam:PutUserPolicy", 300.9, request={"userName": "new"}))
        == []
    )
    pairs = job.deliver(
        make_event("iam:CreateUser", request={"userName": "new"}),
        make_event("s3:ListBuckets", 2 * HOUR),
    )

    assert [pair[1:6] for pair in pairs] == [("ana", "new", at(0), at(300.9), 300)]
    assert job.state_rows == 0


def test_invalid_and_future_timestamps_do_not_make_other_events_late(spark, tmp_path):
    invalid_time_event = make_event("s3:ListBuckets", 400 * DAY, eventTime="unknown")
    future_event = make_event("s3:ListBuckets", eventTime="2099-01-01T00:00:00Z")
    job = StreamingJobRunner(
        spark, tmp_path, partial(activity_sessions, lateness_seconds=HOUR)
    )

    assert (
        job.deliver(make_event("s3:ListBuckets"), invalid_time_event, future_event)
        == []
    )
    sessions = job.deliver(
        make_event("s3:ListBuckets", 5), make_event("s3:ListBuckets", DAY, user=None)
    )

    assert [session[3:6] for session in sessions] == [(at(0), at(5), 2)]
    sessions = job.deliver({"delivered_at": datetime(2100, 1, 1, tzinfo=UTC)})
    assert sorted(session[3] for session in sessions) == [at(0), datetime(2099, 1, 1)]


def test_preserves_event_times_around_unix_epoch(spark):
    epoch_offset = (datetime(1970, 1, 1) - NOON).total_seconds()
    delivered_at = NOON.replace(tzinfo=UTC)
    events_df = make_event_df(
        spark,
        [
            make_event(
                f"cloudtrail:{action}Logging",
                epoch_offset + seconds,
                request={"name": "main"},
                delivered_at=delivered_at,
            )
            for action, seconds in [
                ("Stop", -DAY),
                ("Start", 900 - DAY),
                ("Stop", 0),
                ("Start", 10 * HOUR),
            ]
        ],
    )

    alerts_df = replay_to_table(
        events_df,
        partial(unrestored_trails, lateness_seconds=UNBOUNDED_LATENESS_SECONDS),
    )
    sessions_df = replay_to_table(
        events_df,
        partial(activity_sessions, lateness_seconds=UNBOUNDED_LATENESS_SECONDS),
    )

    assert collect_rows(alerts_df.select("stop_time")) == [(at(epoch_offset),)]
    assert_same_rows(
        sessions_df.select("first_time", "calls"),
        [
            (at(epoch_offset - DAY), 2),
            (at(epoch_offset), 1),
            (at(epoch_offset + 10 * HOUR), 1),
        ],
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, partial(activity_sessions, lateness_seconds=HOUR)
    )

    assert (
        job.deliver(make_event("s3:ListBuckets"), make_event("s3:ListBuckets", 1800))
        == []
    )
    sessions = job.deliver(
        make_event("s3:PutBucketAcl", 900), make_event("s3:ListBuckets", DAY, user=None)
    )

    assert [session[3:] for session in sessions] == [(at(0), at(1800), 3, 0, 1)]
    assert job.state_rows == 0


def test_closed_window_is_emitted_once(spark, tmp_path):
    burst = [make_event(f"ec2:List{name}", 10) for name in "ABC"]
    job = StreamingJobRunner(
        spark, tmp_path, partial(discovery_bursts, lateness_seconds=HOUR)
    )

    initial_output = job.deliver(*burst, make_event("s3:PutBucketAcl", DAY))
    remove_last_commit(tmp_path / "checkpoint")

    assert len(initial_output) == 1
    assert job.deliver(*burst) == job.deliver(*burst) == initial_output
    assert job.state_rows == 0


def test_refresh_updates_findings_and_counts_replayed_batch_once(spark, tmp_path):
    job = DayRefreshJob(str(tmp_path))
    job.absorb(
        spark,
        make_event_df(
            spark, [make_event("iam:PutUserPolicy", 9, request={"userName": "new"})]
        ),
        0,
    )
    late_df = make_event_df(
        spark, [make_event("iam:CreateUser", request={"userName": "new"})]
    )
    job.absorb(spark, late_df, 1)
    job.absorb(spark, late_df, 1)

    assert collect_rows(
        job.findings.read(spark).select("severity", "related_time")
    ) == [("MEDIUM", at(0))]


def test_ingest_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    def make_record(event_id):
        return {"eventID": event_id, "eventTime": "2025-03-01T12:00:00Z"}

    log_dir = str(tmp_path / "logs")
    job = Ingest(str(tmp_path / "store"))

    def write_and_ingest(files):
        write_archive(make_log_df(spark, files), log_dir)
        job.load(spark, log_dir)

    write_and_ingest(
        {
            make_log_key("a"): [
                make_record("1"),
                make_record("1"),
                make_record(None),
                make_record(None),
                {"eventID": "2"},
            ],
            make_log_key("b"): "{",
        }
    )
    remove_last_commit(tmp_path / "store" / "checkpoint")
    write_and_ingest(
        {make_log_key("c", "2025/03/02"): [make_record("1"), make_record("3")]}
    )

    assert_same_rows(
        job.events.read(spark).select("eventId", "dt"),
        [("1", "2025/03/01"), ("3", "2025/03/02")],
    )
    assert_same_rows(
        job.quarantine.read(spark)
        .filter("content IS NOT NULL")
        .select("record_index", "reason"),
        [
            (2, "no_event_id"),
            (3, "no_event_id"),
            (4, "bad_time"),
            (-1, "unreadable_file"),
        ],
    )


def test_ingest_loads_restored_file_regardless_of_age(spark, tmp_path):
    log_dir = tmp_path / "logs"
    job = Ingest(str(tmp_path / "store"))
    for name, seconds in {"new": 0, "newer": DAY, "restored": -400 * DAY}.items():
        record = {"eventID": name, "eventTime": "2024-01-01T00:00:00Z"}
        write_archive(make_log_df(spark, {make_log_key(name): [record]}), str(log_dir))
        os.utime(
            log_dir / make_log_key(name),
            (0, at(seconds).replace(tzinfo=UTC).timestamp()),
        )
        job.load(spark, str(log_dir))

    assert ("restored", at(-400 * DAY)) in collect_rows(
        job.events.read(spark).select("eventId", "delivered_at")
    )
