"""End-to-end tests that chain CLI commands into typical workflows."""

import re
from pathlib import Path

import pytest

from auditsift.catalog import discover_queries
from auditsift.cli import main
from auditsift.sinks.archive import write_archive
from auditsift.sources.days import list_partition_days
from tests.builders import make_log_df, make_log_key


def record(event_name, day):
    """Build a synthetic log record for an IAM API call."""
    return {
        "eventID": f"{event_name}{day}",
        "eventTime": f"2025-03-0{day}T12:00:00Z",
        "eventSource": "iam.cloud.example",
        "eventName": event_name,
        "userIdentity": {"type": "IAMUser", "userName": "ana"},
        "requestParameters": {"userName": "new"},
    }


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a temporary directory with two days of logs under ``logs``."""
    files = {
        make_log_key("a", f"2025/03/0{day}"): [
            record("CreateUser", day),
            record("PutUserPolicy", day),
        ]
        for day in "12"
    }
    write_archive(make_log_df(spark, files), str(tmp_path / "logs"))

    def run_command(command):
        return (
            main(command.replace("@", str(tmp_path)).split()),
            capsys.readouterr().out,
        )

    return run_command


def test_hunt_reads_raw_logs_and_exits_nonzero_if_any_hunt_fails(run, tmp_path):
    (tmp_path / "typo.sql").write_text("SELECT account, dt, nothing FROM audit_log")

    exit_code, stdout = run(
        "hunt 2025/03/02 --logs @/logs --out @/reports --sql @/typo.sql"
    )

    assert exit_code == 1
    assert (
        "hunt_privilege_escalation: SUCCEEDED, 1 rows, 0 KB" in stdout
        and "typo: FAILED" in stdout
    )
    assert len(list(tmp_path.glob("reports/2025-03-02/*.csv"))) == 6


def test_process_respects_date_range(run, tmp_path):
    exit_code, stdout = run(
        "process --logs @/logs --out @/out --first-day 2025/03/01 --last-day 2025/03/01"
    )

    assert (
        exit_code == 0
        and "2025/03/01 hunt_account_creation: 1 findings, 0 serious" in stdout
    )
    assert [
        report_dir.name for report_dir in (tmp_path / "out" / "reports").iterdir()
    ] == ["2025-03-01"]


def test_merged_events_can_be_queried_backfilled_and_expired(run, tmp_path):
    (tmp_path / "ids.sql").write_text("SELECT eventId FROM audit_log WHERE dt = :dt")

    assert run("merge --logs @/logs --events @/events --first-day 2025/03/02") == (
        0,
        "2 events inserted\n",
    )
    assert run("merge --logs @/logs --events @/events") == (0, "2 events inserted\n")
    assert "CreateUser1" in run("sql @/ids.sql --events @/events --day 2025/03/01")[1]
    assert run("backfill --events @/events --store @/store") == (
        0,
        "hunted: 2025/03/01 2025/03/02\n",
    )
    assert run("expire --events @/events --name recent_events --keep-days 1") == (
        0,
        "expired: 2025/03/01\n",
    )
    assert run("expire --events @/events --keep-days 1") == (0, "expired:\n")
    assert (
        "CreateUser1" not in run("sql @/ids.sql --events @/events --day 2025/03/01")[1]
    )


def test_commands_respect_declared_table_properties(run, tmp_path):
    (tmp_path / "ids.sql").write_text(
        "SELECT eventId FROM audit_log WHERE dt = '__DT__'"
    )
    run(
        "declare --events @/events --regions us-east-1 --first-day 2025/03/02 --keep-days 2"
    )

    assert run("merge --logs @/logs --events @/events") == (0, "2 events inserted\n")
    assert re.match(
        r"ids: SUCCEEDED, 2 rows, [1-9]\d* KB",
        run("folder 2025/03/02 --events @/events --sql @ --out @/r")[1],
    )
    assert run("expire --events @/events --last-day 2025/03/03") == (0, "expired:\n")
    assert run("expire --events @/events") == (0, "expired: 2025/03/02\n")


@pytest.mark.parametrize("source", ["--events", "--logs"])
def test_missing_input_directory_exits_with_error(run, source):
    with pytest.raises(SystemExit, match="no folder"):
        run(f"hunt 2025/03/02 {source} @/typo --out @/reports")


def test_streaming_detectors_consume_ingested_events(run, spark, tmp_path):
    run("stream ingest --source @/logs --out @/store --once")
    for _ in range(2):
        run("stream grants --source @/store/events --out @/grants --once")
    run("stream findings --source @/store/events --out @/findings --once")

    assert spark.read.parquet(str(tmp_path / "grants" / "table")).count() == 2
    assert list_partition_days(
        spark.read.parquet(str(tmp_path / "findings" / "table"))
    ) == ["2025/03/01", "2025/03/02"]


def test_every_query_is_documented():
    markdown = (Path(__file__).parent.parent / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \| `", markdown, re.MULTILINE)) == set(
        discover_queries()
    )


def test_queries_are_listed_and_run(run, spark, data_dir, tmp_path):
    assert "delivery_lag " in run("list")[1]
    run(f"query delivery_lag --data {data_dir} --out @/lags")
    assert spark.read.parquet(str(tmp_path / "lags")).count() > 0
