"""Test log file decoding, validation and merging against a pure Python reference implementation."""

import gzip
import json
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auditsift.definitions import build_definition_sql
from auditsift.functions.payloads import json_members
from auditsift.hunts.account_creation import AccountCreation
from auditsift.maintenance.declared_table import maintain_event_table
from auditsift.maintenance.late_deliveries import merge_files, merge_late_deliveries
from auditsift.maintenance.quarantine import quarantine_malformed, validate_log_files
from auditsift.plans.end_to_end import process_logs, raw_logs_to_reports
from auditsift.sinks.archive import write_archive
from auditsift.sinks.tables import event_table
from auditsift.sources.days import from_dt
from auditsift.sources.decode import select_all_events, decode
from auditsift.sources.layout import LogScope
from auditsift.sources.log_files import (
    list_files,
    read_events,
    read_files,
    read_listed_files,
)
from auditsift.sources.scans import HOME_REGIONS, scan_audit_logs, scan_partition_range
from auditsift.sources.tables import load_table
from auditsift.streaming.ingest import stream_ingest
from tests.builders import (
    at,
    make_event,
    make_event_df,
    make_event_table,
    make_df,
    make_log_df,
    make_log_key,
)
from tests.compare import assert_same_rows, connect, physical_plan, collect_rows
from tests.plain_logs import (
    parse_event_time,
    parse_json_object,
    get_nested_field,
    read_log_records,
)

RECORD_TIME = {"eventTime": "2025-03-01T12:00:00Z"}


@pytest.fixture(scope="module")
def elements(data_dir):
    return read_log_records(data_dir)


@pytest.fixture(scope="module")
def events(elements):
    return [record.event for record in elements if record.event]


def test_decodes_all_columns_and_preserves_payload_key_order(spark, data_dir, events):
    decoded_df = select_all_events(decode(load_table(spark, data_dir, "log_files")))
    assert_same_rows(decoded_df, make_event_df(spark, events))


def test_decoding_fuzzed_json_matches_python_parser(spark, tmp_path):
    rng = random.Random(2)
    record = {
        **RECORD_TIME,
        "userIdentity": {"type": "[x"},
        "resources": [{"ARN": "a"}],
        "readOnly": True,
    }
    valid_logs = [
        {"Records": [record, None, 7], "z": [{}]},
        {"a": {"b": [1]}, "Records": [{}, [], "{"]},
        {"Records": []},
    ]

    def generate_corrupt_json():
        # Deliberately corrupt the JSON with random character edits.
        text = json.dumps(rng.choice(valid_logs))
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "", *'{}[]",:x'])
                + text[position + rng.randrange(2) :]
            )
        return text

    files_df = make_log_df(
        spark, {make_log_key(str(i)): generate_corrupt_json() for i in range(6000)}
    )
    pq.write_table(files_df.toArrow(), tmp_path / "log_files.parquet")
    expected = read_log_records(str(tmp_path))

    assert_same_rows(
        decode(files_df).select("source_file", "record_index", "reason"),
        [row[:3] for row in expected],
    )
    assert_same_rows(
        select_all_events(decode(files_df)),
        make_event_df(spark, [row.event for row in expected if row.event]),
    )
    for body, size in collect_rows(
        files_df.select("body", F.size(json_members("body")))
    ):
        assert (size or 0) == len(parse_json_object(body)), body


def test_preserves_duplicate_keys_in_payload(spark):
    files_df = make_log_df(
        spark, {make_log_key("a"): '{"Records": [{"responseElements": {"a":1,"a":2}}]}'}
    )
    assert collect_rows(
        select_all_events(decode(files_df)).select("responseElements")
    ) == [('{"a":1,"a":2}',)]


def test_scan_decodes_every_object(spark, data_dir, events):
    def flatten_event(event):
        user = parse_json_object(event["requestParameters"]).get("userName")
        passthrough_columns = "account region dt source_file eventId eventTime eventSource eventName sourceIPAddress errorCode"
        return (
            *[event[name] for name in passthrough_columns.split()],
            event["readOnly"],
            *[
                get_nested_field(event, "userIdentity", name)
                for name in ("type", "userName", "arn")
            ],
            get_nested_field(
                event,
                "userIdentity",
                "sessionContext",
                "attributes",
                "mfaAuthenticated",
            ),
            get_nested_field((event["resources"] or [None])[0], "arn"),
            get_nested_field(event, "tlsDetails", "tlsVersion"),
            (
                user
                if isinstance(user, str)
                else json.dumps(user) if isinstance(user, int | float) else None
            ),
        )

    assert_same_rows(scan_audit_logs(spark, data_dir), map(flatten_event, events))


def test_range_scan_matches_filtered_full_scan(spark, data_dir, events):
    events_by_partition = defaultdict(list)
    for event in events:
        if (
            event["region"] in HOME_REGIONS
            and "2025/03/16" <= event["dt"] <= "2025/03/31"
        ):
            events_by_partition[event["account"], event["region"], event["dt"]].append(
                event
            )

    def summarize(group):
        times = [
            time for event in group if (time := parse_event_time(event["eventTime"]))
        ]
        files = {event["source_file"] for event in group}
        return (
            len(files),
            len(group),
            min(times, default=None),
            max(times, default=None),
        )

    expected = [
        (*partition, *summarize(group))
        for partition, group in events_by_partition.items()
    ]
    assert_same_rows(scan_partition_range(spark, data_dir), expected)


def test_range_scan_lists_only_selected_partitions(spark, tmp_path):
    keys = [
        make_log_key("a", "2025/02/28"),
        make_log_key("b", "2025/03/01"),
        make_log_key("c", "2025/03/01", "eu-west-1"),
    ]
    root = str(tmp_path)
    write_archive(make_log_df(spark, dict.fromkeys(keys, [])), root)

    def list_file_names(*scope_args):
        return sorted(
            key.rsplit("/", 1)[1][0]
            for key, *_ in collect_rows(list_files(spark, root, LogScope(*scope_args)))
        )

    assert list_file_names(["us-east-1", "nowhere"], "2025/02/27", "2025/03/01") == [
        "a",
        "b",
    ]
    assert list_file_names(["eu-west-1"], "2025/03/01") == ["c"]
    assert list_file_names(["*"], "2025/03/01", "2025/03/01") == []
    assert list_file_names([], "2025/03/01", "2025/03/01") == []
    assert list_file_names(["us-east-1"], "2025/03/02", "2025/03/01") == []
    assert (
        read_events(
            spark, root, LogScope(["us-east-1"], "2024/01/01", "2024/01/09")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="real dates"):
        LogScope(["us-east-1"], "2025/02/30")


def test_reads_special_file_names_and_preserves_delivery_time(spark, tmp_path):
    names = ["a", "_b", ".c", "x_20250301T12:00Z", "{d,e}*", "f %20ü"]
    files_df = make_log_df(spark, {make_log_key(name): [RECORD_TIME] for name in names})
    write_archive(files_df, str(tmp_path))

    assert_same_rows(read_files(spark, str(tmp_path)), files_df)


def test_preserves_value_containing_marker_from_another_run(spark):
    (marker,) = set(
        re.findall(
            "m[0-9a-f]{24}",
            physical_plan(decode(make_log_df(spark, {make_log_key("a"): []}))),
        )
    )
    files_df = make_log_df(
        spark, {make_log_key("a"): [{"userIdentity": {"userName": f"admin{marker}{{"}}]}
    )

    assert collect_rows(
        select_all_events(decode(files_df)).select("userIdentity.userName")
    ) == [(f"admin{marker}{{",)]


def test_reads_only_files_in_supplied_listing(spark, tmp_path):
    write_archive(
        make_log_df(
            spark, {make_log_key("listed"): "text", make_log_key("unlisted"): "other"}
        ),
        str(tmp_path),
    )
    keys = [make_log_key("listed"), make_log_key("gone"), "AWSLogs/"]
    listing_df = make_df(
        spark, "object_key size_bytes modified_at", [(key, 9, at(0)) for key in keys]
    )

    assert_same_rows(
        read_listed_files(listing_df, str(tmp_path)),
        [(keys[0], at(0), "text"), (keys[1], at(0), None)],
    )


def test_quarantine_lists_all_validation_failures(spark, data_dir, elements):
    expected = [record[:3] for record in elements if record.reason]
    assert {reason for *_, reason in expected} == {
        "unreadable_file",
        "not_object",
        "bad_identity",
        "bad_time",
    }
    assert_same_rows(quarantine_malformed(spark, data_dir), expected)


def test_quarantines_corrupt_archives_and_invalid_records(spark, tmp_path):
    valid_gzip = gzip.compress(
        json.dumps({"Records": [RECORD_TIME, {"eventTime": "soon"}]}).encode()
    )
    # Deliberately include truncated and uncompressed archives.
    for name, content in {
        "whole": valid_gzip,
        "cut": valid_gzip[:-9],
        "plain": b"{}",
        "off/layout": valid_gzip,
    }.items():
        path = tmp_path / "logs" / make_log_key(name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    result = validate_log_files(
        read_files(spark, str(tmp_path / "logs")), str(tmp_path / "quarantine")
    )

    assert result.events.dtypes == make_event_df(spark, []).dtypes
    assert result.events.count() == 1
    assert_same_rows(
        result.quarantine.read(spark).select("source_file", "reason", "content"),
        [
            (make_log_key("whole"), "bad_time", '{"eventTime":"soon"}'),
            (make_log_key("cut"), "unreadable_file", None),
            (make_log_key("plain"), "unreadable_file", None),
        ],
    )


def test_pipeline_runs_hunts_on_valid_records(spark, data_dir, elements):
    connection = connect(data_dir)
    connection.register(
        "audit_events",
        make_event_table([record.event for record in elements if not record.reason]),
    )
    expected = connection.sql(f"""
        SELECT dt, hunt, event_count, count(account), count(*) FILTER (severity IN ('HIGH', 'CRITICAL')),
          count(DISTINCT account)
        FROM (SELECT dt, count(*) AS event_count FROM audit_events GROUP BY dt)
        CROSS JOIN ({build_definition_sql("pack_hunts")})
        LEFT JOIN ({build_definition_sql("findings")}) USING (dt, hunt)
        GROUP BY ALL
    """).fetchall()
    assert_same_rows(raw_logs_to_reports(spark, data_dir), expected)


def test_pipeline_is_idempotent(spark, tmp_path):
    create_user_event = {
        **RECORD_TIME,
        "eventSource": "iam.x",
        "eventName": "CreateUser",
        "userIdentity": {"type": "Root"},
    }
    files_df = make_log_df(spark, {make_log_key("a"): [create_user_event, 7]})
    for _ in range(2):
        counts_df = process_logs(files_df, str(tmp_path), [AccountCreation()])

    assert collect_rows(counts_df) == [
        ("2025/03/01", "hunt_account_creation", 1, 1, 0, 1)
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert [
        len(path.read_text().splitlines())
        for path in (tmp_path / "reports").glob("*/*")
    ] == [2]


def compute_expected_merge(data_dir, events, in_scope=lambda partition: True):
    """Return the existing and inserted row counts per (account, region, day) partition."""

    def get_partition(event):
        return event["account"], event["region"], event["dt"]

    existing_rows = [
        row
        for row in pq.read_table(f"{data_dir}/audit_events.parquet").to_pylist()
        if in_scope(get_partition(row))
    ]
    loaded_files = {event["source_file"] for event in existing_rows}
    seen_keys = {(event["account"], event["eventId"]) for event in existing_rows}
    inserted_counts = Counter()
    for event in events:
        dedup_key = event["account"], event["eventId"]
        is_new = event["source_file"] not in loaded_files and (
            event["eventId"] is None or dedup_key not in seen_keys
        )
        if is_new and in_scope(get_partition(event)):
            inserted_counts[get_partition(event)] += 1
            seen_keys.add(dedup_key)
    return Counter(map(get_partition, existing_rows)), inserted_counts


def test_merge_inserts_each_new_event_once(spark, data_dir, events):
    before, inserted = compute_expected_merge(data_dir, events)

    expected = [
        (*key, before[key], inserted[key], after)
        for key, after in (before + inserted).items()
    ]
    assert_same_rows(merge_late_deliveries(spark, data_dir), expected)


def test_table_maintenance_enforces_scope_and_retention(spark, data_dir, events):
    def in_scope(partition):
        _, region, dt = partition
        return (
            region in HOME_REGIONS
            and from_dt(dt)
            and "2025/02/12" <= dt <= "2025/03/18"
        )

    keys = pq.read_table(f"{data_dir}/log_files.parquet")["object_key"].to_pylist()
    key_pattern = (
        r"AWSLogs/(\d{12})/CloudTrail/([^/]+)/(\d{4}/\d\d/\d\d)/[^/]+\.json\.gz"
    )
    partitions = {
        *compute_expected_merge(data_dir, [])[0],
        *[match.groups() for key in keys if (match := re.fullmatch(key_pattern, key))],
    }
    row_counts = sum(compute_expected_merge(data_dir, events, in_scope), Counter())
    loaded_counts = Counter()
    for partition in partitions:
        _, region, dt = partition
        state = (
            "outside"
            if not in_scope(partition)
            else "expired" if dt < "2025/02/17" else "kept"
        )
        loaded_counts[dt, region, state] += row_counts[partition]

    assert {state for *_, state in loaded_counts} == {"outside", "expired", "kept"}
    assert_same_rows(
        maintain_event_table(spark, data_dir),
        [
            (*key, count, count * (key[2] == "kept"))
            for key, count in loaded_counts.items()
        ],
    )


def test_merge_is_resumable_and_idempotent(spark, tmp_path):
    table = event_table(str(tmp_path))
    table.replace_folders(
        make_event_df(spark, [make_event("s3:ListBuckets", -86400, eventId="old")])
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    initial_logs = {make_log_key("z"): [{"eventID": "new"}, {}, {"eventID": "old"}]}
    all_logs = initial_logs | {
        make_log_key("a", "2025/03/02"): [{"eventID": "new"}, {}, {}]
    }

    merge_files(make_log_df(spark, initial_logs), table)
    assert merge_files(make_log_df(spark, all_logs), table).count() == 2
    assert merge_files(make_log_df(spark, all_logs), table).count() == 0

    assert original_files < set(tmp_path.rglob("*.parquet"))
    assert_same_rows(
        table.read(spark).select("eventId", "dt"),
        [
            ("old", "2025/02/28"),
            ("new", "2025/03/01"),
            (None, "2025/03/01"),
            (None, "2025/03/02"),
            (None, "2025/03/02"),
        ],
    )


def test_merge_ignores_task_output_from_killed_job(spark, tmp_path):
    files_df = make_log_df(spark, {make_log_key("a"): [{"eventID": "new"}]})
    merge_files(
        files_df,
        event_table(
            str(tmp_path / "_temporary" / "0" / "task_202503011200_0001_m_000000")
        ),
    )
    table = event_table(str(tmp_path))

    merge_files(files_df, table)

    assert table.read(spark).count() == 1


def test_stream_ingest_deduplicates_events(spark, data_dir, events):
    files_by_event = defaultdict(set)
    for event in events:
        if event["eventId"] is not None and (
            time := parse_event_time(event["eventTime"])
        ):
            files_by_event[
                event["account"], event["eventId"], time, event["eventName"]
            ].add(event["source_file"])

    rows = collect_rows(stream_ingest(spark, data_dir))

    assert_same_rows([row[:4] for row in rows], files_by_event)
    assert all(row[4] in files_by_event[row[:4]] for row in rows)
