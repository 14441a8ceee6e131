"""Tests for the hunts, their configuration and their reports, based on a hand-written intrusion scenario."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, lit, nullif

from auditsift.definitions import build_definition_sql
from auditsift.explore.groups import buckets_by_breadth
from auditsift.explore.selections import change_timeline
from auditsift.explore.values import call_ratings
from auditsift.functions import fields
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.auth_anomalies import AuthAnomalies
from auditsift.hunts.base import CustomHunt
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.hunts.pack import DEFAULT_HUNTS, get_findings, get_counted_findings
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.hunts.rule_table import apply_rules
from auditsift.plans.daily import run_day, sink_findings_csv
from auditsift.plans.sql_folder import run_folder, run_sql_folder
from auditsift.plans.summary import CANARY_HUNT, hunt_run_summary
from auditsift.schema import EVENT_SCHEMA
from auditsift.sinks.reports import Report, write_reports
from auditsift.sources.days import today
from auditsift.sources.tables import SCHEMAS, load_events
from auditsift.sources.view import run_sql
from auditsift.visibility.lateness import late_finding_changes
from auditsift.visibility.outages import find_blind_windows
from tests.builders import ACCOUNT, at, make_event, make_event_df, settings
from tests.compare import (
    assert_same_rows,
    connect,
    query_sql_definition,
    physical_plan,
    collect_rows,
)

PARTITION_DATE = "2025/03/01"
ADMIN_POLICY_ARN = "arn:aws:iam::aws:policy/AdministratorAccess"
# Synthetic assumed-role session. This type of caller has an ARN but no user name.
SESSION_ARN = f"arn:aws:sts::{ACCOUNT}:assumed-role/deploy/job"

# Synthetic intrusion: run discovery calls, create an admin user, then disable CloudTrail logging for a minute.
INTRUSION_CALLS = [
    make_event("sts:GetCallerIdentity", -110),
    make_event("iam:ListUsers", -100),
    make_event("iam:ListRoles", -90),
    make_event("iam:ListUsers", 190),
    make_event("s3:ListBuckets", 200),
    make_event("ec2:DescribeInstances", 210),
    make_event("console:GetAccountColor", 220, errorCode="AccessDenied"),
    make_event(
        "sts:AssumeRole",
        230,
        user=None,
        identity={"type": "AWSService", "invokedBy": "ec2.cloud.example"},
    ),
    make_event("iam:CreateUser", 272, request={"userName": "new"}),
    make_event(
        "iam:AttachUserPolicy",
        274,
        request={"userName": "new", "policyArn": ADMIN_POLICY_ARN},
    ),
    make_event("iam:CreateAccessKey", 281, request={"userName": "new"}),
    make_event("cloudtrail:StopLogging", 324, request={"name": "main"}),
    make_event("cloudshell:SendHeartBeat", 377, readOnly="true"),
    make_event("cloudtrail:StartLogging", 385, request={"name": "main"}),
]


@pytest.fixture(scope="module")
def intrusion(spark):
    return make_event_df(spark, INTRUSION_CALLS[::-1])


def test_daily_run_writes_intrusion_reports(intrusion, tmp_path):
    outcomes, findings_df = run_day(intrusion, str(tmp_path), PARTITION_DATE)

    def read_report(hunt_index):
        text = (
            tmp_path / "2025-03-01" / f"{DEFAULT_HUNTS[hunt_index].report_name}.csv"
        ).read_text()
        return (
            text.replace(f'"{ACCOUNT}",', "").replace("198.51.100.7", "ip").splitlines()
        )

    assert [(outcome.status, outcome.rows) for outcome in outcomes] == [
        ("SUCCEEDED", n) for n in (2, 1, 2, 2, 0, 0)
    ]
    assert read_report(0)[1:] == [
        '"2025-03-01T12:04:32Z","CreateUser","ana",,"new",,"ip",',
        '"2025-03-01T12:04:41Z","CreateAccessKey","ana",,"new",,"ip",',
    ]
    assert read_report(1)[1:] == [
        f'"2025-03-01 12:04:34.000 UTC","AttachUserPolicy","ana","new","{ADMIN_POLICY_ARN}","ip",'
        '"2025-03-01 12:04:32.000 UTC","2","HIGH - admin policy"'
    ]
    assert read_report(2)[1:] == [
        '"2025-03-01 12:05:24.000 UTC","StopLogging","ana","main","ip",,'
        '"2025-03-01 12:06:25.000 UTC","StartLogging","61","HIGH - logging disabled"',
        '"2025-03-01 12:06:25.000 UTC","StartLogging","ana","main","ip",,,,,"INFO"',
    ]
    assert read_report(3)[1:] == [
        '"2025-03-01 11:55:00.000 UTC","ana","ip","3","3","2","GetCallerIdentity, ListRoles, ListUsers","LOW"',
        '"2025-03-01 12:00:00.000 UTC","ana","ip","3","3","3","DescribeInstances, ListBuckets, ListUsers","LOW"',
    ]
    assert read_report(4) == [
        '"account","event_time","eventName","principal","principal_type","sourceIPAddress","errorCode",'
        '"mfa","console_mfa","ip_first_seen_today","assessment"'
    ]
    assert len(read_report(5)) == 1
    assert_same_rows(findings_df, get_findings(intrusion))
    assert "Exchange" not in physical_plan(findings_df), "no hunt runs a second time"


def test_blind_window_counts_events_recorded_after_stop_logging(intrusion):
    assert collect_rows(find_blind_windows(intrusion)) == [
        (ACCOUNT, "main", at(324), at(385), 61, 1, 53)
    ]


def test_failing_hunts_do_not_block_other_reports(intrusion, tmp_path):
    failing_hunt = CustomHunt.from_sql(
        "crashing",
        "T0",
        "SELECT account, dt, raise_error(eventName) AS x FROM audit_log",
    )
    valid_hunt = CustomHunt.from_sql(
        "own",
        "T1",
        "SELECT * FROM audit_log WHERE dt = :dt AND eventName = 'ListRoles'",
    )

    outcomes = run_day(
        intrusion,
        str(tmp_path),
        PARTITION_DATE,
        [CANARY_HUNT, failing_hunt, valid_hunt],
    ).outcomes

    assert [(outcome.status, outcome.rows) for outcome in outcomes] == [
        ("FAILED", None)
    ] * 2 + [("SUCCEEDED", 1)]
    assert "no_such_column" in outcomes[0].reason
    assert [path.name for path in tmp_path.glob("*/*")] == ["own.csv"]


def test_run_date_defaults_to_today_and_rerun_overwrites_report(spark, tmp_path):
    creation = make_event("iam:CreateUser", dt=today())
    for copies in (3, 0):
        run_day(
            make_event_df(spark, [creation] * copies),
            str(tmp_path),
            hunts=[AccountCreation()],
        )
        (report_path,) = (tmp_path / creation["dt"].replace("/", "-")).iterdir()
        assert len(report_path.read_text().splitlines()) == 1 + copies


def test_skipping_duplicates_preserves_distinct_findings_and_avoids_join_explosion(
    spark,
):
    def make_iam_call(target, name, seconds, **columns):
        return make_event(
            f"iam:{name}", seconds, request={"userName": target}, **columns
        )

    calls = [
        make_iam_call("busy", name, seconds)
        for name in ("CreateUser", "PutUserPolicy")
        for seconds in range(0, 1000, 10)
    ]
    calls += [
        make_iam_call("edge", "CreateUser", 2000),
        *[
            make_iam_call("edge", "PutUserPolicy", 2000 + gap)
            for gap in (-1, 0, 300.9, 301)
        ],
    ]
    calls += [
        make_iam_call(None, "CreateUser", 3000),
        make_iam_call(None, "PutUserPolicy", 3001),
    ]
    calls += [
        make_iam_call("edge", name, 4000, eventTime="junk")
        for name in ("CreateUser", "PutUserPolicy")
    ]
    calls += [
        make_iam_call("nobody's", name, 5000, user=None)
        for name in ("CreateUser", "PutUserPolicy")
    ]
    events_df = make_event_df(spark, calls)
    hunts = [PrivilegeEscalation()]

    all_rows = collect_rows(get_findings(events_df, hunts))
    reduced_rows = collect_rows(get_findings(events_df, hunts, all_repeats=False))

    assert set(reduced_rows) == set(all_rows)
    assert len(reduced_rows) < 250 and len(all_rows) > 5000


@pytest.mark.parametrize("quick_seconds", [0, 300])
def test_counted_findings_expand_to_full_join_result(spark, quick_seconds):
    def make_iam_call(target, name, seconds, **columns):
        return make_event(
            f"iam:{name}", seconds, request={"userName": target}, **columns
        )

    event_names = ("CreateUser", "PutUserPolicy")
    calls = [
        make_iam_call("busy", name, seconds)
        for name in event_names
        for seconds in range(0, 700, 50)
    ] * 2
    calls += [make_iam_call("edge", "CreateUser", 2000)]
    calls += [
        make_iam_call("edge", "PutUserPolicy", 2000 + gap)
        for gap in (-0.5, 0, 0.9, 1, 300.9, 301)
    ]
    calls += [make_iam_call(None, name, 3000) for name in event_names] + [
        make_iam_call("edge", name, 4000, eventTime="junk") for name in event_names
    ]
    calls += [make_iam_call("nobody's", name, 5000, user=None) for name in event_names]
    events_df = make_event_df(spark, calls)
    hunts = [PrivilegeEscalation(quick_seconds=quick_seconds)]

    counted_rows = collect_rows(get_counted_findings(events_df, hunts))

    assert_same_rows(
        get_findings(events_df, hunts),
        [row[:-1] for row in counted_rows for _ in range(row[-1])],
    )
    assert len(counted_rows) < 40 and sum(row[-1] for row in counted_rows) > 400


def test_counted_findings_support_exploded_input(spark, tmp_path):
    def make_new_user_call(name, seconds, **columns):
        return make_event(
            f"iam:{name}", seconds, request={"userName": "new"}, **columns
        )

    calls = [
        make_new_user_call("CreateUser", 0),
        make_new_user_call("CreateUser", 1),
        make_new_user_call("PutUserPolicy", 2),
    ]
    calls += [
        make_new_user_call("PutUserPolicy", 3, user=None, identity={"arn": SESSION_ARN})
    ]
    make_event_df(spark, calls).write.parquet(str(tmp_path / "audit_events.parquet"))
    events_df = load_events(spark, str(tmp_path)).withColumn(
        "dt", explode(array("dt", lit("any day")))
    )

    counted_df = get_counted_findings(events_df, [PrivilegeEscalation()])

    grants = [
        ("ana", "MEDIUM - escalated within 5m of creation", 2),
        (SESSION_ARN, "LOW - review", 1),
    ]
    expected = [(dt, *grant) for dt in (PARTITION_DATE, "any day") for grant in grants]
    assert_same_rows(
        counted_df.select("dt", "principal", "assessment", "copies"), expected
    )
    assert not re.search(
        "ReadSchema: .*(responseElements|principalId|tlsDetails)",
        physical_plan(counted_df),
    )


def test_hunt_lists_and_thresholds_are_configurable(intrusion):
    def get_assessments(hunt):
        return [row.assessment for row in hunt(intrusion).collect()]

    assert AccountCreation(calls=("CreateUser",))(intrusion).count() == 1
    assert get_assessments(PrivilegeEscalation(policies=(), quick_seconds=2)) == [
        "MEDIUM - escalated within 2s of creation"
    ]
    assert get_assessments(DiscoveryBurst(min_apis=4)) == []
    assert get_assessments(DiscoveryBurst(min_apis=4, noise_names=())) == ["LOW"]
    assert get_assessments(
        DiscoveryBurst(noise_services=(), noise_names=(), bucket_seconds=600)
    ) == [
        "MEDIUM - multi-service recon",
        "LOW",
    ]
    assert get_assessments(AuthAnomalies(noise_names=())) == [
        "LOW - denied, may be benign"
    ]


@pytest.mark.parametrize("hunt", DEFAULT_HUNTS, ids=lambda hunt: hunt.name)
def test_hunt_sorts_rows_pushes_down_filters_and_prunes_columns(spark, data_dir, hunt):
    result_df = hunt(load_events(spark, data_dir))
    api_count_index = (
        result_df.columns.index("distinct_apis")
        if isinstance(hunt, DiscoveryBurst)
        else None
    )
    sort_keys = [
        (api_count_index and -row[api_count_index], row[2] is None, row[2])
        for row in collect_rows(result_df)
    ]
    plan = physical_plan(result_df)

    assert sort_keys == sorted(sort_keys) and any(
        is_null for _, is_null, _ in sort_keys
    )
    assert all(
        re.search("eventName|readOnly", filters)
        for filters in re.findall("PushedFilters: (.*)", plan)
    )
    assert not re.search(
        "ReadSchema: .*(responseElements|principalId|tlsDetails)", plan
    )


def test_csv_reports_match_sql_definitions(spark, data_dir):
    def format_csv_row(values):
        def format_value(value):
            return (
                f"{value:%Y-%m-%d %H:%M:%S.%f}"[:-3] + " UTC"
                if isinstance(value, datetime)
                else str(value)
            )

        return ",".join(
            "" if value is None else '"' + format_value(value).replace('"', '""') + '"'
            for value in values
        )

    connection = connect(data_dir)
    days = [
        dt
        for (dt,) in connection.sql("SELECT DISTINCT dt FROM audit_events").fetchall()
    ]
    expected = []
    for hunt in DEFAULT_HUNTS:
        report_paths = {
            dt: f"{dt.replace('/', '-')}/{hunt.report_name}.csv" for dt in days
        }
        result = connection.sql(
            f"SELECT dt, * EXCLUDE (dt) FROM ({build_definition_sql(hunt.name)})"
        )
        expected += [
            (report_paths[dt], True, format_csv_row(result.columns[1:])) for dt in days
        ]
        expected += [
            (report_paths[dt], False, format_csv_row(values))
            for dt, *values in result.fetchall()
        ]

    assert_same_rows(sink_findings_csv(spark, data_dir), expected)


def test_report_written_by_multiple_tasks_preserves_sort_order(spark, tmp_path):
    df = spark.range(3000).select(
        lit("..").alias("dt"), nullif(col("id") % 1000, lit(0)).alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = write_reports(
            [Report("numbers", df, [col("n")])], [".."], str(tmp_path / "out")
        ).rows

    (report_path,) = tmp_path.glob("out/*/numbers.csv")
    assert row_counts == {("..", "numbers"): 3000}
    assert report_path.read_text().splitlines() == [
        '"n"',
        *[f'"{n}"' for n in range(1, 1000) for _ in range(3)],
        "",
        "",
        "",
    ]


def test_run_summary_covers_every_hunt_and_day(spark, data_dir):
    rows = collect_rows(hunt_run_summary(spark, data_dir))

    assert_same_rows(
        [row[:-1] for row in rows], query_sql_definition(data_dir, "hunt_run_counts")
    )
    assert all(
        bool(reason) == (status == "FAILED") for _, _, status, *_, reason in rows
    )


def test_date_parameter_binding_prevents_sql_injection(intrusion):
    statement = "SELECT eventName FROM audit_log WHERE dt = :dt"

    assert run_sql(intrusion, statement, PARTITION_DATE).count() == len(INTRUSION_CALLS)
    assert run_sql(intrusion, statement, "x' OR '1' = '1").count() == 0


def test_sql_functions_parse_json_payloads_and_timestamps(intrusion):
    statement = """
        SELECT from_iso8601_timestamp(eventTime), json_extract_scalar(requestParameters, '$.name'),
          json_extract_scalar(requestParameters, '$')
        FROM audit_log WHERE dt = :dt AND eventName = 'StopLogging'
    """
    assert collect_rows(run_sql(intrusion, statement, PARTITION_DATE)) == [
        (at(324), "main", None)
    ]


def test_json_number_formatting_is_preserved_for_hunts_and_rules(spark):
    literals = ["1.0", "1.10", "-1E2", "12345678901234567890.50", "7"]
    events_df = make_event_df(
        spark,
        [
            make_event(
                "s3:PutThing",
                eventId=text,
                requestParameters=f'{{"w": "\\" 2", "v": {text}}}',
            )
            for text in literals * 2
        ],
    )
    rules = [
        (rule_id, text, "T0", 1, None, None, None, "v", text, "LOW", True)
        for rule_id, text in enumerate(literals[:4])
    ]

    matches_df = apply_rules(
        events_df, spark.createDataFrame(rules, SCHEMAS["hunt_rules"])
    )

    assert_same_rows(
        events_df.select("eventId", fields.request("v")),
        [(text, text) for text in literals * 2],
    )
    assert_same_rows(
        matches_df.select("eventId", "hunt"),
        [(text, text) for text in literals[:4] * 2],
    )


def test_sql_file_report_preserves_order_and_is_replaced_by_error_on_failure(
    intrusion, tmp_path
):
    sql_path = tmp_path / "trail.sql"
    output_dir = str(tmp_path / "out")
    sql_path.write_text(
        "SELECT dt, eventName AS `a.b` FROM audit_log WHERE dt = '__DT__' ORDER BY eventName DESC"
    )
    report_path = tmp_path / "out" / "2025-03-01" / "trail.csv"

    assert list(
        map(str, run_folder(intrusion, tmp_path, output_dir, PARTITION_DATE, 3))
    ) == ["trail: SUCCEEDED, 14 rows, 3 KB of input"]
    assert report_path.read_text().splitlines()[:3] == [
        '"dt","a.b"',
        f'"{PARTITION_DATE}","StopLogging"',
        f'"{PARTITION_DATE}","StartLogging"',
    ]

    sql_path.write_text("SELECT typo FROM audit_log")
    assert [
        outcome.status
        for outcome in run_folder(intrusion, tmp_path, output_dir, PARTITION_DATE)
    ] == ["FAILED"]
    assert report_path.read_text().startswith('"hunt_failed"\n"AnalysisException')


def test_example_sql_folder_reports_every_file(spark, data_dir):
    latest_day_filter = "dt = (SELECT max(dt) FROM defined WHERE day IS NOT NULL)"
    statements = {
        "02-failed-calls": f"SELECT account, eventId, eventName, errorCode FROM defined WHERE {
            latest_day_filter
        } AND NOT successful",
        "03-callers": f"SELECT account, principal, count(*) AS calls FROM defined WHERE {latest_day_filter} GROUP BY ALL",
        "04-nothing": "SELECT eventId FROM defined WHERE false",
    }
    ((dt,),) = query_sql_definition(
        data_dir,
        "call_facts",
        f"SELECT DISTINCT dt FROM defined WHERE {latest_day_filter}",
    )
    ((input_kb,),) = query_sql_definition(
        data_dir,
        "hunt_run_counts",
        f"SELECT max(input_kb) FROM defined WHERE dt = '{dt}'",
    )

    expected = [("01-broken", "FAILED", None, None, None, None)]
    for name, statement in statements.items():
        result = connect(data_dir).sql(
            f"WITH defined AS ({build_definition_sql('call_facts')}) {statement}"
        )
        rows = result.fetchall()
        for index, values in enumerate([result.columns, *rows]):
            cells = [
                "" if value is None else '"' + str(value).replace('"', '""') + '"'
                for value in values
            ]
            expected.append(
                (name, "SUCCEEDED", len(rows), input_kb, index == 0, ",".join(cells))
            )

    assert_same_rows(run_sql_folder(spark, data_dir), expected)


def test_late_finding_changes_match_diff_of_initial_and_final_runs(spark, data_dir):
    def count_findings(condition):
        connection = connect(data_dir)
        filtered_events = (
            connection.sql(build_definition_sql("call_facts"))
            .filter(condition)
            .select(", ".join(EVENT_SCHEMA.names))
        )
        connection.register("audit_events", filtered_events.to_arrow_table())
        findings = connection.sql(
            f"SELECT * EXCLUDE (technique, severity) FROM ({build_definition_sql('findings')})"
        )
        return Counter(findings.fetchall())

    initial_counts = count_findings("delivered < day + INTERVAL 1455 MINUTE")
    final_counts = count_findings("day IS NOT NULL")
    expected = [
        (
            *key,
            initial_counts[key],
            final_counts[key],
            (
                "added"
                if not initial_counts[key]
                else "recounted" if final_counts[key] else "withdrawn"
            ),
        )
        for key in initial_counts + final_counts
        if initial_counts[key] != final_counts[key]
    ]
    assert {row[-1] for row in expected} == {"added", "withdrawn", "recounted"}
    assert_same_rows(late_finding_changes(spark, data_dir), expected)


def test_late_arriving_events_add_withdraw_and_recount_findings(spark, tmp_path):
    def make_iam_call(target, name, seconds, **columns):
        return make_event(
            f"iam:{name}", seconds, request={"userName": target}, **columns
        )

    def make_grant_row(seconds, principal, *change):
        return (
            ACCOUNT,
            PARTITION_DATE,
            PrivilegeEscalation.name,
            at(seconds),
            "PutUserPolicy",
            principal,
            "198.51.100.7",
            *change,
        )

    run_at = datetime(2025, 3, 2, 0, 15, tzinfo=UTC)
    calls = [
        make_iam_call("new", "CreateUser", 0, delivered_at=run_at),
        make_iam_call("new", "PutUserPolicy", 10),
        make_iam_call("old", "PutUserPolicy", 20),
        make_iam_call("old", "PutUserPolicy", 20, delivered_at=run_at),
        make_iam_call(
            "old",
            "PutUserPolicy",
            30,
            user=None,
            identity={"arn": SESSION_ARN},
            delivered_at=run_at,
        ),
        make_iam_call(
            "old", "PutUserPolicy", 40, delivered_at=run_at - timedelta(microseconds=1)
        ),
        make_iam_call(
            "old",
            "PutUserPolicy",
            50,
            dt="2025/02/30",
            delivered_at=run_at + timedelta(days=7),
        ),
    ]
    make_event_df(spark, calls).write.parquet(str(tmp_path / "audit_events.parquet"))

    assert_same_rows(
        late_finding_changes(spark, str(tmp_path)),
        [
            (
                ACCOUNT,
                PARTITION_DATE,
                AccountCreation.name,
                at(0),
                "CreateUser",
                "ana",
                "198.51.100.7",
                None,
                0,
                1,
                "added",
            ),
            make_grant_row(10, "ana", "LOW - review", 1, 0, "withdrawn"),
            make_grant_row(
                10, "ana", "MEDIUM - escalated within 5m of creation", 0, 1, "added"
            ),
            make_grant_row(20, "ana", "LOW - review", 1, 2, "recounted"),
            make_grant_row(30, SESSION_ARN, "LOW - review", 0, 1, "added"),
        ],
    )


def test_call_ratings_match_hunt_assessments(spark, data_dir):
    ratings_df = call_ratings(spark, data_dir)
    expected = query_sql_definition(
        data_dir,
        "findings",
        """
        SELECT account, dt, eventName, assessment, severity FROM defined
        WHERE hunt IN ('hunt_logging_tamper', 'hunt_bucket_weakening') AND severity <> 'INFO'
          OR hunt = 'hunt_auth_anomalies' AND severity = 'HIGH'
    """,
    )
    assessments = list({row[3] for row in expected})

    assert ratings_df.count() == load_events(spark, data_dir).count()
    assert_same_rows(
        ratings_df.filter(col("assessment").isin(assessments)).drop(
            "eventId", "eventSource"
        ),
        expected,
    )


def test_timeline_and_bucket_views_are_sorted(spark, data_dir):
    timeline_keys = [
        (time is None, time)
        for *_, time, _ in collect_rows(change_timeline(spark, data_dir))
    ]
    bucket_keys = [
        (-apis, start is None, start)
        for _, _, start, *_, apis in collect_rows(buckets_by_breadth(spark, data_dir))
    ]

    assert timeline_keys == sorted(timeline_keys) and bucket_keys == sorted(bucket_keys)
