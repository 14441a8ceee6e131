"""Tests for detections and intrusion scoping, using synthetic events and hand-written expected rows at each boundary."""

import json

from auditsift.detections.credentials import (
    track_new_key_usage,
    find_reactivated_keys,
    find_short_lived_identities,
    find_session_ip_mismatches,
)
from auditsift.detections.discovery import find_sliding_window_bursts
from auditsift.detections.logins import find_brute_force_logins, find_password_spray_ips
from auditsift.detections.novelty import find_new_source_ips
from auditsift.detections.privileges import (
    find_grants_to_new_users,
    find_idle_administrators,
    build_policy_periods,
)
from auditsift.detections.resources import (
    build_exposure_periods,
    summarise_resource_changes,
)
from auditsift.detections.roles import find_cross_account_assumptions, find_role_probing
from auditsift.functions.times import DAY, HOUR
from auditsift.triage.intrusions import find_exposed_keys, sweep_indicators
from tests.builders import (
    ACCOUNT,
    at,
    make_event,
    make_event_df,
    make_df,
    make_verdict_df,
)
from tests.compare import assert_same_rows, collect_rows

ADMIN_POLICY_ARN = "arn:aws:iam::aws:policy/AdministratorAccess"
OTHER_ACCOUNT = "000000000002"


def make_iam_user_call(event_name, seconds, user, **columns):
    return make_event(
        f"iam:{event_name}",
        seconds,
        request={"userName": user, "policyArn": ADMIN_POLICY_ARN},
        **columns,
    )


def make_access_key_call(
    key, seconds, api="s3:ListBuckets", issued_key=None, service=None, **columns
):
    response_field = "accessKey" if api.startswith("iam") else "credentials"
    response = issued_key and json.dumps({response_field: {"accessKeyId": issued_key}})
    return make_event(
        api,
        seconds,
        identity={"accessKeyId": key, "invokedBy": service},
        responseElements=response,
        **columns,
    )


def test_short_lived_identities_include_one_hour_lifetime(spark):
    lifetimes = {"brief": HOUR + 0.9, "longer": HOUR + 1}
    calls = [
        make_iam_user_call(event_name, time, user)
        for user, end in lifetimes.items()
        for event_name, time in [("CreateUser", 0), ("DeleteUser", end)]
    ]

    assert collect_rows(
        find_short_lived_identities(make_event_df(spark, calls)).select(
            "identity_name", "lifetime_seconds"
        )
    ) == [("brief", HOUR)]


def test_grant_matches_latest_user_creation_within_seven_days(spark):
    calls = [
        make_iam_user_call("CreateUser", -5, "new"),
        make_iam_user_call("CreateUser", 0, "new"),
    ]
    calls += [
        make_iam_user_call("AttachUserPolicy", seconds, "new")
        for seconds in (-6, 0, 7 * DAY, 7 * DAY + 0.001)
    ]

    grants_df = find_grants_to_new_users(make_event_df(spark, calls)).select(
        "grant_time", "created_time"
    )

    assert_same_rows(grants_df, [(at(0), at(0)), (at(7 * DAY), at(0))])


def test_idle_administrators_include_recreated_user(spark):
    event_names = [
        "CreateUser",
        "AttachUserPolicy",
        "DeleteUser",
        "CreateUser",
        "AttachUserPolicy",
    ]
    calls = [
        make_iam_user_call(name, seconds, user)
        for user, steps in {"again": 5, "deleted": 4, "active": 2}.items()
        for seconds, name in enumerate(event_names[:steps])
    ]

    idle_admins_df = find_idle_administrators(
        make_event_df(spark, [*calls, make_event("s3:ListBuckets", 1, "active")])
    )

    assert collect_rows(idle_admins_df) == [(ACCOUNT, "again", ADMIN_POLICY_ARN, at(4))]


def test_reactivated_key_requires_fourteen_idle_days_across_all_accounts(spark):
    calls = [make_access_key_call("BUSY", day * DAY) for day in range(21)]
    calls += [
        make_access_key_call("BUSY", day * DAY, account=OTHER_ACCOUNT)
        for day in (0, 20)
    ]
    calls += [
        make_access_key_call("NEARLY", 0),
        make_access_key_call("NEARLY", 14 * DAY),
        make_access_key_call("IDLE", 0),
    ]
    calls += [make_access_key_call("IDLE", 15 * DAY, account=OTHER_ACCOUNT)]

    result_df = find_reactivated_keys(make_event_df(spark, calls)).select(
        "account", "access_key_id", "idle_days"
    )

    assert collect_rows(result_df) == [(OTHER_ACCOUNT, "IDLE", 14)]


def test_session_ip_mismatches_ignore_service_invoked_calls(spark):
    calls = [
        make_access_key_call("OWN", 0, "sts:AssumeRole", key)
        for key in ("SERVED", "STOLEN")
    ]
    calls += [
        make_access_key_call(
            "SERVED",
            5,
            service="ec2.cloud.example",
            sourceIPAddress="ec2.cloud.example",
        )
    ]
    calls += [make_access_key_call("STOLEN", 5, sourceIPAddress="203.0.113.9")]

    assert collect_rows(
        find_session_ip_mismatches(make_event_df(spark, calls)).select("access_key_id")
    ) == [("STOLEN",)]


def test_exposed_keys_respect_event_order_and_report_minimum_hops(spark):
    def make_issue_call(key, seconds, issued_key, api="sts:AssumeRole", **columns):
        return make_access_key_call(key, seconds, api, issued_key, user="bo", **columns)

    calls = [
        make_access_key_call("SEED", 10),
        make_issue_call("SEED", 9, "BEFORE"),
        make_issue_call("SEED", 11, "REFUSED", errorCode="AccessDenied"),
        make_issue_call("SEED", 10, "A", "iam:CreateAccessKey"),
        make_issue_call("A", 20, "B"),
        make_issue_call("SEED", DAY, "B"),
        make_issue_call("B", 30, "C", account=OTHER_ACCOUNT),
        make_issue_call("C", 40, "SEED"),
        make_event("iam:DeleteAccessKey", 0, "bo", {"accessKeyId": "A"}),
    ]

    exposed_df = find_exposed_keys(
        make_event_df(spark, calls),
        make_verdict_df(spark, [("ana", "benign"), ("ana", "malicious")]),
    )

    assert_same_rows(
        exposed_df,
        [
            ("SEED", at(10), 0, 4, 1, at(DAY), False),
            ("A", at(10), 1, 1, 1, at(20), True),
            ("B", at(20), 1, 1, 1, at(30), False),
            ("C", at(30), 2, 1, 1, at(40), False),
        ],
    )


def test_indicator_requires_more_malicious_than_benign_cases(spark):
    calls = [
        make_event("s3:ListBuckets", seconds, user, userAgent="tool")
        for user, seconds in [("ana", 0), ("ana", -DAY)]
    ]
    calls += [
        make_event("s3:ListBuckets", 0, "bo", userAgent="Tool"),
        *[make_event("s3:ListBuckets", 3, None, userAgent="tool")] * 2,
    ]

    matches_df = sweep_indicators(
        make_event_df(spark, calls),
        make_verdict_df(spark, [("ana", "malicious"), ("bo", "benign")]),
    )

    assert_same_rows(
        matches_df,
        [
            (
                "agent",
                "tool",
                ACCOUNT,
                "ana",
                "2025/02/28",
                1,
                0,
                1,
                at(-DAY),
                at(-DAY),
                None,
            ),
            ("agent", "tool", ACCOUNT, None, "2025/03/01", 1, 0, 2, at(3), at(3), None),
        ],
    )


def test_sliding_window_start_is_exclusive(spark):
    calls = [
        make_event(f"ec2:List{suffix}", seconds, user)
        for user, end in {"inside": 499.9, "outside": 500}.items()
        for suffix, seconds in zip("ABC", (200, 299, end))
    ]

    result_df = find_sliding_window_bursts(make_event_df(spark, calls)).select(
        "principal", "peak_time", "peak_apis", "aligned_apis"
    )

    assert collect_rows(result_df) == [("inside", at(499.9), 3, 2)]


def test_brute_force_requires_five_distinct_failures_within_900_seconds_before_login(
    spark,
):
    failures = [
        make_event("signin:ConsoleLogin", seconds, errorMessage="Refused")
        for seconds in (0, 1, 2, 3, 3, 4)
    ]
    logins = [make_event("signin:ConsoleLogin", seconds) for seconds in (4, 900, 900.5)]

    result_df = find_brute_force_logins(make_event_df(spark, failures + logins)).select(
        "login_time", "failures", "first_failure"
    )

    assert collect_rows(result_df) == [(at(900), 5, at(0))]


def test_password_spray_requires_five_targets_in_one_clock_hour(spark):
    attempts = [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (HOUR - 1, "e"),
        *[(HOUR, user) for user in "abcd"],
    ]
    calls = [
        make_event("signin:ConsoleLogin", *attempt, errorCode="Failed")
        for attempt in attempts
    ] + [make_event("signin:ConsoleLogin", 9)]

    assert collect_rows(
        find_password_spray_ips(make_event_df(spark, calls)).drop("sourceIPAddress")
    ) == [(at(0), 5, 1, 1, 6)]


def test_source_ip_is_new_again_after_eight_days(spark):
    result_df = find_new_source_ips(
        make_event_df(
            spark, [make_event("s3:ListBuckets", day * DAY) for day in (0, 7, 15)]
        )
    )

    assert_same_rows(
        result_df.select("dt", "baseline_ready"),
        [("2025/03/01", False), ("2025/03/16", True)],
    )


def test_role_probing_counts_denied_roles_and_later_successful_assumptions(spark):
    attempts = [
        (0, "early", None),
        (1, "b", "AccessDenied"),
        (1, "open", None),
        (2, "a", "AccessDenied"),
    ]
    attempts += [(3, "c", "AccessDenied"), (4, "d", "Throttled")]
    calls = [
        make_event("sts:AssumeRole", time, request={"roleArn": role}, errorCode=error)
        for time, role, error in attempts
    ]

    assert [
        row[3:] for row in collect_rows(find_role_probing(make_event_df(spark, calls)))
    ] == [(3, "a, b, c", at(1), at(3), 1)]


def test_cross_account_assumptions_are_deduplicated_by_shared_event_id(spark):
    role_arn = f"arn:aws:iam::{ACCOUNT}:role/admin"
    calls = [
        make_event(
            "sts:AssumeRole",
            request={"roleArn": role_arn},
            identity={"accountId": caller},
            sharedEventID=shared_id,
        )
        for caller, shared_id in [
            (OTHER_ACCOUNT, "s"),
            (OTHER_ACCOUNT, "s"),
            (OTHER_ACCOUNT, None),
            (ACCOUNT, None),
        ]
    ]

    result_df = find_cross_account_assumptions(
        make_event_df(spark, calls), make_df(spark, "account", [(ACCOUNT,)])
    )

    assert collect_rows(result_df) == [
        (OTHER_ACCOUNT, role_arn, ACCOUNT, 2, 0, at(0), at(0), True)
    ]


def test_periods_open_before_closing_on_equal_timestamps(spark):
    transitions = [
        (0, True),
        (0, False),
        (5, True),
        (6, True),
        (9, False),
        (9.5, False),
        (20, True),
    ]
    expected_periods = [(at(0), at(0)), (at(5), at(9)), (at(20), None)]
    event_names = {
        True: "DeleteBucketPublicAccessBlock",
        False: "DeleteBucket",
        None: "PutBucketAcl",
    }
    bucket_calls = [
        make_event(f"s3:{event_names[opens]}", time, request={"bucketName": "b"})
        for time, opens in [*transitions, (5, None), (9, None)]
    ]
    policy_calls = [
        make_iam_user_call(
            "AttachUserPolicy" if opens else "DetachUserPolicy", time, "new"
        )
        for time, opens in transitions
    ]

    exposures_df = build_exposure_periods(make_event_df(spark, bucket_calls)).select(
        "opened_time", "closed_time", "access_changes"
    )

    assert_same_rows(
        exposures_df,
        [(*period, changes) for period, changes in zip(expected_periods, (0, 1, 0))],
    )
    assert_same_rows(
        build_policy_periods(make_event_df(spark, policy_calls)).select(
            "valid_from", "valid_to"
        ),
        expected_periods,
    )


def test_latest_resource_change_fields_come_from_same_row(spark):
    changes = [
        ("s3:PutZ", 0, "ana"),
        ("s3:PutB", 5, "ana"),
        ("s3:PutA", 5, "zed"),
        ("s3:GetA", 9, "bo"),
    ]
    calls = [make_event(*change, resources=[{"arn": "r"}] * 2) for change in changes]

    assert collect_rows(summarise_resource_changes(make_event_df(spark, calls))) == [
        (ACCOUNT, "r", 3, 2, at(0), at(5), "s3:PutA", "zed")
    ]


def test_new_key_usage_is_counted_from_creation_across_accounts(spark):
    calls = [
        make_access_key_call("OWN", 10, "iam:CreateAccessKey", "NEW"),
        make_access_key_call("NEW", 9),
        make_access_key_call("NEW", 10),
    ]
    calls += [
        make_access_key_call(
            "NEW", 50, account=OTHER_ACCOUNT, sourceIPAddress="203.0.113.9"
        )
    ]

    result_df = track_new_key_usage(make_event_df(spark, calls)).select(
        "calls", "other_ips", "seconds_to_first_use", "last_used"
    )

    assert collect_rows(result_df) == [(2, 1, 0, at(50))]
