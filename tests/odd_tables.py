"""Edge-case rows for every input table. All data is synthetic, including the deliberately malformed text.

Values are sampled from low-cardinality pools, and timestamps from offsets aligned with the jobs' thresholds.
This makes ties, duplicates, nulls and gaps that fall exactly on a threshold common.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import NOON, make_event, make_log_key

ACCOUNTS = ["000000000001"] * 4 + ["000000000002", "100000000002"]
USERS = (
    ["ana"] * 6
    + ["bo"] * 3
    + ["Ana", "", "\uff5e", "\U0001f600", ' a,"b"\r\n\\ ', None]
)
TARGETS = ["ana", "bo", "cy", "cy", "di", 7, 1.0, None, ["cy"], {"a": 1}, "{x}"]
IP_ADDRESSES = ["10.1.2.3"] * 6 + [
    "10.1.9.9",
    "255.255.255.255",
    "010.1.2.3",
    "2001:db8::1",
    "10.1.2.3\n",
    "",
    None,
]
ACCESS_KEY_IDS = [f"KEY{i}" for i in range(4)] + ["", None]
ROLE_ARNS = [
    f"arn:aws:iam::{account}:role/r{i}" for account in ACCOUNTS[3:] for i in range(3)
]
ROLE_ARNS += ["r", "a:b:c:d::f"]
POLICY_ARNS = [
    "p/AdministratorAccess",
    "p/PowerUserAccess",
    "p/IAMFullAccess",
    "p/administratoraccess",
    "p/Read",
    None,
]
ERROR_CODES = (
    [None] * 12
    + ["AccessDenied"] * 2
    + ["UnauthorizedOperation", "InvalidClientTokenId", "Throttling", ""]
)
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-02-30T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01 10:00:00Z",
    "2025-03-01T10:00:00",
    "2025-03-01T10:00:00.1234567Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01T10:00:60Z",
]
BASE_TIMESTAMPS = [
    datetime(2025, 2, 14, 23, 50),
    datetime(2025, 3, 1, 23, 45),
    datetime(2025, 3, 8, 23, 45),
    datetime(2025, 3, 9, 5, 15),
    datetime(2025, 3, 9, 23, 55),
    datetime(2025, 3, 16, 9, 0),
]
OFFSET_SECONDS = [0] * 4 + [
    1,
    60,
    299,
    300,
    301,
    600,
    899,
    900,
    901,
    1800,
    1801,
    3600,
    3601,
    7200,
    7201,
]
APIS = {
    "iam": (
        "CreateUser CreateUser CreateRole CreateAccessKey DeleteUser DeleteAccessKey AttachUserPolicy AttachUserPolicy "
        "DetachUserPolicy AttachRolePolicy DetachRolePolicy AttachGroupPolicy PutUserPolicy AddUserToGroup"
    ),
    "cloudtrail": "StopLogging StopLogging StartLogging DeleteTrail UpdateTrail PutEventSelectors RemoveTags",
    "s3": (
        "PutBucketPublicAccessBlock PutBucketPublicAccessBlock DeleteBucketPublicAccessBlock DeleteBucket "
        "PutBucketPolicy PutBucketAcl DeleteBucketEncryption DeleteBucketLifecycle"
    ),
    "sts": "AssumeRole " * 7 + "GetSessionToken",
    "signin": "ConsoleLogin " * 12,
}
READ_EVENT_NAMES = [f"List{letter}" for letter in "ABCDEFGHIJKL"] + [
    "GetAccountColor",
    "ListDomains",
    "",
    None,
]
READ_EVENT_SOURCES = [
    "ec2.cloud.example",
    "ec2.other.example",
    "kms",
    "rds.cloud.example",
    "glue.cloud.example",
    "",
    None,
]
PUBLIC_ACCESS_BLOCK_FLAGS = [
    "BlockPublicAcls",
    "IgnorePublicAcls",
    "BlockPublicPolicy",
    "RestrictPublicBuckets",
]

VALID_RECORD = {
    "eventID": "good",
    "eventTime": "2025-03-17T10:00:00Z",
    "eventName": "ConsoleLogin",
}
EDGE_CASE_BODIES = [
    "",
    " ",
    "null",
    "[]",
    '{"Records": {}}',
    '{"records": []}',
    '{"Records": null}',
    '{"Records": "[{}]"}',
    '[{"Records": [{}]}]',
    '{"Records": [{}]} x',
    '{"Records": []}{"Records": []}',
    '{"Records": [{}]}]',
    "{'Records': [{}]}",
    '{"Records": [{"eventTime": "2025-03-17T10:00:00Z"},',
    ' {"Records" :\n[ ]}\n',
    '{"Records": [{"eventTime": "2025-03-17T10:00:00Z", "unknown": {"a": 1, "a": 1}}]}',
    '{"Records": ["\\u007b}", " {}", {"userIdentity": "\\u007B}", "eventName": "[\\"{x}"}]}',
    '{"Records": [{}, oops]}',
    '{"Records": [{"a": 1 "b": 2}]}',
    '{"Records": [{}], "more": tru}',
    '{"Records": [{},]}',
    '{"Records": [{}]}, {"Records": []}',
    '{"first": {"Records": [7]}, "Records": [{"eventID": 1.0}], "last": [1]}',
    '{"Records": [{"a": "line\nbreak"}]}',
    '{"Records": [{"a": 01}]}',
    '{"Records": [{"a": "\\x"}]}',
]
EDGE_CASE_RECORDS = [
    VALID_RECORD,
    VALID_RECORD,
    None,
    7,
    "text",
    [],
    json.dumps(VALID_RECORD),
    {},
    {**VALID_RECORD, "eventID": None},
    {**VALID_RECORD, "eventID": None},
    {**VALID_RECORD, "eventName": None},
    {
        **VALID_RECORD,
        "eventID": 12,
        "readOnly": False,
        "errorCode": "",
        "requestParameters": '{"userName": "in text"}',
    },
    {
        "EVENTID": "upper",
        "EventTime": "2025-03-17T20:00:00.5+10:00",
        "USERIDENTITY": {"ARN": "a", "USERNAME": "ü"},
    },
    *[
        {**VALID_RECORD, "eventID": f"time{i}", "eventTime": event_time}
        for i, event_time in enumerate([*INVALID_TIMESTAMPS, 5])
    ],
    *[
        {**VALID_RECORD, "eventID": f"identity{i}", "userIdentity": identity}
        for i, identity in enumerate(
            [
                None,
                "text",
                '{"type": "Root"}',
                [],
                [{"type": "Root"}],
                3,
                {"type": "Root", "sessionContext": None},
                {"type": "Root", "sessionContext": "{}"},
                {"SessionContext": {"attributes": []}},
                {
                    "sessionContext": {
                        "sessionIssuer": False,
                        "Attributes": {"MFAauthenticated": True},
                    }
                },
            ]
        )
    ],
    *[
        {
            **VALID_RECORD,
            "eventID": f"nested{i}",
            "resources": value,
            "tlsDetails": value,
        }
        for i, value in enumerate(
            [
                [],
                [None],
                ["x", {"arn": "b"}],
                [{"ARN": "a"}],
                {"TLSVersion": "1.3"},
                "[{}]",
            ]
        )
    ],
]


def write_edge_case_tables(
    source_dir: str, output_dir: Path, seed: int, n_events: int = 3000
) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, appending edge-case rows."""
    rng = random.Random(seed)
    files = _generate_log_files(rng)
    rows_by_table = {
        "audit_events": _generate_events(rng, n_events) + _generate_call_sequences(rng),
        "log_files": files,
        "log_listing": _generate_object_listing(rng),
        "log_digests": _generate_digests(rng, files),
        "detector_alerts": _generate_alerts(rng),
        "analyst_verdicts": _generate_verdicts(rng),
        "hunt_rules": _generate_rules(rng),
        "suppressions": _generate_suppressions(rng),
        "ip_ranges": _generate_ip_ranges(),
        "org_accounts": [
            {"account": account, "account_name": "odd", "environment": environment}
            for account, environment in [
                (ACCOUNTS[0], "unknown"),
                (ACCOUNTS[4], None),
                ("000000000009", ""),
            ]
        ],
        "session_events": _generate_events(rng, n_events // 10),
    }
    for name, rows in rows_by_table.items():
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_timestamp(rng: random.Random) -> datetime:
    seconds = rng.choice(OFFSET_SECONDS) + rng.choice(OFFSET_SECONDS)
    offset = timedelta(seconds=seconds, microseconds=rng.choice([0] * 8 + [1, 999999]))
    return (rng.choice(BASE_TIMESTAMPS) + offset).replace(tzinfo=UTC)


def _generate_payload(rng: random.Random, fields: dict) -> str | None:
    text = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )
    return rng.choice(
        [text] * 25
        + [None, "", text[:-1], f"{text} x", f"[{text}]", text.replace("N", "\\u004e")]
    )


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    write_apis = [
        (f"{service}.cloud.example", name)
        for service, names in APIS.items()
        for name in names.split()
    ]
    rows = []
    for _ in range(count):
        is_read_only = rng.random() < 0.4
        source, name = (
            (rng.choice(READ_EVENT_SOURCES), rng.choice(READ_EVENT_NAMES))
            if is_read_only
            else rng.choice(write_apis)
        )
        event_time = _generate_timestamp(rng)
        iso_time = event_time.astimezone(
            rng.choice([UTC] * 5 + [timezone(timedelta(hours=10))])
        ).isoformat()
        is_denied = name in ("AssumeRole", "ConsoleLogin") and rng.random() < 0.5
        row = {
            "eventId": rng.choice(
                [None, f"id{rng.randrange(50)}", f"{rng.getrandbits(32):x}"]
            ),
            "eventTime": (
                iso_time.replace("+00:00", "Z")
                if rng.random() < 0.93
                else rng.choice(INVALID_TIMESTAMPS)
            ),
            "eventSource": source,
            "eventName": name,
            "eventType": rng.choice(["AwsApiCall", None]),
            "userIdentity": rng.choice([None] + [_generate_identity(rng)] * 30),
            "sourceIPAddress": rng.choice(IP_ADDRESSES),
            "userAgent": rng.choice(USERS),
            "errorCode": "AccessDenied" if is_denied else rng.choice(ERROR_CODES),
            "errorMessage": rng.choice([None] * 8 + ["", "Refused 7 times"]),
            "readOnly": rng.choice([json.dumps(is_read_only)] * 15 + ["True", None]),
            "requestParameters": _generate_payload(
                rng, _generate_request_parameters(rng)
            ),
            "responseElements": _generate_payload(
                rng,
                {
                    "accessKey": {"accessKeyId": rng.choice(ACCESS_KEY_IDS)},
                    "credentials": {"accessKeyId": f"KEY{rng.randrange(60)}"},
                },
            ),
            "additionalEventData": _generate_payload(
                rng, {"MFAUsed": rng.choice(["Yes", "No", "no", None, ["No"], False])}
            ),
            "resources": rng.choice(
                [
                    None,
                    [],
                    [None],
                    [{"arn": rng.choice(ACCESS_KEY_IDS)} for _ in range(3)],
                ]
            ),
            "sharedEventID": rng.choice([None, "s1", "s2", ""]),
            "account": rng.choice(ACCOUNTS),
            "region": rng.choice(["us-east-1"] * 9 + ["007", "a=b c"]),
            "dt": rng.choice(
                [f"{event_time:%Y/%m/%d}"] * 40
                + ["2025/03/10", "2025/02/30", "2025/13/01", "2025/1/5 +"]
            ),
            "source_file": make_log_key(f"odd{rng.randrange(12)}"),
            "delivered_at": event_time
            + timedelta(
                seconds=rng.choice([-0.5, -2, 300, 900, 901, 1200, 1800, 90000])
            ),
        }
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows


def _generate_call_sequences(rng: random.Random) -> list[dict]:
    """Generate per-caller API call sequences: read bursts, periodic polling and brute-force logins."""
    edge_case_times = {
        "ana": "unknown",
        "early": "1969-12-31T23:59:59.5Z",
        "late": "9999-01-01T00:00:00Z",
    }
    rows = [
        make_event(f"ec2:List{name}", user=user, eventTime=event_time)
        for name in "ABC"
        for user, event_time in edge_case_times.items()
    ]
    for user in ("idle", "deleted"):
        rows.append(
            make_event(
                "iam:AttachUserPolicy",
                request={"userName": user, "policyArn": POLICY_ARNS[0]},
            )
        )
    rows.append(make_event("iam:DeleteUser", request={"userName": "deleted"}))
    for _ in range(30):
        start = (_generate_timestamp(rng).replace(tzinfo=None) - NOON).total_seconds()
        caller = {
            "user": rng.choice(USERS),
            "sourceIPAddress": rng.choice(IP_ADDRESSES),
        }
        for _ in range(rng.randrange(30)):
            api = f"{rng.choice(['ec2', 'kms', 'rds', 'sqs', 'glue'])}:{rng.choice(READ_EVENT_NAMES[:-1])}"
            rows.append(
                make_event(api, start + rng.choice(OFFSET_SECONDS[:10]), **caller)
            )
        for _ in range(rng.randrange(12)):
            error_message = rng.choice(["Refused", "Refused", None])
            rows.append(
                make_event(
                    "signin:ConsoleLogin",
                    start + rng.choice(OFFSET_SECONDS[:14]),
                    errorMessage=error_message,
                    **caller,
                )
            )
        period = rng.choice([9, 10, 100, 3600])
        poll_api = f"sqs:Poll{rng.randrange(20)}"
        for _ in range(rng.randrange(7, 14)):
            start -= period * rng.choice([1, 1, 1, 1, 1.1, 0.9, 1.2, 3])
            rows.append(make_event(poll_api, start, **caller))
    return [
        row
        | {
            "delivered_at": row["delivered_at"]
            + timedelta(days=rng.choice([0, 0, 0, 1]))
        }
        for row in rows
    ]


def _generate_identity(rng: random.Random) -> dict:
    return {
        "type": rng.choice(["IAMUser"] * 12 + ["AWSService", "", None]),
        "userName": rng.choice(USERS),
        "arn": rng.choice([*ROLE_ARNS[:2], None]),
        "accountId": rng.choice([*ACCOUNTS, "", "2", None]),
        "invokedBy": rng.choice([None] * 15 + ["", "ec2.cloud.example"]),
        "accessKeyId": rng.choice([*ACCESS_KEY_IDS, *[f"KEY{rng.randrange(90)}"] * 6]),
        "sessionContext": rng.choice(
            [
                None,
                {"attributes": {"mfaAuthenticated": "true"}},
                {"sessionIssuer": {"arn": rng.choice(ROLE_ARNS)}},
            ]
        ),
    }


def _generate_request_parameters(rng: random.Random) -> dict:
    return {
        "userName": rng.choice(TARGETS),
        "roleName": rng.choice(TARGETS),
        "groupName": "cy",
        "policyArn": rng.choice(POLICY_ARNS),
        "roleArn": rng.choice(ROLE_ARNS),
        "accessKeyId": rng.choice(ACCESS_KEY_IDS),
        "name": rng.choice(["main", "main", "other", "", None]),
        "bucketName": rng.choice(["b_1%", "b2", True]),
        'a."b"': rng.choice(["x", 2.5, None]),
        "PublicAccessBlockConfiguration": {
            name: rng.choice([True] * 9 + ["true", False, None])
            for name in PUBLIC_ACCESS_BLOCK_FLAGS
        },
    }


def _generate_log_files(rng: random.Random) -> list[dict]:
    bodies = {
        make_log_key(f"body{i}", "2025/03/17"): body
        for i, body in enumerate(EDGE_CASE_BODIES)
    }
    keys = [
        make_log_key("records", "2025/03/17"),
        make_log_key("a b+c%20ü", "2025/03/31"),
        make_log_key("late", "2025/04/01"),
        make_log_key("junk-day", "2025/02/30"),
        make_log_key("elsewhere", "2025/03/17", "eu-west-1", ACCOUNTS[4]),
        make_log_key("odd1"),
        make_log_key("x", account="123"),
        make_log_key("deep/x", "2025/03/17"),
        "copy/" + make_log_key("x"),
    ]
    existing_id_record = {**VALID_RECORD, "eventID": "id3"}
    bodies |= {
        key: json.dumps(
            {"Records": [*EDGE_CASE_RECORDS, existing_id_record]},
            indent=rng.choice([None, 1]),
        )
        for key in keys
    }
    return [
        {
            "object_key": key,
            "body": body,
            "delivered_at": rng.choice(BASE_TIMESTAMPS[:2]).replace(tzinfo=UTC),
        }
        for key, body in bodies.items()
    ]


def _generate_object_listing(rng: random.Random) -> list[dict]:
    keys = [make_log_key(f"odd{i}") for i in range(4, 16)] + [
        make_log_key("x", "2025/02/30"),
        "AWSLogs/",
        "x.json.gz",
    ]
    return [
        {
            "object_key": key,
            "size_bytes": rng.randrange(3000),
            "modified_at": _generate_timestamp(rng) + timedelta(days=8),
        }
        for key in keys
    ]


def _generate_digests(rng: random.Random, files: list[dict]) -> list[dict]:
    def generate_entry() -> dict | None:
        file = rng.choice(files)
        actual_hash = hashlib.sha256(file["body"].encode()).hexdigest()
        key = rng.choice([file["object_key"]] * 8 + ["gone", None])
        recorded_hash = rng.choice([actual_hash, actual_hash.upper()] * 3 + ["0", None])
        return rng.choice([None] + [{"object_key": key, "sha256": recorded_hash}] * 9)

    return [
        {
            "digest_id": -i,
            "account": ACCOUNTS[0],
            "region": "us-east-1",
            "written_at": _generate_timestamp(rng),
            "entries": [generate_entry() for _ in range(i - 1)],
        }
        for i in range(1, 11)
    ]


def _generate_alerts(rng: random.Random) -> list[dict]:
    return [
        {
            "alert_id": -rng.randrange(1, 80),
            "account": rng.choice(ACCOUNTS),
            "alert_type": rng.choice("ab"),
            "access_key_id": rng.choice(ACCESS_KEY_IDS),
            "updated_at": rng.choice(BASE_TIMESTAMPS[:2]).replace(tzinfo=UTC),
            "first_seen": rng.choice([first_seen] * 8 + [None]),
            "last_seen": rng.choice(
                [
                    first_seen,
                    first_seen - timedelta(seconds=600),
                    _generate_timestamp(rng),
                    _generate_timestamp(rng),
                    None,
                ]
            ),
        }
        for first_seen in [_generate_timestamp(rng) for _ in range(150)]
    ]


def _generate_verdicts(rng: random.Random) -> list[dict]:
    return [
        {
            "verdict_id": -i,
            "account": rng.choice(ACCOUNTS),
            "principal": rng.choice(USERS[:-1]),
            "dt": f"{_generate_timestamp(rng):%Y/%m/%d}",
            "decided_at": rng.choice(BASE_TIMESTAMPS[:2]).replace(tzinfo=UTC),
            "verdict": rng.choice(
                ["malicious"] * 3 + ["benign"] * 3 + ["Malicious", "unclear", None]
            ),
        }
        for i in range(1, 120)
    ]


def _generate_rules(rng: random.Random) -> list[dict]:
    return [
        {
            "rule_id": -i,
            "hunt": rng.choice("xyz"),
            "technique": f"T{i}",
            "assessment": f"LOW - {i}",
            "priority": rng.choice([-1, 1, 1, None]),
            "enabled": rng.choice([True] * 6 + [False, None]),
            "service": rng.choice(["iam", "s3", "", None]),
            "event_name": rng.choice(["CreateUser", None, None]),
            "error_code": rng.choice(["AccessDenied", "", None, None]),
            "request_field": rng.choice(
                ["userName", "bucketName", 'a."b"', "username", None]
            ),
            "needle": rng.choice(["y", "_1%", "%", "", "true", None]),
        }
        for i in range(1, 30)
    ]


def _generate_suppressions(rng: random.Random) -> list[dict]:
    return [
        {
            "suppression_id": -i,
            "hunt": rng.choice(["hunt_auth_anomalies", "hunt_logging_tamper", None]),
            "principal": rng.choice(USERS),
            "source_ip": rng.choice([*IP_ADDRESSES[5:], None, None]),
            "valid_from": rng.choice([_generate_timestamp(rng), None]),
            "valid_to": rng.choice([_generate_timestamp(rng), None]),
            "reason": rng.choice(["drill", None]),
        }
        for i in range(1, 25)
    ]


def _generate_ip_ranges() -> list[dict]:
    cidrs = [
        "0.0.0.0/0",
        "10.0.0.0/8",
        "10.1.2.99/24",
        "10.1.2.0/24",
        "255.255.255.255/32",
        "10.1.9.9/33",
        "10.1.9.9/032",
        "010.1.9.0/24",
        "10.1.9.256/24",
        "10.1.9.9",
        "10.1.9.9/32 ",
        None,
    ]
    return [
        {"range_id": -i, "cidr": cidr, "network_kind": cidr and "odd"}
        for i, cidr in enumerate(cidrs, 1)
    ]
