"""Tests for triage and tuning, using synthetic findings and events with hand-written expected rows at each boundary."""

from hashlib import sha256
from itertools import accumulate

from auditsift.functions.times import HOUR
from auditsift.hunts.base import FINDING_SCHEMA
from auditsift.triage.alerts import correlate_alerts
from auditsift.triage.dashboards import (
    match_network_ranges,
    rank_cases_by_risk,
    roll_up_findings,
)
from auditsift.triage.incidents import (
    group_into_incidents,
    build_timelines,
    trace_attack_chains,
)
from auditsift.triage.suppression import apply_suppressions
from auditsift.tuning.background import find_periodic_callers, profile_apis
from auditsift.tuning.noise_lists import compare_tuning, measure_exclusion_impact
from auditsift.tuning.thresholds import find_bursts_above_baseline, sweep_thresholds
from auditsift.tuning.validation import sample_findings, score_hunts, suggest_exclusions
from tests.builders import (
    ACCOUNT,
    at,
    make_event,
    make_event_df,
    make_df,
    make_verdict_df,
)
from tests.compare import assert_same_rows, collect_rows


def make_finding(
    seconds=0,
    severity="HIGH",
    hunt="auth_anomalies",
    principal="ana",
    address="10.1.2.3",
):
    return (
        ACCOUNT,
        "2025/03/01",
        f"hunt_{hunt}",
        "T0",
        at(seconds),
        "Call",
        principal,
        address,
        severity,
        severity,
    )


def findings(spark, rows):
    return make_df(spark, " ".join(FINDING_SCHEMA.names), rows)


def test_incident_ends_when_gap_exceeds_thirty_minutes(spark):
    rows = [
        make_finding(0, "MEDIUM"),
        make_finding(1800, "INFO"),
        make_finding(1800, "LOW"),
        make_finding(3600.5, "LOW"),
    ]

    incidents_df = group_into_incidents(findings(spark, rows)).select(
        "first_time", "last_time", "finding_count", "worst_severity"
    )

    assert collect_rows(incidents_df) == [(at(0), at(1800), 3, "MEDIUM")]


def test_attack_chain_stages_fall_within_two_hour_window(spark):
    rows = [
        make_finding(start, "LOW", "discovery_burst") for start in (-2 * HOUR, -1, 0)
    ]
    rows += [
        make_finding(0, "INFO", "account_creation"),
        make_finding(2 * HOUR, "HIGH", "logging_tamper"),
    ]
    rows += [
        make_finding(1, "MEDIUM", "privilege_escalation"),
        make_finding(2, "HIGH", "privilege_escalation"),
    ]

    assert_same_rows(
        trace_attack_chains(findings(spark, rows)).drop("account", "principal"),
        [
            (at(-1), at(0), at(2), None, 3),
            (at(0), at(0), at(2), at(2 * HOUR), 4),
        ],
    )


def test_risk_ranking_counts_each_hunt_once_and_breaks_ties_by_principal(spark):
    rows = [make_finding(principal="zed")] * 9 + [
        make_finding(0, "MEDIUM"),
        make_finding(0, "LOW"),
        make_finding(0, "INFO", "logging_tamper"),
    ]

    ranked_df = rank_cases_by_risk(findings(spark, rows)).select(
        "day_rank", "principal", "risk_score", "hunt_count"
    )

    assert_same_rows(ranked_df, [(1, "ana", 4, 2), (2, "zed", 4, 1)])


def test_network_match_prefers_longest_prefix_then_lowest_range_id(spark):
    cidrs = ["10.0.0.0/8", "10.1.2.99/24", "10.1.2.0/24", "10.1.2.255/33"]
    ranges_df = make_df(
        spark,
        "range_id cidr network_kind",
        [(range_id, cidr, "office") for range_id, cidr in enumerate(cidrs)],
    )
    expected = {"10.1.2.255": 1, "10.1.3.0": 0, "010.1.2.3": None, "11.0.0.0": None}

    matched_df = match_network_ranges(
        findings(spark, [make_finding(address=address) for address in expected]),
        ranges_df,
    )

    assert_same_rows(matched_df.select("sourceIPAddress", "range_id"), expected.items())


def test_suppression_window_is_start_inclusive_and_end_exclusive(spark):
    suppressions_df = make_df(
        spark,
        "suppression_id hunt principal source_ip valid_from valid_to reason",
        [
            (1, "hunt_auth_anomalies", None, "10.1.2.3", at(0), at(10), "drill"),
            (2, None, "ana", None, at(5), None, "admin"),
        ],
    )

    result_df = apply_suppressions(
        findings(spark, [make_finding(seconds) for seconds in (-1, 0, 9, 9, 10)]),
        suppressions_df,
    )

    assert_same_rows(
        result_df.select("event_time", "suppression_id"),
        [(at(-1), None), (at(0), 1), (at(9), 1), (at(9), 1), (at(10), 2)],
    )


def test_correlates_latest_alert_version_with_events_within_300_seconds(spark):
    alert_versions_df = make_df(
        spark,
        "alert_id account alert_type access_key_id first_seen last_seen updated_at",
        [
            (1, ACCOUNT, "old", "KEY", at(0), at(HOUR), at(1)),
            (1, ACCOUNT, "new", "KEY", at(0), at(10), at(2)),
        ],
    )
    suffix_by_offset = {-300.5: "A", -300: "B", 5: "B", 310: "C", 310.5: "D"}
    events = [
        make_event(f"s3:Get{suffix}", seconds, identity={"accessKeyId": "KEY"})
        for seconds, suffix in suffix_by_offset.items()
    ]

    assert collect_rows(
        correlate_alerts(alert_versions_df, make_event_df(spark, events))
    ) == [(1, ACCOUNT, "new", "KEY", 3, 0, 0, 2, at(-300))]


def test_scoring_counts_case_once_per_cutoff_up_to_its_max_severity(spark):
    rows = [make_finding(), make_finding(), make_finding(0, "LOW", principal="bo")]
    verdicts_df = make_verdict_df(
        spark,
        [
            ("ana", "malicious"),
            ("bo", "benign"),
            ("cy", "malicious"),
            ("di", "unclear"),
        ],
    )

    scores = {
        row[1]: row[2:]
        for row in collect_rows(
            score_hunts(findings(spark, rows), verdicts_df, ["hunt_auth_anomalies"])
        )
    }

    assert [scores[cutoff] for cutoff in ("CRITICAL", "HIGH", "LOW")] == [
        (0, 0, 2, None, 0),
        (1, 0, 1, 1, 0.5),
        (1, 1, 1, 0.5, 0.5),
    ]


def test_periodic_caller_requires_70_percent_of_gaps_within_10_percent_of_period(spark):
    gaps_by_user = {
        "steady": [90, 110, *[100] * 5, 89, 111, 500],
        "loose": [90, *[100] * 5, 89, 111, 111, 500],
        "brief": [100] * 7,
    }
    events = [
        make_event("sqs:Poll", seconds, user)
        for user, gaps in gaps_by_user.items()
        for seconds in accumulate(gaps, initial=0)
    ]

    periodic_callers_df = find_periodic_callers(
        make_event_df(spark, events * 2)
    ).select("principal", "gap_count", "period_seconds", "regular_gaps")

    assert collect_rows(periodic_callers_df) == [("steady", 10, 100, 7)]


def test_median_repeat_interval_pools_gaps_across_principals(spark):
    events = [
        make_event("sqs:Poll", seconds, user)
        for seconds, user in [
            (0, "ana"),
            (0, "ana"),
            (10.9, "ana"),
            (0, "bo"),
            (61, "bo"),
        ]
    ]

    profile_df = profile_apis(make_event_df(spark, events)).select(
        "calls", "principals", "median_repeat_seconds"
    )

    assert collect_rows(profile_df) == [(5, 2, 35.5)]


def test_threshold_sweep_groups_more_events_in_wider_buckets(spark):
    events = [
        make_event(f"ec2:List{suffix}", seconds)
        for suffix, seconds in zip("ABC", (0, 60, 300))
    ]

    sweep_df = sweep_thresholds(make_event_df(spark, events), (1, 5, 15), 3).filter(
        "threshold > 1"
    )

    assert_same_rows(
        sweep_df.select("width_minutes", "threshold", "finding_count"),
        [
            (1, 2, 0),
            (1, 3, 0),
            (5, 2, 1),
            (5, 3, 0),
            (15, 2, 1),
            (15, 3, 1),
        ],
    )


def test_rollup_counts_distinct_account_principal_pairs(spark):
    rows = [
        make_finding(),
        make_finding(),
        make_finding(0, "LOW"),
        make_finding(principal=None),
        ("unregistered", *make_finding()[1:]),
    ]
    accounts_df = make_df(spark, "account environment", [(ACCOUNT, "prod")])

    totals_df = (
        roll_up_findings(findings(spark, rows), accounts_df)
        .filter("technique IS NULL")
        .drop("technique")
    )

    assert_same_rows(
        totals_df,
        [
            ("prod", "HIGH", 3, 1, 1),
            ("prod", "LOW", 1, 1, 1),
            ("unknown", "HIGH", 1, 1, 1),
            ("prod", None, 4, 1, 1),
            ("unknown", None, 1, 1, 1),
            (None, "HIGH", 4, 2, 2),
            (None, "LOW", 1, 1, 1),
            (None, None, 5, 2, 2),
        ],
    )


def test_timeline_assigns_events_to_nearest_anchor_within_900_seconds_preferring_earlier_on_ties(
    spark,
):
    events = [
        make_event("s3:GetObject", seconds)
        for seconds in (-900.5, -900, -0.5, 500, 500, 500.5, 1900, 1900.5)
    ]
    anchors_df = findings(spark, [make_finding(0), make_finding(0), make_finding(1000)])

    timelines_df = build_timelines(
        make_event_df(spark, [*events, make_event("s3:GetObject", 1, "bo")]), anchors_df
    )

    assert_same_rows(
        timelines_df.select("anchor_time", "step_number", "offset_seconds"),
        [
            (at(0), 1, -900),
            (at(0), 2, 0),
            (at(0), 3, 500),
            (at(0), 4, 500),
            (at(1000), 1, -499),
            (at(1000), 2, 900),
        ],
    )


def test_sampling_deduplicates_findings_and_selects_lowest_hashes_per_stratum(spark):
    def hash_finding(principal, severity="HIGH"):
        content = f"{ACCOUNT}|2025/03/01|hunt_auth_anomalies|1740830400000000|Call|{principal}|10.1.2.3|{severity}"
        return sha256(content.encode()).hexdigest()

    rows = [make_finding(principal=name) for name in "abcabc"] + [
        make_finding(0, "LOW", principal=None)
    ]

    sample_df = sample_findings(findings(spark, rows), per_stratum=2).select(
        "draw", "stratum_size"
    )

    assert_same_rows(
        sample_df,
        [
            *[(digest, 3) for digest in sorted(map(hash_finding, "abc"))[:2]],
            (hash_finding("<null>", "LOW"), 1),
        ],
    )


def test_baseline_of_100_buckets_excludes_only_highest_api_count(spark):
    def make_read_events(user, seconds, api_count):
        return [make_event(f"ec2:List{i}", seconds, user) for i in range(api_count)]

    baseline_counts = [1] * 98 + [4, 9]
    events = [
        event
        for bucket, api_count in enumerate(baseline_counts)
        for event in make_read_events("ana", bucket * 300 - 24 * HOUR, api_count)
    ]
    events += [
        *make_read_events("ana", 0, 4),
        *make_read_events("ana", 300, 5),
        *make_read_events("new", 0, 2),
        *make_read_events("new", 300, 3),
    ]

    bursts_df = find_bursts_above_baseline(
        make_event_df(spark, events), "2025/03/01"
    ).drop("account", "dt", "sourceIPAddress")

    assert_same_rows(
        bursts_df, [(at(300), "ana", 5, 100, 4, 5), (at(300), "new", 3, 0, None, 3)]
    )


def test_exclusion_requires_five_benign_cases_and_20_to_1_benign_to_malicious_ratio(
    spark,
):
    case_counts = {
        "Few": (4, 0),
        "Enough": (5, 0),
        "Risky": (19, 1),
        "Outweighed": (20, 1),
    }
    verdicts = [(f"benign{i}", "benign") for i in range(20)] + [
        ("malicious0", "malicious")
    ]
    events = [
        make_event(f"s3:{event_name}", 0, f"{verdict}{i}", errorCode="AccessDenied")
        for event_name, counts in case_counts.items()
        for verdict, count in zip(("benign", "malicious"), counts)
        for i in range(count)
    ]

    suggestions_df = suggest_exclusions(
        make_event_df(spark, events * 2), make_verdict_df(spark, verdicts)
    )

    assert_same_rows(
        suggestions_df.drop("errorCode"),
        [
            ("Few", 8, 4, 0, False),
            ("Enough", 10, 5, 0, True),
            ("Risky", 40, 19, 1, False),
            ("Outweighed", 42, 20, 1, True),
        ],
    )


def test_row_matching_two_exclusions_is_restored_only_when_both_are_removed(spark):
    third_api_by_user = {"ana": "glue:GetTables", "bo": "glue:ListDomains"}
    events = [
        make_event(api, 0, user)
        for user, third_api in third_api_by_user.items()
        for api in ("ec2:ListA", "ec2:ListB", third_api)
    ]
    events += [
        make_event(
            "uxc:GetAccountColor", 0, "cy", errorCode="AccessDenied", readOnly="false"
        )
    ] * 2
    events_df = make_event_df(spark, events)

    impact_rows = collect_rows(measure_exclusion_impact(events_df))
    comparison_rows = collect_rows(compare_tuning(events_df))

    assert (len(impact_rows), len(comparison_rows)) == (15, 7)
    assert_same_rows(
        [row for row in impact_rows if any(row[3:])],
        [
            ("hunt_discovery_burst", "service", "glue", 1, 1),
            ("hunt_auth_anomalies", "name", "GetAccountColor", 2, 2),
        ],
    )
    assert_same_rows(
        [row for row in comparison_rows if any(row[1:])],
        [
            ("hunt_discovery_burst", 2, 0, 2),
            ("hunt_auth_anomalies", 2, 0, 2),
            ("total", 4, 0, 4),
        ],
    )
