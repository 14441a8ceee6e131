"""Validate the models against held-out verdicts, brute-force reference results and cases with known outputs."""

import math
from collections import Counter, defaultdict

import numpy as np

from auditsift.functions.times import DAY
from auditsift.learning.classifier import classify_recent, triage_classifier
from auditsift.learning.habits import behaviour_anomaly_score
from auditsift.learning.lookalikes import find_similar_cases, lookalike_activity
from auditsift.learning.peers import (
    cluster_peers,
    peer_groups,
    build_profile_vectors,
    build_service_profiles,
)
from auditsift.learning.templates import (
    WILDCARD,
    error_message_templates,
    summarise_message_templates,
)
from auditsift.operators.similarity import find_similar_marked_sets
from auditsift.sources.tables import load_events, load_table
from tests.builders import ACCOUNT, at, make_event, make_event_df, make_df
from tests.compare import assert_same_rows, query_sql_definition, collect_rows


def compute_auc(scores, data_dir):
    """Return the ROC AUC: the fraction of malicious/benign pairs where the malicious case scores higher (ties count half)."""
    verdicts = {
        row[:3]: row[3] for row in query_sql_definition(data_dir, "final_verdicts")
    }
    malicious_scores, benign_scores = (
        np.array(
            [score for case, score in scores.items() if verdicts.get(case) == verdict]
        )
        for verdict in ("malicious", "benign")
    )
    assert min(len(malicious_scores), len(benign_scores)) >= 50
    return (np.sign(malicious_scores[:, None] - benign_scores).mean() + 1) / 2


def get_recent_cases(data_dir):
    return query_sql_definition(
        data_dir,
        "call_facts",
        """
        SELECT account, principal, dt, count(*) FROM defined
        WHERE principal IS NOT NULL AND day > (SELECT max(day) FROM defined) - 10 GROUP BY ALL
    """,
    )


def test_classifier_ranks_held_out_cases(spark, tables):
    data_dir = f"{tables}/sf0.1"
    rows = collect_rows(triage_classifier(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in rows], [row[:3] for row in get_recent_cases(data_dir)]
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    assert compute_auc({row[:3]: row[3] for row in rows}, data_dir) >= 0.9


def test_classifier_ignores_recent_verdicts_and_returns_neutral_score_for_single_class(
    spark, data_dir, tmp_path
):
    verdicts_df = load_table(spark, data_dir, "analyst_verdicts").filter(
        "verdict = 'benign' OR dt >= '2025/03/07'"
    )
    rows = collect_rows(
        classify_recent(
            load_events(spark, data_dir),
            verdicts_df,
            "2025/03/07",
            str(tmp_path / "model"),
        )
    )
    assert_same_rows(rows, [(*row[:3], 0.5) for row in get_recent_cases(data_dir)])


def test_anomaly_score_ranks_cases_without_labels(spark, tables):
    data_dir = f"{tables}/sf0.1"
    scores = {
        row[:3]: row[4]
        for row in collect_rows(behaviour_anomaly_score(spark, data_dir))
    }
    assert compute_auc(scores, data_dir) >= 0.8


def test_anomaly_score_is_finite_for_edge_cases(spark, data_dir):
    rows = collect_rows(behaviour_anomaly_score(spark, data_dir))

    assert_same_rows([row[:4] for row in rows], get_recent_cases(data_dir))
    assert all(math.isfinite(row[4]) for row in rows)


def test_peer_groups_are_compact_and_converged(spark, tables):
    data_dir = f"{tables}/sf0.01"
    service_counts = defaultdict(Counter)
    for account, principal, service in query_sql_definition(
        data_dir,
        "call_facts",
        """
        SELECT account, principal, service FROM defined
        WHERE strictly_direct AND principal IS NOT NULL AND service IS NOT NULL
    """,
    ):
        service_counts[account, principal][service] += 1
    rows = collect_rows(peer_groups(spark, data_dir))
    services = sorted(set().union(*service_counts.values()))
    profiles = np.array(
        [
            [service_counts[row[:2]][service] / row[2] for service in services]
            for row in rows
        ]
    )
    groups = np.array([row[3] for row in rows])
    centroid_distances = {
        group: np.linalg.norm(profiles - profiles[groups == group].mean(0), axis=1)
        for group in set(groups)
    }
    assigned_distances = np.array(
        [centroid_distances[group][index] for index, group in enumerate(groups)]
    )

    assert_same_rows(
        [row[:3] for row in rows],
        [
            (*key, counts.total())
            for key, counts in service_counts.items()
            if counts.total() >= 20
        ],
    )
    assert set(groups) <= set(range(6))
    assert np.allclose([row[4] for row in rows], assigned_distances)
    assert (
        np.mean(assigned_distances <= np.min(list(centroid_distances.values()), axis=0))
        >= 0.95
    )
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(0)) ** 2
    ).sum() / 2


def test_identical_profiles_share_group_and_low_activity_principals_are_excluded(spark):
    calls = [
        make_event("s3:ListBuckets", user=user)
        for user in "a" * 20 + "b" * 40 + "c" * 19
    ]
    clusters_df = cluster_peers(build_service_profiles(make_event_df(spark, calls)))

    assert_same_rows(
        clusters_df, [(ACCOUNT, "a", 20, 0, 0.0), (ACCOUNT, "b", 40, 0, 0.0)]
    )
    assert (
        cluster_peers(build_service_profiles(make_event_df(spark, calls[:5]))).count()
        == 0
    )


def test_lookalikes_match_exhaustive_search(spark, tables):
    data_dir = f"{tables}/sf0.1"
    api_sets = {
        row[:3]: set(row[3])
        for row in query_sql_definition(
            data_dir,
            "direct_reads",
            """
        SELECT account, principal, dt, list(DISTINCT api) AS apis FROM defined
        WHERE kept AND principal IS NOT NULL GROUP BY ALL HAVING len(apis) >= 10
    """,
        )
    }
    malicious_cases = {
        row[:3]
        for row in query_sql_definition(data_dir, "final_verdicts")
        if row[3] == "malicious"
    } & set(api_sets)
    similar_pairs = {
        (case, other): similarity
        for case in api_sets
        for other in malicious_cases - {case}
        if (
            similarity := len(api_sets[case] & api_sets[other])
            / len(api_sets[case] | api_sets[other])
        )
        >= 0.6
    }
    rows = collect_rows(lookalike_activity(spark, data_dir))

    assert_same_rows(
        [row[:4] for row in rows],
        {(*case, len(api_sets[case])) for case, _ in similar_pairs},
    )
    assert rows and all(similar_pairs[row[:3], row[4:7]] == row[7] for row in rows)


def test_similar_cases_exclude_self_matches(spark):
    apis_by_user = {
        "alone": range(50, 60),
        "twin1": range(10),
        "twin2": range(10),
        "near": range(1, 11),
        "far": range(5, 15),
    }
    events_df = make_event_df(
        spark,
        [
            make_event(f"ec2:List{n}", user=user)
            for user, api_ids in apis_by_user.items()
            for n in api_ids
        ],
    )
    verdicts_df = make_df(
        spark,
        "verdict_id account principal dt verdict decided_at",
        [
            (1, ACCOUNT, user, "2025/03/01", "malicious", at(0))
            for user in ("alone", "twin1", "twin2")
        ],
    )
    assert_same_rows(
        find_similar_cases(events_df, verdicts_df).select(
            "principal", "match_principal", "similarity"
        ),
        [("twin1", "twin2", 1.0), ("twin2", "twin1", 1.0), ("near", "twin1", 9 / 11)],
    )


def test_similarity_search_covers_every_tier_of_marked_sets(spark):
    sets = [
        (n, [n // 2 * 100 + item for item in range(n % 2, 12)], n % 2 == 0)
        for n in range(60)
    ]
    matches_df = find_similar_marked_sets(
        make_df(spark, "set_id items marked", sets), 0.6, first_tier=1
    )
    assert_same_rows(matches_df, [(n, n - 1, 11 / 12) for n in range(1, 60, 2)])


def test_templates_are_extracted_from_error_messages(spark):
    # Synthetic error messages.
    names = ["ana", "bo", "cy", "di", "ed"]
    messages = [
        f"User {user} may not read vault {vault}" for user in names for vault in names
    ]
    messages += [f"Too many calls, wait {wait_ms} ms" for wait_ms in (100, 200)] + [
        "Denied for arn:x:user/ana"
    ]
    messages += ["Denied for nobody"]
    messages += [
        "The key is disabled",
        "The key is expired",
        "Gone",
        "Lost",
        "Late",
        "Odd",
        " ",
    ]
    calls = [
        make_event("kms:Decrypt", errorCode="E", errorMessage=message)
        for message in messages
    ]
    calls += [
        make_event("kms:Decrypt", DAY, errorMessage="Never seen before"),
        make_event("kms:Decrypt"),
    ]

    templates_df = summarise_message_templates(
        make_event_df(spark, calls), "2025/03/02"
    )

    assert_same_rows(
        templates_df.select("template", "calls", "is_new"),
        [
            ("User <*> may not read vault <*>", 25, False),
            ("Too many calls, wait <*> ms", 2, False),
            ("Denied for <*>", 2, False),
            ("Never seen before", 1, True),
            *[(message.strip(), 1, False) for message in messages[-7:]],
        ],
    )


def test_templates_cover_all_messages_and_match_their_examples(spark, data_dir):
    templates = error_message_templates(spark, data_dir).collect()

    assert (
        sum(row.calls for row in templates)
        == load_events(spark, data_dir).filter("errorMessage IS NOT NULL").count()
    )
    for row in templates:
        assert all(
            token in (example_token, WILDCARD)
            for token, example_token in zip(
                row.template.split(), row.example.split(), strict=True
            )
        )


def test_profile_vectors_have_one_dimension_per_service_at_high_cardinality(spark):
    rows = [
        (ACCOUNT, f"user{index % 3}", 500, f"service{index}", 1 / 500)
        for index in range(1500)
    ]

    vectors = [
        row.features
        for row in build_profile_vectors(
            make_df(spark, "account principal calls service share", rows)
        ).collect()
    ]

    assert np.allclose(
        sum(vector.toArray() for vector in vectors), np.full(1500, 1 / 500)
    )
