"""Compare the graph jobs with pure Python reference implementations on the test tables and on edge-case graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from auditsift.graph.principals import (
    cluster_by_address,
    shared_source_clusters,
    user_creation_lineage,
)
from auditsift.graph.role_chains import role_centrality, role_reach, role_session_origin
from auditsift.operators.graphs import (
    connected_components,
    count_descendants,
    follow_parents,
    page_rank,
    shortest_paths,
)
from tests.builders import ACCOUNT, make_df, settings
from tests.compare import assert_same_rows, query_sql_definition


def find_path_to_root(parents, node):
    """Return the path from ``node`` to its root, or None if the path enters a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if len(path) > len(parents):
            return None
        path.append(parents[path[-1]])
    return path


def find_shortest_paths(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    paths = []
    for source in list(adjacency):
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            paths += [(source, target, hops) for target in frontier]
    return paths


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for node, other, _ in find_shortest_paths(
        [*edges, *[edge[::-1] for edge in edges]]
    ):
        component_ids[node] = min(component_ids[node], other)
    return component_ids


@pytest.fixture(scope="module")
def role_edges(data_dir):
    return query_sql_definition(
        data_dir,
        "call_payloads",
        """
        SELECT DISTINCT coalesce(userIdentity.sessionContext.sessionIssuer.arn, userIdentity.arn) AS caller,
          request['roleArn'] AS role
        FROM defined WHERE api = 'sts:AssumeRole' AND successful AND caller <> role
    """,
    )


def test_sessions_are_traced_to_their_origin(spark, data_dir):
    sessions_by_key = {
        key: rest
        for key, *rest in query_sql_definition(
            data_dir,
            "call_payloads",
            """
        SELECT response['credentials.accessKeyId'] AS key, userIdentity.accessKeyId AS parent,
          coalesce(userIdentity.arn, userIdentity.invokedBy, userIdentity.accountId) AS caller,
          request['roleArn'] AS role
        FROM defined WHERE api = 'sts:AssumeRole' AND successful AND key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY parent, caller, role) = 1
    """,
        )
    }
    parents = {key: parent for key, (parent, _, _) in sessions_by_key.items()}
    expected = []
    for key, (_, _, role) in sessions_by_key.items():
        path = find_path_to_root(parents, key)
        expected.append(
            (
                key,
                role,
                *(
                    (sessions_by_key[path[-1]][1], parents[path[-1]], len(path))
                    if path
                    else [None] * 3
                ),
            )
        )

    assert_same_rows(role_session_origin(spark, data_dir), expected)


def test_users_are_traced_to_their_root_creator(spark, data_dir):
    creations = query_sql_definition(
        data_dir,
        "user_creations",
        """
        SELECT account, target, created_time, principal FROM defined
        WHERE successful AND target IS NOT NULL AND created_time IS NOT NULL AND principal IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account, target ORDER BY created_time, principal) = 1
    """,
    )
    parents = {
        (account, user): (account, creator) for account, user, _, creator in creations
    }
    paths = {user: find_path_to_root(parents, user) for user in parents}
    descendant_counts = Counter(
        node for path in paths.values() if path for node in path[1:]
    )
    expected = [
        (
            *row,
            *(
                (parents[path[-1]][1], len(path), descendant_counts[row[:2]])
                if (path := paths[row[:2]])
                else [None] * 3
            ),
        )
        for row in creations
    ]
    assert_same_rows(user_creation_lineage(spark, data_dir), expected)


def test_parent_traversal_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node - 1 for node in range(40)} | {
        node: rng.choice([5, node // 2]) for node in range(40, 200)
    }
    parents |= {300: 300, 301: 300, 310: 311, 311: 312, 312: 310, 313: 312, 320: None}
    paths = {node: find_path_to_root(parents, node) for node in parents}
    descendant_counts = Counter(
        node for path in paths.values() if path for node in path[1:]
    )

    ancestry = follow_parents(
        make_df(spark, "node parent", list(parents.items())), top=["node"]
    )

    assert_same_rows(
        ancestry.walks.select("node", "top.node", "depth"),
        [(node, path and path[-1], path and len(path)) for node, path in paths.items()],
    )
    assert_same_rows(
        count_descendants(ancestry),
        [(node, descendant_counts[node]) for node, path in paths.items() if path],
    )


def test_role_reach_matches_breadth_first_search(spark, data_dir, role_edges):
    assert_same_rows(role_reach(spark, data_dir), find_shortest_paths(role_edges))


def test_shortest_paths_across_dense_and_sparse_subgraphs(spark):
    rng = random.Random(5)
    edges = {(node, node + 1) for node in range(30, 70)} | {
        tuple(rng.sample(range(31), 2)) for _ in range(400)
    }
    assert_same_rows(
        shortest_paths(make_df(spark, "source target", list(edges))),
        find_shortest_paths(edges),
    )


def test_shortest_paths_are_complete_in_wide_and_deep_graph(spark):
    edges = [
        (layer * 8 + a, layer * 8 + 8 + b)
        for layer in range(30)
        for a in range(8)
        for b in range(8)
    ]
    assert_same_rows(
        shortest_paths(make_df(spark, "source target", edges)),
        find_shortest_paths(edges),
    )


def test_role_centrality_matches_reference_page_rank(spark, data_dir, role_edges):
    out_degree = Counter(edge[0] for edge in role_edges)
    in_degree = Counter(edge[1] for edge in role_edges)
    nodes = {*out_degree, *in_degree}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in role_edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    expected = [
        (node, in_degree[node], out_degree[node], score)
        for node, score in scores.items()
    ]
    assert_same_rows(role_centrality(spark, data_dir), expected)


def test_page_rank_is_unchanged_without_broadcast(spark, role_edges):
    edges_df = make_df(spark, "source target", role_edges)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            page_rank(edges_df, iterations=3, max_broadcast_nodes=0),
            page_rank(edges_df, iterations=3),
        )


def test_shared_source_clusters_match_connected_components(spark, data_dir):
    principal_ips = query_sql_definition(
        data_dir,
        "findings",
        """
        SELECT DISTINCT account, principal, sourceIPAddress FROM defined
        WHERE severity IN ('HIGH', 'CRITICAL') AND principal IS NOT NULL
    """,
    )
    principals_per_ip = Counter(address for *_, address in principal_ips)
    edges = [
        (a[:2], b[:2])
        for a, b in combinations(principal_ips, 2)
        if a[2] and a[2] == b[2] and principals_per_ip[a[2]] <= 20
    ]
    component_ids = find_connected_components({row[:2] for row in principal_ips}, edges)
    expected = []
    for node, component_id in component_ids.items():
        cluster = [
            other for other in component_ids if component_ids[other] == component_id
        ]
        expected.append(
            (
                *node,
                *component_id,
                len(cluster),
                len({account for account, _ in cluster}),
            )
        )

    assert_same_rows(shared_source_clusters(spark, data_dir), expected)


def test_clustering_ignores_gateway_addresses(spark):
    principal_ips = [(ACCOUNT, user, "gateway") for user in "abc"] + [
        (ACCOUNT, user, "home") for user in "bc"
    ]
    clusters_df = cluster_by_address(
        make_df(spark, "account principal sourceIPAddress", principal_ips),
        gateway_members=2,
    )
    assert_same_rows(
        clusters_df.select("principal", "cluster_principal"),
        [("a", "a"), ("b", "b"), ("c", "b")],
    )


def test_connected_components_on_randomly_ordered_chains(spark):
    nodes = random.Random(9).sample(range(120), 120)
    edges = [pair for index, pair in enumerate(zip(nodes, nodes[1:])) if index % 45] + [
        (7, 7)
    ]
    expected = [
        (node, component_id)
        for node, component_id in find_connected_components(nodes, edges).items()
        if node != component_id
    ]
    assert_same_rows(
        connected_components(make_df(spark, "source target", edges)), expected
    )
