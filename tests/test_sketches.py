"""Test that sketch estimates are within their documented error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from auditsift.sketches.footprint import approx_weekly_footprint
from auditsift.sketches.heavy_hitters import approx_noisy_callers, find_heavy_hitters
from auditsift.sketches.quantiles import approx_burst_quantiles, approx_lag_quantiles
from tests.builders import ACCOUNT, make_event, make_event_df, settings
from tests.compare import assert_same_rows, query_sql_definition, collect_rows


def assert_near_rank(estimate, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / 500 + 1
    assert min_rank <= max_rank, "the estimate must be a value that occurs"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


@pytest.fixture(params=["odd rows", "many rows"])
def folder(request, data_dir, tables):
    return data_dir if request.param == "odd rows" else f"{tables}/sf0.1"


def test_weekly_footprint(spark, folder):
    exact = {
        row[:2]: row[2:]
        for row in query_sql_definition(
            folder,
            "call_facts",
            """
        SELECT account, days.dt, count(*), count(DISTINCT sourceIPAddress),
          count(DISTINCT userIdentity.accessKeyId), count(DISTINCT api)
        FROM (SELECT DISTINCT account, dt, day FROM defined WHERE direct) AS days JOIN defined USING (account)
        WHERE direct AND defined.day BETWEEN days.day - 6 AND days.day
        GROUP BY ALL
    """,
        )
    }
    rows = collect_rows(approx_weekly_footprint(spark, folder))

    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts[0]) for key, counts in exact.items()]
    )
    for row in rows:
        for estimate, exact_count in zip(row[3:], exact[row[:2]][1:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_burst_quantiles(spark, folder):
    exact = {}
    for environment, call_counts, api_counts in query_sql_definition(
        folder,
        "discovery_buckets",
        """
        SELECT coalesce(environment, 'unknown'), list(call_count), list(distinct_apis)
        FROM defined LEFT JOIN org_accounts USING (account) WHERE bucket_start IS NOT NULL GROUP BY ALL
    """,
    ):
        exact |= {
            (environment, "call_count"): sorted(call_counts),
            (environment, "distinct_apis"): sorted(api_counts),
        }
    rows = collect_rows(approx_burst_quantiles(spark, folder))

    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, pct, len(exact[key])) for key in exact for pct in (50, 90, 99)],
    )
    for environment, metric, pct, _, estimate in rows:
        assert_near_rank(estimate, exact[environment, metric], pct / 100)


def test_lag_quantiles(spark, folder):
    query = "SELECT region, dt, list(lag_seconds) FROM defined WHERE timed GROUP BY ALL"
    exact = {
        (region, dt): sorted(lags)
        for region, dt, lags in query_sql_definition(folder, "call_facts", query)
    }
    rows = collect_rows(approx_lag_quantiles(spark, folder))

    assert_same_rows(
        [(*row[:3], row[6]) for row in rows],
        [(*key, len(lags), lags[-1]) for key, lags in exact.items()],
    )
    for row in rows:
        for estimate, quantile in zip(row[3:6], (0.5, 0.95, 0.99)):
            assert_near_rank(estimate, exact[row[:2]], quantile)


def test_noisy_callers(spark, folder):
    query = "SELECT account, principal, api FROM defined WHERE principal IS NOT NULL AND api IS NOT NULL"
    exact = Counter(query_sql_definition(folder, "call_facts", query))
    expected_total = exact.total()
    rows = collect_rows(approx_noisy_callers(spark, folder))

    assert (
        {row[:3] for row in rows}
        >= {key for key, count in exact.items() if count >= expected_total / 500}
        != set()
    )
    for *key, estimate, total_calls in rows:
        assert total_calls == expected_total
        assert (
            exact[tuple(key)]
            >= expected_total / 1000
            >= abs(estimate - exact[tuple(key)])
        )


def test_find_heavy_hitters_handles_empty_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_rows(find_heavy_hitters(make_event_df(spark, []))) == []
        assert collect_rows(
            find_heavy_hitters(make_event_df(spark, [make_event("s3:Get")]))
        ) == [(ACCOUNT, "ana", "s3:Get", 1, 1)]
