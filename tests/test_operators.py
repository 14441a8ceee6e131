"""Test generic operators against brute-force results on random rows with ties, duplicates and nulls."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    desc,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from auditsift.functions.payloads import json_scalar
from auditsift.operators.frames import collapse_copies, explode_copies
from auditsift.operators.intervals import sum_over_periods, count_distinct_over_periods
from auditsift.operators.joins import broadcast_if_small, lookup_join, with_first_seen
from auditsift.operators.ranks import top_per_group
from auditsift.operators.sequences import (
    max_aggregate,
    min_aggregate,
    total,
    with_lead,
    with_running_aggregates,
)
from tests.builders import at, make_df, settings
from tests.compare import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def rng():
    return random.Random(11)


def generate_random_rows(rng, count=400):
    return [
        (
            rng.choice(["hot", "hot", "cold", None]),
            at(rng.randrange(-90, 90) / 2),
            rng.choice([*range(9), None]),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("slice_seconds", [1, 7, 3600])
def test_lead_finds_next_row_across_time_slices(spark, rng, slice_seconds):
    tiebreakers = ["a", "ab1", "ab2", "b", "", None]
    rows = [
        (key, rng.choice([time, time, None]), rng.choice(tiebreakers))
        for key, time, _ in generate_random_rows(rng)
    ]
    expected = []
    for key in ("hot", "cold", None):
        series = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: [(v is None, v) for v in row],
        )
        expected += [
            (*row, *next_row[1:])
            for row, next_row in zip(series, [*series[1:], (None,) * 3])
        ]

    lead_columns = {"next_time": "time", "next_tie": "tie"}
    result_df = with_lead(
        make_df(spark, "key time tie", rows),
        ["key"],
        "time",
        lead_columns,
        ["tie"],
        slice_seconds,
    )

    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("slice_seconds", [1, 7, 3600])
def test_running_aggregates_accumulate_across_time_slices(spark, rng, slice_seconds):
    rows = generate_random_rows(rng)
    expected = []
    for key, time, value in rows:
        past = [v for k, t, v in rows if k == key and t <= time and v is not None]
        future = [v for k, t, v in rows if k == key and t >= time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                sum(past),
                max(past, default=None),
                min(future, default=None),
            )
        )

    result_df = with_running_aggregates(
        make_df(spark, "key time value", rows),
        ["key"],
        "time",
        slice_seconds=slice_seconds,
        past={"sum": total("value"), "max": max_aggregate("value")},
        future={"min": min_aggregate("value")},
    )

    assert_same_rows(result_df, expected)


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(30_000).select(
        lit("hot").alias("key"), timestamp_seconds("id").alias("time")
    )
    result_dfs = [
        with_lead(df, ["key"], "time", {"result": "time"}),
        with_running_aggregates(
            df, ["key"], "time", past={"result": max_aggregate("time")}
        ),
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        for result_df in result_dfs:
            partition_sizes = (
                result_df.groupBy(spark_partition_id()).agg(F.count("result")).collect()
            )
            assert max(size for _, size in partition_sizes) < 6_000


def test_running_aggregates_scan_and_shuffle_input_once_with_filter_and_projection(
    spark,
):
    df = spark.range(3000).select(
        (col("id") % 3).alias("key"), timestamp_seconds("id").alias("time"), "id"
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        "time",
        past={"sum": total("id")},
        future={"last": max_aggregate("time")},
    )

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plan = physical_plan(result_df.filter("key > 0").select("sum"))

    # The input is shuffled once; the other two shuffles contain one row per time slice.
    assert [
        plan.count(node) for node in (") Range", ") ReusedExchange", ") Exchange")
    ] == [1, 1, 3]


def test_sum_handles_overlapping_empty_and_reversed_periods(spark, rng):
    points = generate_random_rows(rng, 120)
    periods = {
        (key, start, at(rng.randrange(-90, 90) / 2))
        for key, start, _ in generate_random_rows(rng, 150)
    }
    expected = []
    for key, start, end in periods:
        matched_points = [
            (t, v or 0) for k, t, v in points if k == key and start <= t <= end
        ]
        times = [time for time, _ in matched_points]
        values = [value for _, value in matched_points]
        expected.append(
            (
                key,
                start,
                end,
                sum(values),
                min(times, default=None),
                max(times, default=None),
            )
        )

    totals_df = sum_over_periods(
        make_df(spark, "key start end", list(periods)),
        make_df(spark, "key time value", points),
        ["key"],
        "time",
        "start",
        "end",
        ["value"],
    )

    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize(
    "middle", [at(0), datetime(1970, 1, 1)], ids=["recent", "around 1970"]
)
def test_count_distinct_handles_overlapping_empty_and_reversed_periods(
    spark, rng, middle
):
    def generate_timestamp():
        return middle + timedelta(microseconds=rng.randrange(-40, 40) << 22)

    points = [
        (key, generate_timestamp(), value)
        for key, _, value in generate_random_rows(rng, 90)
    ]
    periods = {
        (key, generate_timestamp(), generate_timestamp())
        for key, *_ in generate_random_rows(rng, 300)
    }
    periods |= {(key, time, time) for key, time, _ in points[:10]}

    def count_distinct(key, start, end):
        return len(
            {
                v
                for k, t, v in points
                if key is not None and k == key and start <= t <= end
            }
            - {None}
        )

    counts_df = count_distinct_over_periods(
        make_df(spark, "key start end", list(periods)),
        make_df(spark, "key time value", points),
        ["key"],
        "time",
        "start",
        "end",
        "value",
    )

    assert_same_rows(
        counts_df, [(*period, count_distinct(*period)) for period in periods]
    )


def test_explode_copies_distributes_duplicates_across_tasks(spark):
    exploded_df = explode_copies(
        collapse_copies(spark.range(250_001).select(lit("same").alias("value")))
    )
    task_count, distinct_copy_count, max_copy_number = (
        exploded_df.withColumn("task", spark_partition_id())
        .select(
            F.count_distinct("task"),
            F.count_distinct("copy_number"),
            F.max("copy_number"),
        )
        .first()
    )

    assert (
        task_count > 1
        and distinct_copy_count == max_copy_number == exploded_df.count() == 250_001
    )


def test_first_seen_uses_skew_join_for_hot_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("time")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        },
    ):
        first_seen_df = with_first_seen(df, ["key"], "time", "first")
        assert first_seen_df.toArrow().num_rows == 90_000
        assert "skew=true" in physical_plan(first_seen_df)


def test_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100).withColumn("text", lit("x" * 100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(df, broadcast_if_small(lookup_df, 20_000), ["id"])
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(df, broadcast_if_small(lookup_df, 10_000), ["id"])
        )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )

    assert sorted(row.id for row in top_df.collect()) == [96, 97, 98, 99]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_json_scalar_extracts_only_scalars_from_valid_json(spark):
    expected = {
        '{"a": "x"}': "x",
        '{"a": "{x}"}': "{x}",
        '{"a": ""}': "",
        '{"a": 1.0}': "1.0",
        '{"a": -7}': "-7",
        ' {"a": true}\n': "true",
        '{"\\u0061": "null"}': "null",
        '{"a": null}': None,
        '{"a": [1]}': None,
        '{"a": {}}': None,
        '{"A": 1}': None,
        '[{"a": 1}]': None,
        '{"a": 1': None,
        '{"a": 1}]': None,
        '{"a": 1}, 2': None,
        "{'a': 1}": None,
        "": None,
        None: None,
    }
    json_df = make_df(spark, "text", [(text,) for text in expected])
    assert (
        dict(collect_rows(json_df.select("text", json_scalar("text", "a")))) == expected
    )


def test_broadcast_size_includes_nested_values(spark):
    def is_broadcast(array_size):
        nested_column = struct(
            create_map(lit("k"), array_repeat(lit("x" * 100), array_size))
        ).alias("nested")
        lookup_df = broadcast_if_small(
            spark.range(1).select("id", nested_column), limit_bytes=1000
        )
        return "Broadcast" in physical_plan(spark.range(9).join(lookup_df, "id"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(1) and not is_broadcast(10)
