"""Test table maintenance jobs after reruns, interruptions and overwrites with empty data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col

from auditsift.functions.times import DAY
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.base import CustomHunt
from auditsift.hunts.pack import get_findings
from auditsift.maintenance.address_baseline import AddressBaseline
from auditsift.maintenance.compaction import compact
from auditsift.maintenance.late_deliveries import merge_files
from auditsift.maintenance.retention import expire_days, register_table
from auditsift.plans.backfill import FindingsStore, backfill
from auditsift.sinks.tables import event_table
from auditsift.sources.days import list_partition_days, on_day
from auditsift.sources.tables import load_events
from auditsift.workspace import exists, qualify_path, shared_root, temporary_folder
from tests.builders import at, make_event, make_event_df, make_log_df, make_log_key
from tests.compare import assert_same_rows, physical_plan


def test_compaction_preserves_all_values(spark, data_dir, tmp_path):
    events_df = load_events(spark, data_dir).unionByName(
        make_event_df(spark, [make_event("s3:ListBuckets", region="")])
    )
    table = event_table(str(tmp_path))
    compact(events_df, table)

    assert_same_rows(table.read(spark), events_df)
    assert (
        max(Counter(path.parent for path in tmp_path.rglob("*.parquet")).values()) == 1
    )
    assert re.search(
        r"PartitionFilters: .*2025/03/01",
        physical_plan(on_day(table.read(spark), "2025/03/01")),
    )


def test_overwriting_day_clears_stale_partitions(spark, tmp_path):
    table = event_table(str(tmp_path))
    next_day_event = make_event("s3:ListBuckets", DAY)
    compact(
        make_event_df(
            spark,
            [
                make_event("s3:ListBuckets"),
                make_event("s3:ListBuckets", region="eu-west-1"),
                next_day_event,
            ],
        ),
        table,
    )
    next_day_files = set(tmp_path.glob("dt=*02/*/*.parquet"))

    compact(make_event_df(spark, [make_event("iam:ListUsers")]), table, "2025/03/01")
    assert_same_rows(
        table.read(spark),
        make_event_df(spark, [make_event("iam:ListUsers"), next_day_event]),
    )

    compact(make_event_df(spark, [next_day_event]), table, "2025/03/01")
    assert_same_rows(table.read(spark), make_event_df(spark, [next_day_event]))
    assert spark.read.parquet(str(tmp_path)).count() == 1
    assert next_day_files and next_day_files == set(tmp_path.glob("dt=*02/*/*.parquet"))


def test_backfill_resumes_incomplete_days(spark, tmp_path):
    events_df = make_event_df(
        spark, [make_event("iam:CreateUser", day * DAY) for day in range(3)]
    )
    store = FindingsStore(str(tmp_path))
    hunts = [AccountCreation()]
    failing_hunt = CustomHunt(
        "stop",
        "T0",
        lambda df: df.filter(assert_true(col("dt") < "2025/03/03").isNotNull()),
    )

    with pytest.raises(Exception, match="is not true"):
        backfill(events_df, store, [*hunts, failing_hunt], days_per_step=2)

    assert backfill(events_df, store, hunts) == ["2025/03/03"]
    assert backfill(events_df, store, hunts) == []
    assert_same_rows(store.findings.read(spark), get_findings(events_df, hunts))

    corrected_df = events_df.filter(col("dt") != "2025/03/02")
    assert backfill(corrected_df, store, hunts, redo=["2025/03/02"]) == ["2025/03/02"]
    assert_same_rows(store.findings.read(spark), get_findings(corrected_df, hunts))


def test_retention_expires_old_days_once_without_deleting_files(spark, tmp_path):
    table = event_table(str(tmp_path))
    events = [make_event("s3:ListBuckets", day * DAY) for day in range(4)] + [
        make_event("s3:ListBuckets", dt="2025/02/30")
    ]
    compact(make_event_df(spark, events), table)
    original_files = set(tmp_path.rglob("*.parquet"))

    assert expire_days(spark, table, keep_days=2) == ["2025/03/01", "2025/03/02"]
    assert (
        expire_days(spark, table, keep_days=2)
        == expire_days(spark, table, keep_days=30)
        == []
    )
    compact(make_event_df(spark, events[:1]), table)
    assert (
        merge_files(
            make_log_df(spark, {make_log_key("late"): [{"eventID": "new"}]}), table
        ).count()
        == 0
    )
    register_table(spark, table, "kept_events")

    assert list_partition_days(event_table(str(tmp_path)).read(spark)) == [
        "2025/02/30",
        "2025/03/03",
        "2025/03/04",
    ]
    assert list_partition_days(spark.table("kept_events")) == [
        "2025/02/30",
        "2025/03/03",
        "2025/03/04",
    ]
    assert original_files == set(tmp_path.rglob("*.parquet"))


def test_retention_rejects_managed_table(spark, tmp_path):
    spark.sql(
        "CREATE TABLE owned_events (account string, dt string) USING parquet PARTITIONED BY (dt)"
    )
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, event_table(str(tmp_path)), "owned_events")


def test_baseline_merges_late_events_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    baseline = AddressBaseline(str(tmp_path))
    second_day_events = [make_event("s3:ListBuckets", DAY)]
    baseline.merge(
        make_event_df(spark, [make_event("s3:ListBuckets"), *second_day_events])
    )
    original_files = set(tmp_path.rglob("*.parquet"))

    late_events = [
        make_event("s3:ListBuckets", DAY + 5),
        make_event("s3:ListBuckets", DAY, "bo"),
    ]
    baseline.merge(make_event_df(spark, second_day_events + late_events))

    assert {
        path.parent.name for path in original_files ^ set(tmp_path.rglob("*.parquet"))
    } == {"dt=2025%2F03%2F02"}
    assert_same_rows(
        baseline.read(spark).drop("account", "sourceIPAddress"),
        [
            ("ana", at(0), at(DAY + 5), 3, 2),
            ("bo", at(DAY), at(DAY), 1, 1),
        ],
    )


def test_temporary_folder_is_created_under_shared_root_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as temp_dir:
        assert exists(spark, temp_dir) and temp_dir.startswith(
            qualify_path(spark, shared_root(spark))
        )
    assert not exists(spark, temp_dir)
