"""Merge new and late-arriving log files into the event table without creating duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.operators.ranks import top_per_group
from auditsift.schema import EVENT_SCHEMA
from auditsift.sinks.tables import DailyTable, event_table
from auditsift.sources.days import list_partition_days
from auditsift.sources.decode import decode
from auditsift.sources.layout import is_log_file_key, extract_partition_columns
from auditsift.sources.log_files import read_listed_files
from auditsift.sources.tables import load_deliveries, load_events
from auditsift.workspace import checkpoint, scratch_folder

_PARTITION_COLUMNS = ("account", "region", "dt")
_DEDUP_KEYS = ["account", "eventId"]


def merge_files(files_df: DataFrame, table: DailyTable) -> DataFrame:
    """Append and return the records from ``files_df`` that are not yet in the table. Existing rows never change.

    Files that already have rows in the table are skipped entirely. Of the remaining records, those
    without an event ID are all inserted. The rest are deduplicated by account and event ID, keeping
    the earliest delivery.

    All rows from one log file are written to a single Parquet file. An interrupted run therefore
    never leaves a log file partially merged, and a rerun completes the merge.
    """
    spark = files_df.sparkSession
    decoded_df = (
        decode(_admitted(files_df, table))
        .filter("is_object")
        .select(*EVENT_SCHEMA.names, "record_index")
    )
    new_records_df = _filter_new_records(checkpoint(decoded_df), table.read(spark))
    has_id = col("eventId").isNotNull()
    arrival_order = [col("delivered_at"), col("source_file"), col("record_index")]
    deduplicated_df = top_per_group(
        new_records_df.filter(has_id), _DEDUP_KEYS, arrival_order, 1
    )
    inserts_df = checkpoint(
        new_records_df.filter(~has_id)
        .unionByName(deduplicated_df.drop("rank"))
        .drop("record_index")
    )
    table.append(inserts_df.repartitionByRange(*table.divided_by, "source_file"))
    return inserts_df


def merge_listed_files(
    listing_df: DataFrame, log_root: str, table: DailyTable
) -> DataFrame:
    """Run ``merge_files`` on a file listing, without opening files already ingested into their date partition."""
    eligible_files_df = _admitted(listing_df, table)
    ingested_files_df = table.read(
        listing_df.sparkSession, list_partition_days(eligible_files_df)
    ).select(col("source_file").alias("object_key"))
    return merge_files(
        read_listed_files(
            eligible_files_df.join(
                ingested_files_df.distinct(), "object_key", "left_anti"
            ),
            log_root,
        ),
        table,
    )


def _admitted(files_df: DataFrame, table: DailyTable) -> DataFrame:
    return (
        files_df.filter(is_log_file_key())
        .select("*", *extract_partition_columns())
        .filter(table.policy(files_df.sparkSession).admits())
    )


def _filter_new_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the records whose source file and deduplication key are both absent from ``existing_df``.

    A duplicate can be in any date partition, so three columns of the full table are scanned in a
    single pass for both checks. As long as the incoming keys are small enough to broadcast, neither
    the large existing table nor the wide incoming records are shuffled.
    """
    join_keys = [
        array("source_file"),
        when(col("eventId").isNotNull(), array(*_DEDUP_KEYS)),
    ]
    exploded_keys = explode(array(*join_keys)).alias("_key")
    incoming_keys_df = broadcast_if_small(incoming_df.select(exploded_keys).distinct())
    matched_keys_df = broadcast_if_small(
        lookup_join(
            existing_df.select(exploded_keys), incoming_keys_df, ["_key"], "left_semi"
        ).distinct()
    )
    for key in join_keys:
        incoming_df = lookup_join(
            incoming_df.withColumn("_key", key), matched_keys_df, ["_key"], "left_anti"
        ).drop("_key")
    return incoming_df


def merge_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending deliveries into a copy of the event table and return row counts per partition."""
    events_df = load_events(spark, data_dir)
    table = event_table(scratch_folder(spark, "events"), divided_by=("dt",))
    table.replace_folders(events_df)
    merge_files(load_deliveries(spark, data_dir), table)

    before_df = events_df.select(*_PARTITION_COLUMNS, lit(True).alias("before"))
    after_df = table.read(spark).select(*_PARTITION_COLUMNS, lit(False).alias("before"))
    rows_before = count_if("before")
    rows_after = count_if(~col("before"))
    return (
        before_df.union(after_df)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_inserted"),
            rows_after.alias("rows_after"),
        )
    )
