"""Log file reconciliation against the storage listing, and verification against the provider's digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    sha2,
    when,
    zeroifnull,
)

from auditsift.functions.columns import first_match
from auditsift.sources.layout import is_log_file_key
from auditsift.sources.tables import load_events, load_table


def reconcile_files(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the log files that were never loaded, are missing from storage, or were rewritten after loading."""
    loaded_files = events.groupBy(col("source_file").alias("object_key")).agg(
        count("*").alias("loaded_rows"), F.max("delivered_at").alias("delivered_at")
    )
    status = first_match(
        [
            (col("loaded_rows").isNull(), "not_loaded"),
            (col("modified_at").isNull(), "not_listed"),
            (col("modified_at") > col("delivered_at"), "rewritten"),
        ]
    )
    return (
        listing.filter(is_log_file_key())
        .join(loaded_files, "object_key", "full")
        .filter(status.isNotNull())
        .select(
            "object_key",
            status.alias("status"),
            "size_bytes",
            "modified_at",
            zeroifnull("loaded_rows").alias("loaded_rows"),
            "delivered_at",
        )
    )


def verify_digests(files: DataFrame, digests: DataFrame) -> DataFrame:
    """Classify each file that was delivered or listed in a digest as valid, modified, missing or unlisted.

    A file is valid only if its SHA-256 checksum matches every digest entry that references it.
    """
    entries = digests.select("digest_id", inline("entries")).filter(
        col("object_key").isNotNull()
    )
    entry_sha256 = coalesce(lower("sha256"), lit(""))
    expected_checksums = entries.groupBy("object_key").agg(
        count_distinct("digest_id").alias("digest_count"),
        when(F.min(entry_sha256) == F.max(entry_sha256), F.min(entry_sha256)).alias(
            "agreed_sha256"
        ),
    )
    status = first_match(
        [
            (col("actual_sha256").isNull(), "missing"),
            (col("digest_count").isNull(), "unlisted"),
            (col("agreed_sha256") == col("actual_sha256"), "valid"),
        ],
        "modified",
    )
    actual_checksums = files.select(
        "object_key", sha2("body", 256).alias("actual_sha256")
    )
    return actual_checksums.join(expected_checksums, "object_key", "full").select(
        "object_key",
        status.alias("status"),
        "actual_sha256",
        zeroifnull("digest_count").alias("digest_count"),
    )


def reconcile_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the storage listing with the event table to find unloaded, missing or rewritten files."""
    return reconcile_files(
        load_events(spark, data_dir), load_table(spark, data_dir, "log_listing")
    )


def verify_log_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending deliveries against the provider's digests to detect tampering and data loss."""
    return verify_digests(
        load_table(spark, data_dir, "log_files"),
        load_table(spark, data_dir, "log_digests"),
    )
