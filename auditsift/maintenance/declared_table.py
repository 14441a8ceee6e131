"""An event table whose regions, start date and retention period are enforced by a stored policy."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from auditsift.functions.columns import first_match
from auditsift.maintenance.late_deliveries import merge_listed_files
from auditsift.maintenance.retention import RETENTION_DAYS, expire_days
from auditsift.operators.frames import union_all
from auditsift.sinks.archive import restore_deliveries
from auditsift.sinks.tables import DailyTable, event_table
from auditsift.sources import days
from auditsift.sources.layout import (
    LogScope,
    is_log_file_key,
    extract_partition_columns,
)
from auditsift.sources.log_files import list_files
from auditsift.sources.scans import HOME_REGIONS
from auditsift.sources.tables import load_events, load_table
from auditsift.workspace import checkpoint, scratch_folder

_PARTITION_COLUMNS = ["dt", "region"]


@dataclass(frozen=True)
class DeclaredTable:
    """Maintenance operations for the event table at ``path``. ``today`` defaults to the current UTC date."""

    path: str

    @property
    def table(self) -> DailyTable:
        """The underlying table, whose ``read`` returns only rows within the declared scope and retention."""
        return event_table(self.path)

    def declare(
        self,
        spark: SparkSession,
        regions: Sequence[str] | None,
        first_dt: str,
        keep_days: int = RETENTION_DAYS,
    ) -> None:
        """Store the policy with the table. ``regions=None`` allows all regions. Expired days stay expired."""
        if days.from_dt(first_dt) is None or keep_days < 1:
            raise ValueError(
                "A table needs a first day written yyyy/MM/dd, and must keep at least one day."
            )
        regions = None if regions is None else sorted(regions)
        policy = replace(
            self.table.policy(spark),
            regions=regions,
            first_dt=first_dt,
            keep_days=keep_days,
        )
        policy.store(spark, self.path)

    def scope(self, spark: SparkSession, today: str | None = None) -> LogScope:
        """Return the regions and date range of the logs still eligible for ingestion."""
        policy = self.table.policy(spark)
        first_dt = max(
            filter(None, [policy.first_dt, policy.expired_before]), default=None
        )
        return LogScope(policy.regions, first_dt, today or days.today())

    def load(self, events_df: DataFrame, today: str | None = None) -> None:
        """Write the in-scope events, overwriting the partitions they belong to."""
        self.table.replace_folders(
            events_df.filter(col("dt") <= (today or days.today()))
        )

    def merge(
        self, spark: SparkSession, log_root: str, today: str | None = None
    ) -> DataFrame:
        """Append and return new records from in-scope log files. Out-of-scope files are not opened."""
        return merge_listed_files(
            list_files(spark, log_root, self.scope(spark, today)), log_root, self.table
        )

    def expire(self, spark: SparkSession, today: str | None = None) -> list[str]:
        """Expire and return the days before the retention window ending on ``today``."""
        return expire_days(spark, self.table, last_dt=today or days.today())


def maintain_event_table(
    spark: SparkSession,
    data_dir: str,
    first_dt: str = "2025/02/12",
    today: str = "2025/03/18",
) -> DataFrame:
    """Declare, load, merge and expire a table, replay the expired days, and return row counts per partition."""
    events_df = load_events(spark, data_dir)
    log_root = restore_deliveries(spark, data_dir)
    declared_table = DeclaredTable(scratch_folder(spark, "events"))
    declared_table.declare(spark, HOME_REGIONS, first_dt)
    in_scope = declared_table.table.policy(spark).admits() & (col("dt") <= today)

    declared_table.load(events_df, today)
    declared_table.merge(spark, log_root, today)
    loaded_counts_df = checkpoint(
        declared_table.table.read(spark)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(count("*").alias("rows_loaded"))
    )
    expired_days = declared_table.expire(spark, today)
    declared_table.load(events_df.filter(col("dt").isin(expired_days)), today)
    declared_table.merge(spark, log_root, today)

    reopened_table = event_table(declared_table.path)
    visible_counts_df = spark.sql(
        "SELECT dt, region, count(*) AS rows_visible FROM {events} GROUP BY dt, region",
        events=reopened_table.read(spark),
    )
    log_partitions_df = (
        load_table(spark, data_dir, "log_files")
        .filter(is_log_file_key())
        .select(*extract_partition_columns())
    )
    state = first_match(
        [(~in_scope, "outside"), (reopened_table.policy(spark).admits(), "kept")],
        "expired",
    )
    return (
        union_all(
            [
                events_df.select(*_PARTITION_COLUMNS),
                log_partitions_df.select(*_PARTITION_COLUMNS),
                loaded_counts_df,
                visible_counts_df,
            ]
        )
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_loaded", "rows_visible")
            ]
        )
        .select(
            *_PARTITION_COLUMNS, state.alias("state"), "rows_loaded", "rows_visible"
        )
    )
