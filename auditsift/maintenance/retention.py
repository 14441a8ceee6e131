"""Enforce retention by expiring old date partitions of the event table.

Expiration is recorded in the table's policy, so no data is rewritten. Readers then skip the expired
days and writers cannot restore them. Audit logs are evidence, so this package never deletes their
files; that is left to the storage bucket's lifecycle rule.
"""

from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from auditsift.sinks.tables import DailyTable, event_table
from auditsift.sources.days import DaySpan, list_partition_days, from_dt
from auditsift.sources.tables import load_events
from auditsift.workspace import make_folder, scratch_folder

RETENTION_DAYS = 30


def register_table(spark: SparkSession, table: DailyTable, table_name: str) -> None:
    """Register ``table`` in the catalog as an external table with all its unexpired partitions."""
    make_folder(spark, table.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.divided_by)}) LOCATION :path",
        args={"name": table_name, "path": table.path},
    )
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{table_name} is not an external table; dropping its days would destroy their files."
        )
    spark.catalog.recoverPartitions(table_name)
    partition_specs = [
        _partition_values(row.partition)
        for row in spark.sql("SHOW PARTITIONS IDENTIFIER(?)", [table_name]).collect()
    ]
    cutoff_dt = table.policy(spark).expired_before or ""
    if expired_specs := [
        spec
        for spec in partition_specs
        if from_dt(spec["dt"]) and spec["dt"] < cutoff_dt
    ]:
        _drop_partitions(spark, table_name, expired_specs)


def expire_days(
    spark: SparkSession,
    table: DailyTable,
    keep_days: int | None = None,
    last_dt: str | None = None,
) -> list[str]:
    """Expire all days before the ``keep_days`` window ending on ``last_dt``, and return those that had rows.

    ``keep_days`` defaults to the table policy's value, or 30 if unset. ``last_dt`` defaults to the table's
    latest day, so that a stalled feed doesn't empty the table. Partitions with an invalid ``dt`` are kept.
    """
    policy = table.policy(spark)
    partition_days = list_partition_days(table.read(spark))
    keep_days = (policy.keep_days or RETENTION_DAYS) if keep_days is None else keep_days
    if keep_days < 1 or (last_dt and from_dt(last_dt) is None):
        raise ValueError(
            "Retention must keep at least one day, and end on a real date."
        )
    cutoff_dt = DaySpan.covering(
        [last_dt] if last_dt else partition_days
    ).start_of_last(keep_days)
    replace(policy, expired_before=max(cutoff_dt, policy.expired_before or "")).store(
        spark, table.path
    )
    return [dt for dt in partition_days if from_dt(dt) and dt < cutoff_dt]


def _drop_partitions(
    spark: SparkSession, table_name: str, partition_specs: list[dict[str, str]]
) -> None:
    clauses, sql_args = [], {"name": table_name}
    for index, spec in enumerate(partition_specs):
        clauses.append(
            "PARTITION ("
            + ", ".join(f"{column} = :{column}_{index}" for column in spec)
            + ")"
        )
        sql_args |= {f"{column}_{index}": value for column, value in spec.items()}
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {', '.join(clauses)}", sql_args
    )


def _partition_values(partition_path: str) -> dict[str, str]:
    key_value_pairs = [segment.split("=", 1) for segment in partition_path.split("/")]
    return {column: unquote(value) for column, value in key_value_pairs}


def expire_old_days(
    spark: SparkSession, data_dir: str, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Apply retention to a copy of the event table and return daily row counts before and after."""
    events_df = load_events(spark, data_dir)
    table = event_table(scratch_folder(spark, "events"), divided_by=("dt",))
    table.replace_folders(events_df)
    expired_days = expire_days(spark, table, keep_days)
    retained_counts_df = (
        table.read(spark).groupBy("dt").agg(count("*").alias("rows_after"))
    )
    return (
        events_df.groupBy("dt")
        .agg(count("*").alias("rows_before"))
        .join(retained_counts_df, "dt", "left")
        .select(
            "dt",
            col("dt").isin(expired_days).alias("expired"),
            "rows_before",
            zeroifnull("rows_after").alias("rows_after"),
        )
    )
