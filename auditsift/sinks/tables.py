"""Date-partitioned Parquet tables."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit, struct
from pyspark.sql.types import StructType

from auditsift.schema import EVENT_SCHEMA
from auditsift.sinks.policy import TablePolicy
from auditsift.workspace import exists, glob_paths, move_file, observe, temporary_folder

MAX_ROWS_PER_FILE = 2_000_000

# Object stores implement a rename as a copy, so moves are I/O-bound.
_MAX_CONCURRENT_MOVES = 16

# Spark writes both empty strings and nulls to this partition.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the string columns in ``divided_by``, the first of which is ``dt``.

    Rows excluded by its ``policy`` are filtered out on both read and write.
    """

    path: str
    schema: StructType
    divided_by: tuple[str, ...] = ("dt",)
    sorted_by: tuple[str, ...] = ()

    def policy(self, spark: SparkSession) -> TablePolicy:
        """Load the policy stored with the table."""
        return TablePolicy.load(spark, self.path)

    def read(
        self, spark: SparkSession, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table (empty if missing). If ``days`` is given, only those partitions are listed."""
        paths = [self.path] if days is None else list(self._day_folders(spark, days))
        if not paths or not exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        df = (
            spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        )
        partition_cols = {name: coalesce(name, lit("")) for name in self.divided_by}
        return (
            df.withColumns(partition_cols)
            .filter(self.policy(spark).admits())
            .select(*self.schema.names)
        )

    def folders(
        self, spark: SparkSession, days: Collection[str]
    ) -> dict[tuple[str, ...], str]:
        """Return the leaf partition paths for ``days``, keyed by their ``divided_by`` values."""
        subpartition_glob = "".join(f"/{name}=*" for name in self.divided_by[1:])
        paths = [
            path
            for day in self._day_folders(spark, days)
            for path in glob_paths(spark, day + subpartition_glob)
        ]
        return {
            tuple(
                map(_parse_partition_value, path.split("/")[-len(self.divided_by) :])
            ): path
            for path in paths
        }

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._overwrite(self._balanced(df))

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Replace all data for ``days`` with ``df``, leaving other days unchanged.

        Dynamic partition overwrite only replaces partitions that receive rows. Any remaining stale
        partition is then overwritten with an empty Parquet file.
        """
        spark = df.sparkSession
        existing_partitions = self.folders(spark, days)
        if not existing_partitions:
            self.replace_folders(df)
            return
        observed_df, observation = observe(
            self._balanced(df), folders=collect_set(struct(*self.divided_by))
        )
        self._overwrite(observed_df)
        empty_df = df.select(*self.schema.names).drop(*self.divided_by).limit(0)
        for stale_partition in existing_partitions.keys() - set(
            observation.get["folders"]
        ):
            empty_df.write.parquet(
                existing_partitions[stale_partition], mode="overwrite"
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as one file per task and table partition, publishing each file atomically.

        Spark's built-in append shares a temporary directory with earlier jobs, so it would also commit
        output left there by the completed tasks of a killed job.
        """
        spark = df.sparkSession
        with temporary_folder(spark, "_append", parent=self.path) as staging:
            self._writer(self._admitted(df)).parquet(f"{staging}/files")
            staged_paths = glob_paths(
                spark, f"{staging}/files/{'*/' * len(self.divided_by)}*.parquet"
            )
            target_paths = [
                self.path + path.removeprefix(f"{staging}/files")
                for path in staged_paths
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                list(pool.map(partial(move_file, spark), staged_paths, target_paths))

    def _day_folders(self, spark: SparkSession, days: Collection[str]) -> list[str]:
        return [
            path
            for path in glob_paths(spark, f"{self.path}/dt=*")
            if _parse_partition_value(path) in days
        ]

    def _admitted(self, df: DataFrame) -> DataFrame:
        return df.filter(self.policy(df.sparkSession).admits())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that applies the table's partitioning and sort order to ``df`` without a shuffle."""
        sorted_df = df.select(*self.schema.names).sortWithinPartitions(
            *self.divided_by, *self.sorted_by
        )
        return sorted_df.write.partitionBy(*self.divided_by)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Apply the policy and rebalance, so small partitions get one file and large ones span many tasks."""
        return self._admitted(df).hint("rebalance", *self.divided_by)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        writer.parquet(self.path, mode="overwrite")


def event_table(
    path: str, divided_by: tuple[str, ...] = ("dt", "region")
) -> DailyTable:
    """Return the event table, sorted by API so that hunts can skip Parquet pages of unrelated calls."""
    return DailyTable(
        path,
        EVENT_SCHEMA,
        divided_by,
        sorted_by=("eventSource", "eventName", "account"),
    )


def _parse_partition_value(folder: str) -> str:
    value = folder.rpartition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
