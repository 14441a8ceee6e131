"""Scope and retention policy, stored with the table so that all readers and writers enforce it."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from auditsift.functions.columns import all_of
from auditsift.sources.days import before_day, from_day
from auditsift.workspace import create_text_file, glob_paths, read_text_file


@dataclass(frozen=True)
class TablePolicy:
    """A table's ``regions``, start date, retention period and expiration cutoff. None means no limit.

    Each change is written as a new versioned file under ``_policy``, preserving the history.
    """

    regions: list[str] | None = None
    first_dt: str | None = None
    keep_days: int | None = None
    expired_before: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> "TablePolicy":
        """Load the latest policy version, or return an unrestricted policy if the table has none."""
        versions = _list_policy_versions(spark, table_path)
        return (
            cls(**json.loads(read_text_file(spark, versions[-1])))
            if versions
            else cls()
        )

    def store(self, spark: SparkSession, table_path: str) -> None:
        """Save this policy as a new version if it differs from the current one."""
        if self != self.load(spark, table_path):
            version = len(_list_policy_versions(spark, table_path))
            create_text_file(
                spark,
                f"{table_path}/_policy/{version:08}.json",
                json.dumps(asdict(self)),
            )

    def admits(self) -> Column:
        """Return a predicate for allowed rows. It uses only partition columns, enabling partition pruning."""
        predicates = [] if self.regions is None else [col("region").isin(self.regions)]
        if self.first_dt:
            predicates.append(from_day(self.first_dt))
        if self.expired_before:
            predicates.append(~before_day(self.expired_before))
        return all_of(predicates)


def _list_policy_versions(spark: SparkSession, table_path: str) -> list[str]:
    return glob_paths(spark, f"{table_path}/_policy/*.json")
