"""Helpers for partition dates (``dt``) and the date range a table covers."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from auditsift.functions.times import parse_folder_day


def to_dt(day: date) -> str:
    """Format a date as a ``yyyy/MM/dd`` partition value."""
    return day.isoformat().replace("-", "/")


def from_dt(dt: str) -> date | None:
    """Parse a ``yyyy/MM/dd`` partition value, returning None if it is not a valid date."""
    try:
        day = date.fromisoformat(dt.replace("/", "-"))
    except ValueError:
        return None
    return day if to_dt(day) == dt else None


def today() -> str:
    """Return the current UTC date as a partition value."""
    return to_dt(datetime.now(UTC).date())


def list_partition_days(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``dt`` values. The result grows with the date range, not with data volume."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())


def kilobytes_by_day(df: DataFrame) -> dict[str, int]:
    """Return the total size in KB of the source files for each ``dt``. ``df`` must be read directly from files."""
    files = df.select("dt", "_metadata.file_path", "_metadata.file_size").distinct()
    return {
        dt: size // 1024 for dt, size in files.groupBy("dt").sum("file_size").collect()
    }


def on_day(df: DataFrame, dt: str | None = None) -> DataFrame:
    """Filter to a single partition date, defaulting to today."""
    return df.filter(col("dt") == (today() if dt is None else dt))


@dataclass(frozen=True)
class DaySpan:
    """The inclusive range from a table's earliest valid partition date to its latest."""

    first: date
    last: date

    @classmethod
    def of(cls, df: DataFrame) -> "DaySpan":
        """Return the date range of ``df``. With no valid dates it is empty: ``last`` precedes ``first``."""
        return cls.covering(list_partition_days(df))

    @classmethod
    def covering(cls, dts: list[str]) -> "DaySpan":
        """Return the range covering the given partition dates, ignoring invalid ones."""
        days = [day for day in map(from_dt, dts) if day]
        return cls(
            min(days, default=date(1970, 1, 2)), max(days, default=date(1970, 1, 1))
        )

    @property
    def length(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    @property
    def latest_dt(self) -> str:
        """The latest partition date."""
        return to_dt(self.last)

    def start_of_last(self, num_days: int) -> str:
        """Return the first partition date of the trailing window of ``num_days`` days."""
        return to_dt(self.last - timedelta(days=num_days - 1))


def from_day(dt: str) -> Column:
    """Return a predicate matching valid partition dates on or after ``dt``."""
    return (col("dt") >= dt) & parse_folder_day().isNotNull()


def before_day(dt: str) -> Column:
    """Return a predicate matching valid partition dates before ``dt``."""
    return (col("dt") < dt) & parse_folder_day().isNotNull()
