"""The directory layout of delivered CloudTrail log files.

Object keys have the form ``AWSLogs/<account>/CloudTrail/<region>/<yyyy>/<MM>/<dd>/<name>.json.gz``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from auditsift.functions.columns import ColumnOrName, to_column
from auditsift.sources.days import from_dt, on_day

TOP_FOLDER = "AWSLogs"
TRAIL_FOLDER = "CloudTrail"

_KEY_PATTERN = rf"\A{TOP_FOLDER}/(\d{{12}})/{TRAIL_FOLDER}/([^/]+)/(\d{{4}}/\d\d/\d\d)/[^/]+\.json\.gz\z"


def is_log_file_key(key: ColumnOrName = "object_key") -> Column:
    """Return a predicate matching log file keys, excluding directory markers, partial uploads and other objects."""
    return to_column(key).rlike(_KEY_PATTERN)


def extract_partition_columns(key: ColumnOrName = "object_key") -> list[Column]:
    """Extract ``account``, ``region`` and ``dt`` from an object key."""
    names = ("account", "region", "dt")
    return [
        regexp_extract(key, _KEY_PATTERN, group).alias(name)
        for group, name in enumerate(names, start=1)
    ]


def listed_kilobytes(listing: DataFrame, dt: str) -> int:
    """Return the total size in KB of one day's log files, from a listing of ``object_key`` and ``size_bytes``."""
    log_files = on_day(
        listing.filter(is_log_file_key()).select(
            *extract_partition_columns(), "size_bytes"
        ),
        dt,
    )
    return (log_files.agg(F.sum("size_bytes")).first()[0] or 0) // 1024


@dataclass(frozen=True)
class LogScope:
    """A filter on log paths by ``regions`` and the inclusive date range ``first_dt`` to ``last_dt``.

    None means no limit. If either date bound is set, directories with invalid dates are excluded.
    """

    regions: Sequence[str] | None = None
    first_dt: str | None = None
    last_dt: str | None = None

    def __post_init__(self) -> None:
        if any(
            dt is not None and from_dt(dt) is None
            for dt in (self.first_dt, self.last_dt)
        ):
            raise ValueError(
                f"Days must be real dates written yyyy/MM/dd, not {self.first_dt!r} and {self.last_dt!r}."
            )

    def reaches(self, key: str) -> bool:
        """Return whether a file, or anything under a directory prefix, can be in scope."""
        parts = key.split("/")
        if len(parts) > 2 and parts[2] != TRAIL_FOLDER:
            return False
        if len(parts) > 3 and self.regions is not None and parts[3] not in self.regions:
            return False
        if len(parts) < 5 or not (self.first_dt or self.last_dt):
            return True
        dt_prefix = "/".join(parts[4:7])
        in_range = (
            (self.first_dt or dt_prefix)[: len(dt_prefix)]
            <= dt_prefix
            <= (self.last_dt or dt_prefix)[: len(dt_prefix)]
        )
        return in_range and (len(parts) < 7 or from_dt(dt_prefix) is not None)
