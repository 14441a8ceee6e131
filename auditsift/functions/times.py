"""Helpers for timestamps, time buckets and partition dates, all in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from auditsift.functions.columns import ColumnOrName, to_column, integer_divide

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_INSTANT = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
_FOLDER_DAY = r"\A\d{4}/\d\d/\d\d\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, returning null for other formats and invalid values."""
    text = to_column(text)
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, computed in microseconds and truncated toward zero."""
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def shift_timestamp(
    timestamp: ColumnOrName, seconds: int = 0, micros: int = 0
) -> Column:
    """Shift ``timestamp`` by a fixed duration."""
    return timestamp_micros(
        unix_micros(timestamp) + (seconds * MICROS_PER_SECOND + micros)
    )


def bucket_number(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def bucket_start(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned time bucket."""
    return timestamp_seconds(bucket_number(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def parse_folder_day(dt: ColumnOrName = "dt") -> Column:
    """Parse a ``yyyy/MM/dd`` partition value as a date, returning null if it is invalid."""
    dt = to_column(dt)
    return when(dt.rlike(_FOLDER_DAY), replace(dt, lit("/"), lit("-")).try_cast("date"))


def format_folder_day(date: ColumnOrName) -> Column:
    """Format a date as a ``yyyy/MM/dd`` partition value."""
    return replace(to_column(date).cast("string"), lit("-"), lit("/"))


def format_report_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for reports, e.g. ``2025-03-01 08:15:02.000 UTC``."""
    millis_of_day = pmod(unix_millis(timestamp), lit(DAY * 1000))

    def format_part(unit_millis: int, modulus: int, width: int = 2) -> Column:
        return lpad(
            (integer_divide(millis_of_day, unit_millis) % modulus).cast("string"),
            width,
            "0",
        )

    return concat(
        utc_date(timestamp).cast("string"),
        lit(" "),
        format_part(HOUR * 1000, 24),
        lit(":"),
        format_part(MINUTE * 1000, 60),
        lit(":"),
        format_part(1000, 60),
        lit("."),
        format_part(1, 1000, width=3),
        lit(" UTC"),
    )
