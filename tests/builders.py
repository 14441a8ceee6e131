"""Builders for small test event tables. All names, keys and addresses are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from auditsift.schema import EVENT_SCHEMA

ACCOUNT = "000000000001"
NOON = datetime(2025, 3, 1, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_event(
    api: str,
    seconds: float = 0,
    user: str | None = "ana",
    request: dict | None = None,
    identity: dict | None = None,
    **overrides: object,
) -> dict:
    """Build a ``service:Name`` event that occurs ``seconds`` after ``NOON`` and is delivered ten minutes later."""
    service, name = api.split(":")
    event_time = at(seconds)
    return {
        "eventId": f"{api}@{seconds}",
        "eventTime": f"{event_time.isoformat()}Z",
        "eventSource": f"{service}.cloud.example",
        "eventName": name,
        "userIdentity": {"type": "IAMUser", "userName": user, **(identity or {})},
        "sourceIPAddress": "198.51.100.7",
        "readOnly": json.dumps(name.startswith(("Get", "List", "Describe"))),
        "requestParameters": None if request is None else json.dumps(request),
        "account": ACCOUNT,
        "region": "us-east-1",
        "dt": f"{event_time:%Y/%m/%d}",
        "source_file": "file",
        "delivered_at": (event_time + timedelta(minutes=10)).replace(tzinfo=UTC),
        **overrides,
    }


def make_event_table(events: list[dict]) -> pa.Table:
    """Build an Arrow table of events using ``EVENT_SCHEMA``."""
    return pa.Table.from_pylist(events, to_arrow_schema(EVENT_SCHEMA))


def make_event_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Build a DataFrame of events using ``EVENT_SCHEMA``."""
    return spark.createDataFrame(make_event_table(events), EVENT_SCHEMA)


def make_log_key(
    name: str, dt: str = "2025/03/01", region: str = "us-east-1", account: str = ACCOUNT
) -> str:
    """Build the object key of a CloudTrail log file."""
    return f"AWSLogs/{account}/CloudTrail/{region}/{dt}/{name}.json.gz"


def make_log_df(spark: SparkSession, files: dict[str, list | str]) -> DataFrame:
    """Build a log file DataFrame from a mapping of object keys to records or raw text, in delivery order."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {
                    "object_key": key,
                    "delivered_at": at(600 + position).replace(tzinfo=UTC),
                    "body": (
                        body if isinstance(body, str) else json.dumps({"Records": body})
                    ),
                }
                for position, (key, body) in enumerate(files.items())
            ]
        )
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from space-separated column names and rows. Timestamps are interpreted as UTC."""

    def as_utc(value: object) -> object:
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns.split(), map(as_utc, row))) for row in rows]
        )
    )


def make_verdict_df(spark: SparkSession, verdicts: list[tuple[str, str]]) -> DataFrame:
    """Build principal verdicts for the date of ``NOON``. All share a timestamp, so later rows take precedence."""
    rows = [
        (i, ACCOUNT, principal, "2025/03/01", verdict, NOON)
        for i, (principal, verdict) in enumerate(verdicts)
    ]
    return make_df(spark, "verdict_id account principal dt verdict decided_at", rows)
