"""Pure Python reference parser for log files, used to verify the Spark decoder."""

import json
import re
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, StructType

from auditsift.schema import RECORD_SCHEMA


class LogRecord(NamedTuple):
    """An element of ``Records``, or an unreadable file. ``event`` is set only if the element is a JSON object."""

    key: str
    index: int
    reason: str | None
    event: dict | None


def read_log_records(data_dir: str) -> list[LogRecord]:
    """Parse all records in the ``log_files`` table, in delivery order."""
    files = pq.read_table(f"{data_dir}/log_files.parquet").to_pylist()
    log_records = []
    for file in sorted(
        files, key=lambda file: (file["delivered_at"], file["object_key"])
    ):
        key = file["object_key"]
        key_match = re.fullmatch(
            r"AWSLogs/(\d{12})/CloudTrail/([^/]+)/(\d{4}/\d\d/\d\d)/[^/]+\.json\.gz",
            key,
        )
        if not key_match:
            continue
        file_metadata = dict(zip(("account", "region", "dt"), key_match.groups()))
        file_metadata |= {"source_file": key, "delivered_at": file["delivered_at"]}
        records = parse_json_object(file["body"]).get("Records")
        if not isinstance(records, list):
            log_records.append(LogRecord(key, -1, "unreadable_file", None))
            continue
        for index, record in enumerate(records):
            event = _coerce_value(record, RECORD_SCHEMA)
            log_records.append(
                LogRecord(
                    key,
                    index,
                    _get_rejection_reason(record),
                    event and event | file_metadata,
                )
            )
    return log_records


def parse_json_object(text: str | None) -> dict:
    """Parse a JSON object, returning an empty dict for any other input."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def parse_event_time(text: object) -> datetime | None:
    """Parse an event time as a naive UTC datetime, returning None if it is invalid."""
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)",
        str(text),
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def get_nested_field(value: object, *path: str) -> object:
    """Look up a nested field case-insensitively, returning None if it is missing or a parent is not an object."""
    for name in path:
        fields = value if isinstance(value, dict) else {}
        value = next(
            (item for key, item in fields.items() if key.lower() == name.lower()), None
        )
    return value


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        return (
            {
                f.name: _coerce_value(get_nested_field(value, f.name), f.dataType)
                for f in data_type
            }
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [_coerce_value(item, data_type.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _get_rejection_reason(record: object) -> str | None:
    if not isinstance(record, dict):
        return "not_object"
    context_path = ("userIdentity", "sessionContext")
    for path in (
        context_path[:1],
        context_path,
        (*context_path, "attributes"),
        (*context_path, "sessionIssuer"),
    ):
        if not isinstance(get_nested_field(record, *path), dict | None):
            return "bad_identity"
    return (
        None if parse_event_time(get_nested_field(record, "eventTime")) else "bad_time"
    )
