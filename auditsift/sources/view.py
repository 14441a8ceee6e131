"""Expose the event table to Spark SQL as a temporary view."""

from pyspark.sql import DataFrame

from auditsift.sources.days import from_dt, today

EVENT_VIEW = "audit_log"
DAY_PLACEHOLDER = "__DT__"

# Functions commonly used in SQL hunts over audit logs that Spark doesn't provide.
_SQL_FUNCTIONS = (
    """json_extract_scalar(document STRING, path STRING) RETURNS STRING
       RETURN CASE WHEN schema_of_variant(try_variant_get(try_parse_json(document), path)) NOT RLIKE '^(OBJECT|ARRAY)'
                   THEN get_json_object(document, path) END""",
    "from_iso8601_timestamp(written STRING) RETURNS TIMESTAMP RETURN try_cast(written AS TIMESTAMP)",
)


def register_event_view(events: DataFrame, view_name: str = EVENT_VIEW) -> None:
    """Register ``events`` as a temporary view, along with the SQL helper functions. This is idempotent."""
    events.createOrReplaceTempView(view_name)
    for definition in _SQL_FUNCTIONS:
        events.sparkSession.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_sql(
    events: DataFrame,
    statement: str,
    dt: str | None = None,
    view_name: str = EVENT_VIEW,
) -> DataFrame:
    """Register ``events`` as ``view_name`` and run a Spark SQL statement for the day ``dt`` (default: today).

    ``:dt`` is bound as a query parameter. ``__DT__`` is substituted anywhere in the text, but only
    with a valid date. Neither form allows SQL injection through ``dt``.
    """
    dt = today() if dt is None else dt
    if DAY_PLACEHOLDER in statement and from_dt(dt) is None:
        raise ValueError(
            f"{DAY_PLACEHOLDER} needs a real date written yyyy/MM/dd, not {dt!r}."
        )
    register_event_view(events, view_name)
    return events.sparkSession.sql(
        statement.replace(DAY_PLACEHOLDER, dt), args={"dt": dt}
    )
