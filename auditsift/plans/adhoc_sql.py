"""Ad hoc SQL queries over the event table."""

from pyspark.sql import DataFrame, SparkSession

from auditsift.sources.days import DaySpan
from auditsift.sources.tables import load_events
from auditsift.sources.view import EVENT_VIEW, run_sql

DAILY_API_USAGE = f"""
SELECT dt, eventSource, eventName,
       count(*) AS calls,
       count(errorCode) AS failed_calls,
       count(DISTINCT userIdentity.userName) AS user_names,
       count_if(userIdentity.sessionContext.attributes.mfaAuthenticated = 'true') AS mfa_calls
FROM {EVENT_VIEW}
WHERE dt = :dt
GROUP BY dt, eventSource, eventName
"""


def sql_over_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API usage SQL query for the latest day."""
    events = load_events(spark, data_dir)
    return run_sql(events, DAILY_API_USAGE, DaySpan.of(events).latest_dt)
