"""T1078.004: detect signs of compromised credentials."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match
from auditsift.hunts.base import SCOPE_COLUMNS, EventHunt
from auditsift.operators.joins import with_first_seen
from auditsift.sources.tables import load_events

# Calls that start a session, errors that suggest credential misuse, and console polling calls to ignore.
SESSION_CALLS = (
    "ConsoleLogin",
    "AssumeRole",
    "GetSessionToken",
    "GetFederationToken",
    "SwitchRole",
)
BAD_CREDENTIAL_ERRORS = ("InvalidClientTokenId", "SignatureDoesNotMatch")
AUTH_ERRORS = ("AccessDenied", "UnauthorizedOperation", *BAD_CREDENTIAL_ERRORS)
NOISE_NAMES = ("GetAccountColor", "GetAccountInformation", "DescribeEventAggregates")


def mfa_used() -> Column:
    """Return the MFA flag of a console login, defaulting to ``No`` if it is missing."""
    return coalesce(fields.console_mfa(), lit("No"))


@dataclass(frozen=True)
class AuthAnomalies(EventHunt):
    """Assess logins, session requests and credential errors, and report when each source IP was first seen."""

    name = "hunt_auth_anomalies"
    technique = "T1078.004"
    report_name = "05-T1078.004-valid-accounts"

    calls: tuple[str, ...] = SESSION_CALLS
    errors: tuple[str, ...] = AUTH_ERRORS
    noise_names: tuple[str, ...] = NOISE_NAMES

    def considers(self) -> Column:
        """Return the predicate for candidate events, before noise filtering."""
        return filters.matches_name_or_error(self.calls, self.errors) & filters.direct()

    def keeps(self) -> Column:
        return self.considers() & filters.not_noise(names=self.noise_names)

    def assessment(self) -> Column:
        is_login = filters.console_login()
        return first_match(
            [
                (is_login & ~filters.successful(), "HIGH - failed console login"),
                (is_login & (mfa_used() == "No"), "HIGH - console login without MFA"),
                (
                    col("errorCode").isin(*BAD_CREDENTIAL_ERRORS),
                    "MEDIUM - invalid credential use",
                ),
                (filters.denied(), "LOW - denied, may be benign"),
            ],
            "INFO",
        )

    def linked(self, events: DataFrame) -> DataFrame:
        assessed_events = events.filter(self.keeps()).select(
            *SCOPE_COLUMNS,
            fields.event_time(),
            "eventName",
            fields.principal(),
            col("userIdentity.type").alias("principal_type"),
            "sourceIPAddress",
            "errorCode",
            fields.session_mfa(),
            fields.console_mfa(),
            self.assessment().alias("assessment"),
        )
        enriched_events = with_first_seen(
            assessed_events,
            [*SCOPE_COLUMNS, "principal", "sourceIPAddress"],
            "event_time",
            "ip_first_seen_today",
        )
        return enriched_events.select(
            *enriched_events.drop("assessment").columns, "assessment"
        )

    def order(self) -> list[Column]:
        return [col("event_time")]


def hunt_auth_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess logins and credential errors across all accounts and days."""
    return AuthAnomalies()(load_events(spark, data_dir))
