"""T1136.003: detect new users, roles and credentials that an attacker could use for persistence."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from auditsift.functions import fields, filters
from auditsift.hunts.base import SCOPE_COLUMNS, EventHunt
from auditsift.sources.tables import load_events

# IAM calls that create a principal or a credential.
CREATION_CALLS = (
    "CreateUser",
    "CreateRole",
    "CreateLoginProfile",
    "CreateAccessKey",
    "CreateServiceLinkedRole",
)


@dataclass(frozen=True)
class AccountCreation(EventHunt):
    """Report IAM creation calls, including failed attempts but excluding calls made by cloud services."""

    name = "hunt_account_creation"
    technique = "T1136.003"
    report_name = "01-T1136.003-account-creation"
    beyond_report = ("event_time", "principal")

    calls: tuple[str, ...] = CREATION_CALLS

    def keeps(self) -> Column:
        return filters.calls_to("iam", *self.calls) & filters.strictly_direct()

    def linked(self, events: DataFrame) -> DataFrame:
        return events.filter(self.keeps()).select(
            *SCOPE_COLUMNS,
            "eventTime",
            "eventName",
            fields.actor(),
            col("userIdentity.arn").alias("actor_arn"),
            fields.request("userName").alias("target_user"),
            fields.request("roleName").alias("target_role"),
            "sourceIPAddress",
            "errorCode",
            fields.event_time(),
            fields.principal(),
        )

    def rare_calls(self) -> tuple[str, ...]:
        return self.calls

    def order(self) -> list[Column]:
        return [col("eventTime")]


def hunt_account_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user, role and credential creation across all accounts and days."""
    return AccountCreation()(load_events(spark, data_dir))
