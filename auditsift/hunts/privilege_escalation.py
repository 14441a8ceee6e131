"""T1098: detect privilege grants, especially to a user recently created by the same actor."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    lit,
    struct,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import any_of, first_match, all_not_null
from auditsift.functions.times import MINUTE, shift_timestamp, seconds_between
from auditsift.hunts.base import SCOPE_COLUMNS, Hunt
from auditsift.operators.frames import COPIES_COLUMN, collapse_copies
from auditsift.operators.joins import join_prior
from auditsift.operators.sequences import total, with_running_aggregates
from auditsift.sources.tables import load_events

# IAM calls that expand the permissions of a user, role or group.
GRANT_CALLS = (
    "AttachUserPolicy",
    "AttachRolePolicy",
    "AttachGroupPolicy",
    "PutUserPolicy",
    "PutRolePolicy",
    "PutGroupPolicy",
    "AddUserToGroup",
    "UpdateAssumeRolePolicy",
)

# ARN substrings that identify highly privileged policies, with the severity rating for granting each.
ADMIN_POLICIES = (
    ("AdministratorAccess", "HIGH - admin policy"),
    ("PowerUserAccess", "HIGH - power user"),
    ("IAMFullAccess", "HIGH - IAM control"),
)

_JOIN_KEYS = [*SCOPE_COLUMNS, "actor", "target"]


def is_admin_policy(policy_arn: Column) -> Column:
    """Check whether a managed policy grants control of the account."""
    return any_of(policy_arn.contains(substring) for substring, _ in ADMIN_POLICIES)


@dataclass(frozen=True)
class PrivilegeEscalation(Hunt):
    """Assigns a severity to each grant, once per prior creation of its target by the same actor that day."""

    name = "hunt_privilege_escalation"
    technique = "T1098"
    report_name = "02-T1098-privilege-escalation"
    time_column = "grant_time"
    beyond_report = ("principal",)

    calls: tuple[str, ...] = GRANT_CALLS
    creation_calls: tuple[str, ...] = ("CreateUser",)
    policies: tuple[tuple[str, str], ...] = ADMIN_POLICIES
    quick_seconds: int = 300

    def is_grant(self) -> Column:
        """Return the predicate for privilege grant events."""
        return filters.calls_to("iam", *self.calls) & filters.strictly_direct()

    def is_creation(self) -> Column:
        """Return the predicate for user creation events, regardless of caller."""
        return filters.calls_to("iam", *self.creation_calls)

    def grants(self, events: DataFrame) -> DataFrame:
        """Return grant events, including failed attempts."""
        return events.filter(self.is_grant()).select(
            *SCOPE_COLUMNS,
            fields.event_time().alias("grant_time"),
            "eventName",
            fields.actor(),
            fields.target(),
            fields.policy_arn(),
            "sourceIPAddress",
            fields.principal(),
        )

    def creations(self, events: DataFrame) -> DataFrame:
        """Return user creation events, including failed attempts."""
        return events.filter(self.is_creation()).select(
            *SCOPE_COLUMNS,
            fields.actor(),
            fields.request("userName").alias("target"),
            fields.event_time().alias("created_time"),
        )

    def linked(self, events: DataFrame) -> DataFrame:
        """Return the report rows, plus the ``principal`` that made each grant."""
        pairs = join_prior(
            self.grants(events),
            self.creations(events),
            _JOIN_KEYS,
            "grant_time",
            "created_time",
        )
        gap_seconds = seconds_between("created_time", "grant_time")
        return pairs.withColumns(
            {
                "seconds_after_creation": gap_seconds,
                "assessment": self._rating(gap_seconds <= self.quick_seconds),
            }
        )

    def counted_findings(self, events: DataFrame) -> DataFrame:
        """Compute counted findings in one scan, without materialising grant-creation pairs.

        Each creation emits one marker at its event time and another once it is older than ``quick_seconds``.
        Running totals of the two give each grant's number of prior creations inside and outside that window.
        """

        def build_marker(
            kind: str, condition: Column, target: Column, offset_seconds: int = 0
        ) -> Column:
            return when(
                condition,
                struct(
                    lit(kind).alias("kind"),
                    target.alias("target"),
                    shift_timestamp(fields.event_time(), offset_seconds).alias(
                        "grant_time"
                    ),
                ),
            )

        def build_finding_count(is_quick: bool, copies: Column) -> Column:
            return struct(lit(is_quick).alias("quick"), copies.alias(COPIES_COLUMN))

        user_name = fields.request("userName")
        kind = col("kind")
        created_count = col("created")
        aged_count = col("aged")
        markers = array(
            build_marker("granted", self.is_grant(), fields.target()),
            build_marker("created", self.is_creation(), user_name),
            build_marker("aged", self.is_creation(), user_name, self.quick_seconds + 1),
        )
        # Select nested fields before the generator: Spark can lose a field when pruning through two consecutive generators.
        events_with_markers = events.filter(
            self.is_grant() | self.is_creation()
        ).select(
            *SCOPE_COLUMNS,
            "eventName",
            fields.actor(),
            fields.policy_arn(),
            "sourceIPAddress",
            fields.principal(),
            array_compact(markers).alias("marks"),
        )
        marker_rows = collapse_copies(
            events_with_markers.select("*", inline_outer("marks")).drop("marks")
        )
        marker_rows = marker_rows.withColumn(
            "linkable", all_not_null(*_JOIN_KEYS, "grant_time")
        )
        running_totals = {
            name: total(when(col("linkable") & (kind == name), col(COPIES_COLUMN)))
            for name in ("created", "aged")
        }
        grants = with_running_aggregates(
            marker_rows, [*_JOIN_KEYS, "linkable"], "grant_time", past=running_totals
        ).filter(kind == "granted")
        finding_counts = array(
            build_finding_count(
                True, col(COPIES_COLUMN) * (created_count - aged_count)
            ),
            build_finding_count(
                False,
                col(COPIES_COLUMN) * when(created_count > 0, aged_count).otherwise(1),
            ),
        )
        rated_grants = (
            grants.withColumn("shares", finding_counts)
            .drop(COPIES_COLUMN)
            .select("*", inline_outer("shares"))
        )
        rated_grants = rated_grants.filter(col(COPIES_COLUMN) > 0).withColumn(
            "assessment", self._rating(col("quick"))
        )
        return self.as_findings(rated_grants, col(COPIES_COLUMN))

    def _rating(self, is_quick: Column) -> Column:
        minutes, seconds = divmod(self.quick_seconds, MINUTE)
        window_label = f"{self.quick_seconds}s" if seconds else f"{minutes}m"
        rules = [
            (col("policy_arn").contains(substring), rating)
            for substring, rating in self.policies
        ]
        return first_match(
            [
                *rules,
                (is_quick, f"MEDIUM - escalated within {window_label} of creation"),
            ],
            "LOW - review",
        )

    def rare_calls(self) -> tuple[str, ...]:
        return (*self.calls, *self.creation_calls)

    def order(self) -> list[Column]:
        return [col("grant_time")]


def hunt_privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and assess grants across all accounts and days, joined to prior user creations."""
    return PrivilegeEscalation()(load_events(spark, data_dir))
