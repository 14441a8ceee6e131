"""T1562.001: detect changes to S3 bucket security controls."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match
from auditsift.hunts.base import SCOPE_COLUMNS, EventHunt
from auditsift.sources.tables import load_events

# S3 calls that modify a security control, each paired with its assessment.
BUCKET_RATINGS = (
    ("DeleteBucketPublicAccessBlock", "CRITICAL - public access block removed"),
    ("PutBucketPublicAccessBlock", "HIGH - public access block modified"),
    ("PutBucketPolicy", "HIGH - bucket policy rewritten"),
    ("DeleteBucketPolicy", "HIGH - bucket policy removed"),
    ("PutBucketAcl", "MEDIUM - bucket ACL changed"),
    ("DeleteBucketEncryption", "HIGH - encryption disabled"),
    ("PutBucketLogging", "MEDIUM - access logging changed"),
    ("DeleteBucketLifecycle", "LOW - lifecycle removed"),
)


@dataclass(frozen=True)
class BucketWeakening(EventHunt):
    """Assess calls by API name only, so failed calls, hardening changes and calls by services are also reported."""

    name = "hunt_bucket_weakening"
    technique = "T1562.001"
    report_name = "06-T1562.001-s3-defence-weakening"
    beyond_report = ("event_time", "principal")

    ratings: tuple[tuple[str, str], ...] = BUCKET_RATINGS

    def keeps(self) -> Column:
        return filters.calls_to("s3", *self.rare_calls())

    def assessment(self) -> Column:
        return first_match(
            (filters.named(api_name), rating) for api_name, rating in self.ratings
        )

    def linked(self, events: DataFrame) -> DataFrame:
        return events.filter(self.keeps()).select(
            *SCOPE_COLUMNS,
            "eventTime",
            "eventName",
            "eventSource",
            "sourceIPAddress",
            "userAgent",
            "errorCode",
            fields.request("bucketName").alias("bucket_name"),
            self.assessment().alias("assessment"),
            fields.event_time(),
            fields.principal(),
        )

    def rare_calls(self) -> tuple[str, ...]:
        return tuple(api_name for api_name, _ in self.ratings)

    def order(self) -> list[Column]:
        return [col("eventTime")]


def hunt_bucket_weakening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess changes to bucket security controls across all accounts and days."""
    return BucketWeakening()(load_events(spark, data_dir))
