"""T1580: detect a caller using many distinct read-only APIs in a short time, typical of account enumeration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, size

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match, join_sorted
from auditsift.functions.times import MINUTE, bucket_start
from auditsift.hunts.base import SCOPE_COLUMNS, Hunt
from auditsift.sources.tables import load_events

# Services and calls that consoles and shells poll in the background.
NOISE_SERVICES = ("cloudshell", "health", "notifications", "athena", "glue")
NOISE_NAMES = (
    "SendHeartBeat",
    "GetEnvironmentStatus",
    "PutCredentials",
    "GetAccountColor",
    "GetAccountPlanState",
    "ListDomains",
    "GetAccountInformation",
)

BUCKET_KEYS = (*SCOPE_COLUMNS, "bucket_start", "principal", "sourceIPAddress")


@dataclass(frozen=True)
class DiscoveryBurst(Hunt):
    """Counts distinct read-only APIs per principal, source IP and tumbling time bucket."""

    name = "hunt_discovery_burst"
    technique = "T1580"
    report_name = "04-T1580-discovery-burst"
    time_column = "bucket_start"

    noise_services: tuple[str, ...] = NOISE_SERVICES
    noise_names: tuple[str, ...] = NOISE_NAMES
    bucket_seconds: int = 5 * MINUTE
    min_apis: int = 3
    medium_apis: int = 5
    high_apis: int = 8
    high_services: int = 4

    def considers(self) -> Column:
        """Return the predicate for candidate events, before noise filtering."""
        return filters.read_only() & filters.strictly_direct()

    def keeps(self) -> Column:
        """Return the predicate for candidate events, excluding noise."""
        return self.considers() & filters.not_noise(
            self.noise_services, self.noise_names
        )

    def bucket_keys(self) -> list[Column | str]:
        """Return the grouping expressions for ``BUCKET_KEYS``."""
        start = bucket_start(fields.event_time(), self.bucket_seconds).alias(
            "bucket_start"
        )
        return [*SCOPE_COLUMNS, start, fields.principal(), "sourceIPAddress"]

    def measures(self) -> list[Column]:
        """Return the aggregate expressions for a bucket.

        ``collect_set`` needs one shuffle where two distinct counts need two, and it is partially aggregated
        in each task. Set size is bounded by the provider's number of APIs, regardless of event volume.
        """
        api_names = collect_set("eventName")
        return [
            count("*").alias("call_count"),
            size(api_names).cast("long").alias("distinct_apis"),
            size(collect_set("eventSource")).cast("long").alias("distinct_services"),
            join_sorted(api_names).alias("apis_called"),
        ]

    def buckets(self, events: DataFrame) -> DataFrame:
        """Aggregate events per bucket without applying the threshold. Null grouping keys are retained."""
        return (
            events.filter(self.keeps())
            .groupBy(*self.bucket_keys())
            .agg(*self.measures())
        )

    def rated(self, buckets: DataFrame) -> DataFrame:
        """Return the buckets that meet the threshold, with their assessment."""
        api_count = col("distinct_apis")
        service_count = col("distinct_services")
        assessment = first_match(
            [
                (
                    (api_count >= self.high_apis)
                    & (service_count >= self.high_services),
                    "HIGH - broad enumeration",
                ),
                (api_count >= self.medium_apis, "MEDIUM - multi-service recon"),
            ],
            "LOW",
        )
        return buckets.filter(api_count >= self.min_apis).withColumn(
            "assessment", assessment
        )

    def linked(self, events: DataFrame) -> DataFrame:
        return self.rated(self.buckets(events))

    def order(self) -> list[Column]:
        return [-col("distinct_apis"), col("bucket_start")]


def hunt_discovery_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enumeration bursts across all accounts and days, ordered by distinct API count descending."""
    return DiscoveryBurst()(load_events(spark, data_dir))
