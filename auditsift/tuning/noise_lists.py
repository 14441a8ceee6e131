"""Measure the impact of noise list exclusions, overall and per entry."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    when,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import all_not_null, fill_nulls_with_zero
from auditsift.hunts.auth_anomalies import AuthAnomalies
from auditsift.hunts.base import Hunt
from auditsift.hunts.discovery_burst import BUCKET_KEYS, DiscoveryBurst
from auditsift.hunts.pack import DEFAULT_HUNTS, get_counted_findings
from auditsift.operators.frames import (
    COPIES_COLUMN,
    create_literal_df,
    weighted_count_if,
    union_all,
)
from auditsift.sources.tables import load_events

_NOISE_LISTS = {"service": "noise_services", "name": "noise_names"}
_ENTRY_KEYS = ["hunt", "list_kind", "entry"]


def without_noise_lists(hunt: Hunt) -> Hunt:
    """Return a copy of the hunt with empty noise lists, or the same instance if there is nothing to clear."""
    overrides = {
        setting: () for setting in _NOISE_LISTS.values() if getattr(hunt, setting, ())
    }
    return replace(hunt, **overrides) if overrides else hunt


def compare_tuning(
    events: DataFrame, hunts: tuple[Hunt, ...] = DEFAULT_HUNTS
) -> DataFrame:
    """Count findings with and without noise lists, per hunt and in total."""
    untuned_hunts = [
        without_noise_lists(hunt)
        for hunt in hunts
        if without_noise_lists(hunt) is not hunt
    ]
    has_noise_lists = col("hunt").isin([hunt.name for hunt in untuned_hunts])
    tagged_findings = union_all(
        [
            create_literal_df(
                events.sparkSession, [(hunt.name,) for hunt in hunts], "hunt string"
            ),
            get_counted_findings(events, hunts).select(
                "hunt",
                COPIES_COLUMN,
                (~has_noise_lists).alias("untuned"),
                lit(True).alias("tuned"),
            ),
            get_counted_findings(events, untuned_hunts).select(
                "hunt", COPIES_COLUMN, lit(True).alias("untuned")
            ),
        ]
    )
    counts = tagged_findings.rollup("hunt").agg(
        *[weighted_count_if(col(name)).alias(name) for name in ("untuned", "tuned")]
    )
    return counts.withColumns(
        {
            "hunt": coalesce("hunt", lit("total")),
            "removed": col("untuned") - col("tuned"),
        }
    )


def measure_exclusion_impact(
    events: DataFrame,
    discovery: DiscoveryBurst = DiscoveryBurst(),
    auth: AuthAnomalies = AuthAnomalies(),
) -> DataFrame:
    """Count the rows and findings excluded solely by each noise list entry, in one pass per hunt."""
    entries = create_literal_df(
        events.sparkSession,
        [
            (hunt.name, kind, entry)
            for hunt in (discovery, auth)
            for kind, setting in _NOISE_LISTS.items()
            for entry in dict.fromkeys(getattr(hunt, setting, ()))
        ],
        "hunt string, list_kind string, entry string",
    )
    impact = _discovery_impact(events, discovery).unionByName(
        _auth_impact(events, auth)
    )
    return entries.join(impact, _ENTRY_KEYS, "left").withColumns(
        fill_nulls_with_zero("rows_admitted", "findings_added")
    )


def _discovery_impact(events: DataFrame, hunt: DiscoveryBurst) -> DataFrame:
    is_noise_service = fields.service().isin(*hunt.noise_services)
    is_noise_name = filters.named(*hunt.noise_names)
    # A row that matches two entries is still excluded when only one of them is removed.
    eligible_events = events.filter(
        hunt.considers()
        & all_not_null("eventSource", "eventName")
        & ~(is_noise_service & is_noise_name)
    )
    entry_stats = eligible_events.groupBy(
        *hunt.bucket_keys(),
        when(is_noise_service, "service")
        .when(is_noise_name, "name")
        .alias("list_kind"),
        when(is_noise_service, fields.service())
        .when(is_noise_name, col("eventName"))
        .alias("entry"),
    ).agg(count("*").alias("rows"), collect_set("eventName").alias("names"))

    non_noise_names = F.max(when(col("entry").isNull(), col("names"))).over(
        Window.partitionBy(*BUCKET_KEYS)
    )
    crosses_threshold = (size("usual") < hunt.min_apis) & (
        size(array_union("usual", "names")) >= hunt.min_apis
    )
    return (
        entry_stats.withColumns(
            {"usual": coalesce(non_noise_names, array()), "hunt": lit(hunt.name)}
        )
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.sum("rows").alias("rows_admitted"),
            count_if(crosses_threshold).alias("findings_added"),
        )
    )


def _auth_impact(events: DataFrame, hunt: AuthAnomalies) -> DataFrame:
    return (
        events.filter(hunt.considers() & filters.named(*hunt.noise_names))
        .withColumns(
            {
                "hunt": lit(hunt.name),
                "list_kind": lit("name"),
                "entry": col("eventName"),
            }
        )
        .groupBy(*_ENTRY_KEYS)
        .agg(count("*").alias("rows_admitted"), count("*").alias("findings_added"))
    )


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings of the default hunts with and without noise lists."""
    return compare_tuning(load_events(spark, data_dir))


def noise_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each default noise list entry excludes, so that it can be validated against real data."""
    return measure_exclusion_impact(load_events(spark, data_dir))
