"""Scope confirmed intrusions by tracing exposed credentials and searching for indicators of compromise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    nullif,
    struct,
)

from auditsift.functions import fields, filters
from auditsift.functions.columns import first_match, fill_nulls_with_zero
from auditsift.operators.frames import complete_in, union_all
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.sources.tables import load_events, load_table
from auditsift.triage.cases import CASE_KEYS, final_verdicts, get_labelled_cases
from auditsift.workspace import checkpoint, save, stage, temporary_folder

_ACCESS_KEY_COLUMN = "access_key_id"
_INDICATOR_KEYS = ["indicator_kind", "indicator"]
_INDICATOR_COLUMNS = {"address": "sourceIPAddress", "agent": "userAgent"}


def find_exposed_keys(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the access keys used in malicious cases and all keys and sessions later derived from them.

    Each row has the key's ``exposed_time``, its ``hops`` from a key used in such a case, its usage across
    all accounts since exposure, and whether it was ever ``deleted``. Events without a timestamp are ignored.
    """
    access_key = nullif(fields.access_key(), lit("")).alias(_ACCESS_KEY_COLUMN)
    event_time = col("event_time")
    malicious_cases = broadcast_if_small(
        get_labelled_cases(verdicts).filter("malicious")
    )
    malicious_events = lookup_join(
        events.select("account", fields.principal(), "dt", access_key, "eventTime"),
        malicious_cases,
        CASE_KEYS,
        "left_semi",
    )
    seeds = complete_in(
        malicious_events.select(_ACCESS_KEY_COLUMN, fields.event_time()),
        _ACCESS_KEY_COLUMN,
        "event_time",
    )

    is_key_creation = filters.calls_to("iam", "CreateAccessKey")
    is_sts_call = filters.of_service("sts")
    issued_key = first_match(
        [
            (is_key_creation, fields.response("accessKey", "accessKeyId")),
            (is_sts_call, fields.response("credentials", "accessKeyId")),
        ]
    )
    issuance_events = (
        events.filter((is_key_creation | is_sts_call) & filters.successful())
        .select(
            access_key, fields.event_time(), nullif(issued_key, lit("")).alias("issued")
        )
        .transform(complete_in, _ACCESS_KEY_COLUMN, "event_time", "issued")
    )
    exposed_keys = broadcast_if_small(_propagate_exposure(seeds, issuance_events))

    usage = (
        lookup_join(
            events.select("account", access_key, "eventTime"),
            exposed_keys,
            [_ACCESS_KEY_COLUMN],
            "inner",
        )
        .withColumn("event_time", fields.event_time())
        .filter(event_time >= col("exposed_time"))
        .groupBy(_ACCESS_KEY_COLUMN)
        .agg(
            count("*").alias("calls"),
            count_distinct("account").alias("accounts"),
            F.max(event_time).alias("last_used"),
        )
    )
    is_key_deletion = (
        filters.calls_to("iam", "DeleteAccessKey")
        & filters.successful()
        & fields.event_time().isNotNull()
    )
    deleted_keys = events.filter(is_key_deletion).select(
        fields.request("accessKeyId").alias(_ACCESS_KEY_COLUMN),
        lit(True).alias("deleted"),
    )
    return (
        exposed_keys.join(usage, _ACCESS_KEY_COLUMN, "left")
        .join(deleted_keys.distinct(), _ACCESS_KEY_COLUMN, "left")
        .withColumns(fill_nulls_with_zero("calls", "accounts"))
        .fillna({"deleted": False})
    )


def sweep_indicators(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find matches of confirmed indicators per principal and day, excluding cases already labelled malicious.

    An indicator (source address or user agent) is confirmed if it appears in the direct calls of more
    malicious than benign cases. This small set is computed first, so the full scan aggregates only matching rows.
    """
    indicator_array = array(
        *[
            struct(lit(kind).alias("indicator_kind"), col(name).alias("indicator"))
            for kind, name in _INDICATOR_COLUMNS.items()
        ]
    )
    calls = events.filter(filters.direct()).select(
        "account", fields.principal(), "dt", "eventTime", indicator_array.alias("both")
    )
    observed_indicators = calls.select(
        *CASE_KEYS, "eventTime", inline_outer("both")
    ).filter(col("indicator") != "")
    confirmed_indicators = (
        lookup_join(
            observed_indicators.drop("eventTime"),
            broadcast_if_small(get_labelled_cases(verdicts)),
            CASE_KEYS,
            "inner",
        )
        .distinct()
        .groupBy(*_INDICATOR_KEYS)
        .agg(
            count_if("malicious").alias("malicious_cases"),
            count_if(~col("malicious")).alias("benign_cases"),
        )
        .filter(col("malicious_cases") > col("benign_cases"))
    )
    sightings = (
        lookup_join(
            observed_indicators,
            broadcast_if_small(confirmed_indicators),
            _INDICATOR_KEYS,
            "inner",
        )
        .withColumn("event_time", fields.event_time())
        .groupBy(*_INDICATOR_KEYS, *CASE_KEYS, "malicious_cases", "benign_cases")
        .agg(
            count("*").alias("calls"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    with_verdicts = lookup_join(sightings, final_verdicts(verdicts), CASE_KEYS).select(
        *sightings.columns, "verdict"
    )
    return with_verdicts.filter(~col("verdict").eqNullSafe("malicious"))


def _propagate_exposure(seeds: DataFrame, issuance_events: DataFrame) -> DataFrame:
    """Propagate the minimum ``exposed_time`` and ``hops`` from the seed keys to derived keys until convergence.

    Each iteration expands only the keys that changed in the previous one. An earlier exposure time
    can only make more issuance events qualify, so the result is independent of update order.
    """
    min_exposed_time = F.min("exposed_time")
    min_hops = F.min("hops")
    exposed_keys = seeds.groupBy(_ACCESS_KEY_COLUMN).agg(
        F.min("event_time").alias("exposed_time")
    )
    exposed_keys = exposed_keys.withColumns({"hops": lit(0), "changed": lit(True)})
    with temporary_folder(seeds.sparkSession, "exposure") as temp_dir:
        issuance_events = save(issuance_events.distinct(), temp_dir)
        while True:
            exposed_keys, metrics = stage(
                exposed_keys, temp_dir, changed=count_if("changed")
            )
            if not metrics["changed"]:
                return checkpoint(exposed_keys.drop("changed"))
            derived_keys = (
                issuance_events.join(exposed_keys.filter("changed"), _ACCESS_KEY_COLUMN)
                .filter(col("event_time") >= col("exposed_time"))
                .select("issued", "event_time", col("hops") + 1)
                .toDF(_ACCESS_KEY_COLUMN, "exposed_time", "hops")
            )
            exposed_keys = (
                union_all(
                    [
                        exposed_keys.withColumn(
                            "before", struct("exposed_time", "hops")
                        ),
                        derived_keys,
                    ]
                )
                .groupBy(_ACCESS_KEY_COLUMN)
                .agg(
                    min_exposed_time.alias("exposed_time"),
                    min_hops.alias("hops"),
                    (
                        ~min_exposed_time.eqNullSafe(F.min("before.exposed_time"))
                        | (min_hops != F.min("before.hops"))
                    ).alias("changed"),
                )
            )


def credentials_to_revoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the access keys used in confirmed intrusions and every key and session derived from them."""
    return find_exposed_keys(
        load_events(spark, data_dir), load_table(spark, data_dir, "analyst_verdicts")
    )


def indicator_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all accounts and days for the addresses and user agents of confirmed intrusions."""
    return sweep_indicators(
        load_events(spark, data_dir), load_table(spark, data_dir, "analyst_verdicts")
    )
