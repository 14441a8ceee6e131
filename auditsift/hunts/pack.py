"""The default hunt pack and helpers for running multiple hunts together."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from auditsift.functions import filters
from auditsift.hunts.account_creation import AccountCreation
from auditsift.hunts.auth_anomalies import AuthAnomalies
from auditsift.hunts.base import (
    FINDING_SCHEMA,
    SINGLE_COPY_EXPR,
    SELECTED_COLUMNS,
    EventHunt,
    Hunt,
    event_findings,
)
from auditsift.hunts.bucket_weakening import BucketWeakening
from auditsift.hunts.discovery_burst import DiscoveryBurst
from auditsift.hunts.logging_tamper import LoggingTamper
from auditsift.hunts.privilege_escalation import PrivilegeEscalation
from auditsift.operators.frames import COPIES_COLUMN, union_all
from auditsift.sinks.reports import Report
from auditsift.sources.tables import load_events
from auditsift.workspace import checkpoint

logger = logging.getLogger(__name__)

Plan = TypeVar("Plan")

DEFAULT_HUNTS: tuple[Hunt, ...] = (
    AccountCreation(),
    PrivilegeEscalation(),
    LoggingTamper(),
    DiscoveryBurst(),
    AuthAnomalies(),
    BucketWeakening(),
)

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"


def get_findings(
    events: DataFrame,
    hunts: Sequence[Hunt] = DEFAULT_HUNTS,
    *,
    all_repeats: bool = True,
) -> DataFrame:
    """Return the union of the findings from all ``hunts``. Single-event hunts share one scan.

    If ``all_repeats`` is false, every finding appears at least once, but hunts may omit duplicates.
    """
    if not all_repeats:
        return get_counted_findings(events, hunts).drop(COPIES_COLUMN)
    event_hunts = [hunt for hunt in hunts if isinstance(hunt, EventHunt)]
    finding_dfs = [event_findings(events, event_hunts)] if event_hunts else []
    finding_dfs += [
        hunt.findings(events) for hunt in hunts if not isinstance(hunt, EventHunt)
    ]
    return (
        union_all(finding_dfs)
        if finding_dfs
        else events.sparkSession.createDataFrame([], FINDING_SCHEMA)
    )


def get_counted_findings(
    events: DataFrame, hunts: Sequence[Hunt] = DEFAULT_HUNTS
) -> DataFrame:
    """Like ``get_findings``, but weighted by ``copies`` for aggregation. Sum it over identical findings for their total."""
    event_hunts = [hunt for hunt in hunts if isinstance(hunt, EventHunt)]
    finding_dfs = [
        hunt.counted_findings(events)
        for hunt in hunts
        if not isinstance(hunt, EventHunt)
    ]
    if event_hunts or not finding_dfs:
        finding_dfs.append(
            get_findings(events, event_hunts).selectExpr("*", SINGLE_COPY_EXPR)
        )
    return union_all(finding_dfs)


def build_reports(
    events: DataFrame, hunts: Sequence[Hunt] = DEFAULT_HUNTS
) -> list[Report]:
    """Build a report for each hunt. Hunts for rare calls share one scan of the large request column."""
    rare_events = picked_calls(events, hunts)
    return [hunt.report(rare_events if hunt.rare_calls() else events) for hunt in hunts]


def picked_calls(events: DataFrame, hunts: Sequence[Hunt]) -> DataFrame:
    """Eagerly checkpoint the small subset of events that match any hunt's ``rare_calls``."""
    event_names = [name for hunt in hunts for name in hunt.rare_calls()]
    return checkpoint(
        events.filter(filters.named(*event_names)).select(*SELECTED_COLUMNS)
    )


def load_findings(
    spark: SparkSession, data_dir: str, *, all_repeats: bool = True
) -> DataFrame:
    """Return the default hunts' findings for the full event table."""
    return get_findings(load_events(spark, data_dir), all_repeats=all_repeats)


def load_counted_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default hunts' findings for the full event table, with their ``copies`` counts."""
    return get_counted_findings(load_events(spark, data_dir))


def run_isolated(
    planners: Mapping[str, Callable[[], Plan]], action: Callable[[list[Plan]], None]
) -> tuple[dict[str, Plan], dict[str, str]]:
    """Plan hunts and apply ``action`` with per-hunt failure isolation. Return plans and failure reasons by name.

    Hunts that fail during planning are skipped. The rest run as a batch to share work,
    and are retried individually only if the batch fails.
    """
    plans: dict[str, Plan] = {}
    failures: dict[str, str] = {}
    for name, planner in planners.items():
        try:
            plans[name] = planner()
        except Exception as error:
            failures[name] = _format_error(error)
    if plans and _capture_failure(action, list(plans.values())):
        failures |= {
            name: reason
            for name, plan in plans.items()
            if (reason := _capture_failure(action, [plan]))
        }
    for name, reason in failures.items():
        logger.warning("%s failed: %s", name, reason)
    return plans, failures


def _capture_failure(
    action: Callable[[list[Plan]], None], plans: list[Plan]
) -> str | None:
    try:
        action(plans)
    except Exception as error:
        return _format_error(error)
    return None


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {' '.join(str(error).strip().splitlines()[:2])}"
