"""Severity levels and weights for findings."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, substring_index

from auditsift.functions.columns import ColumnOrName, to_column

# Ordered from least to most severe. A severity's weight is its 1-based position.
SEVERITIES = ("INFO", "LOW", "MEDIUM", "HIGH", "CRITICAL")
HIGH_SEVERITIES = ("HIGH", "CRITICAL")


def parse_severity(assessment: ColumnOrName) -> Column:
    """Extract the severity from the first word of an assessment, defaulting to INFO if it is null."""
    return coalesce(substring_index(assessment, " ", 1), lit("INFO"))


def weight(severity: ColumnOrName = "severity") -> Column:
    """Return the severity's weight, from 1 (INFO) to 5 (CRITICAL), or 0 if it is unrecognized."""
    return array_position(lit(list(SEVERITIES)), to_column(severity))


def severity_from_weight(weight_value: ColumnOrName) -> Column:
    """Return the severity level for the given weight."""
    return get(lit(list(SEVERITIES)), (to_column(weight_value) - 1).cast("int"))


def serious(severity: ColumnOrName = "severity") -> Column:
    """Check whether the severity is HIGH or CRITICAL."""
    return to_column(severity).isin(*HIGH_SEVERITIES)
