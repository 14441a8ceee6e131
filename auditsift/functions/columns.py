"""General helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all of the given columns are non-null."""
    return all_of(to_column(column).isNotNull() for column in columns)


def first_match(
    rules: Iterable[tuple[Column, Column | str]], default: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching rule, or ``default``."""
    case_expr = when(lit(False), None)
    for condition, result in rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that compares the named columns in order, with nulls last.

    Its ``min`` selects one whole row per group and, unlike a window, allows partial aggregation before the shuffle.
    """
    field_pairs = [
        (col(name).isNull().alias(f"_no_{name}"), col(name)) for name in names
    ]
    return struct(*[field for pair in field_pairs for field in pair])


def join_sorted(values: ColumnOrName, separator: str = ", ") -> Column:
    """Sort an array of strings by code point and join them with ``separator``."""
    return array_join(sort_array(values), separator)


def fill_nulls_with_zero(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that replaces null counts with 0 after an outer join."""
    return {name: coalesce(name, lit(0)) for name in names}
