"""Helpers for expressions with many branches."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform, when


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the result of the first ``(condition, result)`` pair whose condition is true, or null."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for case in remaining_cases:
        case_expr = case_expr.when(*case)
    return case_expr


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it.

    Spark interprets this expression instead of using codegen, which suits rarely taken branches.
    The JVM does not JIT-compile methods over 8,000 bytes, and a contract's error handling would
    otherwise grow the hot path to several times that limit.
    """
    return get(transform(array(value), body), 0)
