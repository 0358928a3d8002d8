"""General-purpose column expression helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log,
    named_struct,
    nanvl,
    rint,
    try_divide,
    when,
)

PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"

_EXACT_DECIMALS = 12
_GUARD_DIGITS = 6


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def all_matches(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the values whose conditions are true, preserving order."""
    return array_compact(array(*(when(condition, value) for condition, value in cases)))


def struct_of(**fields: Any) -> Column:
    """Build a struct from named columns and literals."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))


def clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def sigmoid(value: Column) -> Column:
    return 1.0 / (1.0 + exp(-value))


def log_odds(probability: Column, eps: float = 1e-6) -> Column:
    """Return the log-odds of a probability clipped to ``[eps, 1 - eps]``."""
    clipped = clip(probability, eps, 1.0 - eps)
    return log(clipped / (1.0 - clipped))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None).cast("double"))


def round_to_scaled_int(value: Column, decimals: int) -> Column:
    """Scale ``value`` by 10^decimals and round to a whole number, with ties to even.

    Floating-point error beyond the twelfth decimal is removed first, so 0.295 is treated as an exact
    tie even though the nearest double is slightly smaller. Unlike ``bround``, this avoids BigDecimal.
    """
    precision = max(_EXACT_DECIMALS, decimals + _GUARD_DIGITS)
    return rint(rint(value * 10.0**precision) / 10.0 ** (precision - decimals))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places using `round_to_scaled_int`. Adding zero normalizes -0.0 to 0.0."""
    return round_to_scaled_int(value, decimals) / 10.0**decimals + 0.0
