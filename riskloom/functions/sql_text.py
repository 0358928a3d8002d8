"""Spark SQL string helpers for expressions too large to build with the Column API."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_sql(value: float) -> str:
    """Format a SQL double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string_sql(text: str) -> str:
    """Quote a SQL string literal, escaping it to prevent early termination and variable substitution."""
    return "'" + "".join(f"\\{char}" if char in "\\'{" else char for char in text) + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"array({', '.join(map(string_sql, values))})")


def sum_sql(terms: Sequence[str]) -> str:
    """Build a pairwise SQL sum, which keeps the expression tree shallow even with many terms."""
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})" if mid else terms[0]
