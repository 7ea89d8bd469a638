"""Helpers for passing SQL expressions to the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert ``selectExpr``-style strings to columns for ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in expressions]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas, as in ``struct(...)`` or ``PARTITION BY ...``."""
    return ", ".join(expressions)


def ascending(expressions: Iterable[str]) -> str:
    """Build an ``ORDER BY`` list with the library's standard ordering: ascending, nulls last."""
    return comma_separated(f"{expression} NULLS LAST" for expression in expressions)


def nulls_last(*columns: str) -> str:
    """Build a struct of ``columns`` that sorts nulls last, for use in ``min`` and ``max``."""
    return f"struct({comma_separated(f'{column} IS NULL, {column}' for column in columns)})"
