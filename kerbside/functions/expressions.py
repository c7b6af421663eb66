"""Helpers that reduce the overhead of large or expensive expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constants(values: Iterable[float]) -> Column:
    """Build a literal array of finite doubles, such as the coefficients of a fitted model."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integers without making a JVM call per value."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``expr`` for ``withColumn`` so downstream filters don't recompute it.

    Otherwise, predicate pushdown inlines the expression into every condition that uses it.
    """
    return F.explode_outer(F.array(expr))
