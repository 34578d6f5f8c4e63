"""Builders for scalar Spark SQL expression strings.

Each builder takes SQL expressions, usually plain column names, and returns a SQL expression. They
compose like ordinary calls, use only built-in functions, and are applied with
:func:`with_sql_columns`, ``selectExpr`` or ``F.expr``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sql_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns of ``df`` using SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(df: DataFrame, keys: list[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {identifier(name)}") for name, expr in exprs.items())
    )


def identifier(name: str) -> str:
    """Quote a column name that may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Quote text as a SQL string literal, escaping it to also prevent Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def double(value: float) -> str:
    """Format a finite number as a double literal; Spark would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D"
