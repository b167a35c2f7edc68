"""Named expressions for ``select`` and ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword: ``named_exprs(gap="a - b")`` gives ``a - b AS gap``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def total(expr: str) -> str:
    """Sum an expression, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)"


def sum_columns(*columns: str, **aliased_exprs: str) -> list[Column]:
    """Build null-as-zero sums. ``columns`` keep their names; ``aliased_exprs`` are named by keyword."""
    expressions = {**{column: column for column in columns}, **aliased_exprs}
    return named_exprs(**{name: total(expr) for name, expr in expressions.items()})


def max_policy_value(expr: str) -> str:
    """Return the maximum of a policy column, treating 0 as unset."""
    return f"max(nullif({expr}, 0))"


def max_positive(expr: str) -> str:
    """Return the maximum positive value, or null if there is none."""
    return f"max(if({expr} > 0, {expr}, NULL))"
