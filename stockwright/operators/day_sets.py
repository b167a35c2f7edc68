"""Per-SKU bitmaps of recent days, such as promotion or stockout days.

Days are indexed backwards from an end date. Each row holds ``sku_no``, a 64-day ``block`` and its ``bits``.
This lets a single aggregation merge overlapping date ranges, and stores half a year in three rows instead of 180.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day

_BLOCK_DAYS = 64


def from_spans(spans: DataFrame, end_date: date, days: int) -> DataFrame:
    """Build per-SKU bitmaps from ``first_day`` to ``final_day`` spans, clipped to the ``days`` up to ``end_date``."""
    min_age = f"greatest({_age_in_days('final_day', end_date)}, 0)"
    max_age = f"least({_age_in_days('first_day', end_date)}, {days - 1})"
    return (
        spans.select("sku_no", *named_exprs(newest=min_age, oldest=max_age))
        .filter("newest <= oldest")
        .selectExpr(
            "*",
            f"explode(sequence(newest div {_BLOCK_DAYS}, oldest div {_BLOCK_DAYS})) AS block",
        )
        .groupBy("sku_no", "block")
        .agg(
            *named_exprs(
                bits=f"bit_or({_younger_than_mask('oldest + 1')} & ~{_younger_than_mask('newest')})"
            )
        )
    )


def block_index(column: str, end_date: date) -> str:
    """Return a SQL expression for a date's block index, used as a join key to the SKU's bitmap."""
    return f"{_age_in_days(column, end_date)} div {_BLOCK_DAYS}"


def contains(column: str, end_date: date) -> str:
    """Return a SQL predicate testing whether a date's bit is set in the joined block; false if no block matched."""
    return f"(bit_get(bits, {_age_in_days(column, end_date)} % {_BLOCK_DAYS}) <=> 1)"


def count_within(days: int) -> str:
    """Return a SQL aggregate over a SKU's blocks that counts how many of the last ``days`` are set."""
    return f"sum(bit_count(bits & {_younger_than_mask(days)}))"


def _age_in_days(column: str, end_date: date) -> str:
    return f"datediff({day(end_date)}, {column})"


def _younger_than_mask(age: str | int) -> str:
    """Return a SQL bitmask selecting the days in the row's block that are less than ``age`` days old."""
    count = f"int({age} - block * {_BLOCK_DAYS})"
    return f"CASE WHEN {count} <= 0 THEN 0L WHEN {count} >= {_BLOCK_DAYS} THEN -1L ELSE ~shiftleft(-1L, {count}) END"
