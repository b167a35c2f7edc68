"""Exact integer arithmetic.

Order quantities are ceilings of fractions such as 62 * 90 / 60. Floating-point error can push such a
fraction just above an integer and over-order by one unit, so these helpers use integer
arithmetic. Every denominator must be positive.
"""

from __future__ import annotations


def floor_div(numerator: str, denominator: str | int) -> str:
    """Divide, rounding toward negative infinity."""
    return f"((({numerator}) - pmod({numerator}, {denominator})) div ({denominator}))"


def ceil_div(numerator: str, denominator: str | int) -> str:
    """Divide, rounding toward positive infinity."""
    return (
        f"((({numerator}) + pmod(-({numerator}), {denominator})) div ({denominator}))"
    )


def ceil_to_multiple(quantity: str, step: str) -> str:
    """Round up to a multiple of ``step``; a step below 1 leaves the quantity unchanged."""
    return f"(({quantity}) + pmod(-({quantity}), greatest({step}, 1)))"


def floor_to_multiple(quantity: str, step: str) -> str:
    """Round down to a multiple of ``step``; a step below 1 leaves the quantity unchanged."""
    return f"(({quantity}) - pmod({quantity}, greatest({step}, 1)))"


def ratio(numerator: str, denominator: str | int) -> str:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return f"if(({denominator}) > 0, double({numerator}) / double({denominator}), NULL)"


def rounded_ratio(numerator: str, denominator: str | int, decimal_places: int) -> str:
    """Return the exact quotient rounded half away from zero, or null if the denominator is not positive."""
    scale = 10**decimal_places
    rounding_offset = f"if(({numerator}) < 0, -1, 1) * ({denominator})"
    scaled_quotient = (
        f"((({numerator}) * {2 * scale} + {rounding_offset}) div (2 * ({denominator})))"
    )
    return f"if(({denominator}) > 0, {scaled_quotient} / {scale}, NULL)"
