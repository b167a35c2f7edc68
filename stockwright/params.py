"""Planning parameters, validated on construction so that invalid values fail before any data is read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame


def _validate_integers(settings: object, **minimums: int) -> None:
    for name, minimum in minimums.items():
        value = getattr(settings, name)
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )


def _parse_date(value: date | str | None) -> date | None:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if value is None or value == "":
        return None
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(
            f"as_of_date must be an ISO date such as 2026-03-18, not {value!r}"
        ) from None


@dataclass(frozen=True)
class PlanParams:
    """Demand measurement settings and policy defaults for SKUs without a policy of their own.

    Attributes:
        as_of_date: Planning date. Defaults to the latest sales date, or today if there are no sales.
        lookback_days: Length of the demand window, which ends on the planning date.
        lead_time_days: Default lead time for SKUs without a production cycle.
        target_days: Default days of stock to hold for SKUs without a target.
        safety_days: Default days of safety stock for SKUs without a safety policy.
        months: Planning horizon for monthly plans, in calendar months.
        marketplace: Filter sales and profit to this marketplace. Supply is never filtered.
        country: Filter sales and profit to this country. Supply is never filtered.
        bound_snapshots: Ignore aging snapshots taken after the planning date.
        count_profit_once: Count each profit row once instead of once per matching sales line.
    """

    as_of_date: date | str | None = None
    lookback_days: int = 60
    lead_time_days: int = 30
    target_days: int = 45
    safety_days: int = 14
    months: int = 6
    marketplace: str | None = None
    country: str | None = None
    bound_snapshots: bool = False
    count_profit_once: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of_date", _parse_date(self.as_of_date))
        _validate_integers(
            self,
            lookback_days=1,
            lead_time_days=0,
            target_days=0,
            safety_days=0,
            months=1,
        )

    @property
    def horizon_days(self) -> int:
        """The lookahead window for promotions, also used as the default for a SKU's maximum stock days."""
        return self.lead_time_days + self.target_days + self.safety_days


@dataclass(frozen=True)
class MarketPolicy:
    """Target and safety days for a market. A marketplace or country of None matches any value, including null."""

    marketplace: str | None
    country: str | None
    target_days: int
    safety_days: int

    def __post_init__(self) -> None:
        _validate_integers(self, target_days=0, safety_days=0)


@dataclass(frozen=True)
class SkuTable:
    """A large SKU list, given as a DataFrame with a ``sku_no`` column and a display name for the summary."""

    name: str
    rows: DataFrame


@dataclass(frozen=True)
class ReportOptions:
    """Row filters and limits for the replenishment report. These do not affect computed values.

    Attributes:
        skus: Report only these SKUs.
        include_healthy: Include healthy SKUs that need no order.
        limit: Maximum number of rows, keeping the most urgent; 0 means no limit.
        top: Length of the action list in the summary.
    """

    skus: Sequence[str] | SkuTable = ()
    include_healthy: bool = False
    limit: int = 0
    top: int = 30

    def __post_init__(self) -> None:
        if isinstance(self.skus, str):
            raise ValueError("skus must be a list of SKU numbers, not a single text")
        _validate_integers(self, limit=0, top=1)


DEFAULTS = PlanParams()
