"""Allocate packs to lots subject to shared capacity constraints and a single cash limit.

This is a knapsack problem with two kinds of constraint, solved in four steps:

1. Relax the cash constraint with a shadow price. At a given price the capacity pools are independent, and
   each is filled in order of adjusted profit per unit (profit minus price times cost). Search for the
   price at which spend just reaches the limit.
2. Greedily buy the packs selected at that price, highest return on cost first.
3. Allocate the leftover capacity and cash to the remaining packs until none fits.
4. Improve by local search, since a large pack can earn more than the small ones that displace it. Buy the
   most profitable unallocated pack first, reallocate the others, and repeat while profit increases.

The result is always feasible. The algorithm is a heuristic, but its optimality gap is bounded: every trial
price yields an upper bound on profit (the Lagrangian dual). All rankings use distributed running totals,
so a pool may be of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import ROUND_DOWN, Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockwright.functions.columns import named_exprs, sum_columns
from stockwright.operators.joins import lookup_join
from stockwright.operators.ranking import running_totals
from stockwright.sources.workspace import materialize

# Number of trial prices evaluated in a single ranking pass.
_PRICES_PER_PASS = 8
_CENT = Decimal("0.01")


class Allocation(NamedTuple):
    """Allocation result: lots with their ``taken`` pack counts, the applied cash limit, and an upper bound on profit."""

    lots: DataFrame
    cash_limit: Decimal
    profit_bound: float


def allocate_packs(
    lots: DataFrame, cash_limit: Decimal | None = None, tolerance: float = 0.002
) -> Allocation:
    """Compute how many packs of each lot to buy.

    Each lot has a unique, sortable ``lot`` key; a ``pool`` with its ``capacity`` in units per period (null if
    unlimited); a 1-based ``period`` in or before which it must be produced; and up to ``packs`` identical
    packs of ``pack_qty`` units, each with a positive ``pack_cost`` and ``pack_profit``. ``cash_limit`` defaults
    to half the cost of an allocation constrained only by capacity. ``tolerance`` is the relative profit gap
    at which the price search and the pack exchanges stop.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    lots = materialize(
        lots.selectExpr(
            "*", "pack_profit / double(pack_cost) AS payback", "0L AS taken"
        )
    )
    periods, min_payback, max_payback = lots.selectExpr(
        "max(period)", "min(payback)", "max(payback)"
    ).first()
    pools = _CapacityPools(periods or 1)
    empty_basket = _Basket(lots, Decimal(0), 0.0)
    if cash_limit is None:
        cash_limit = sum(
            trial.spend for trial in pools.trials(pools.open_lots(empty_basket), [0.0])
        ) / Decimal(2)
    budget = Decimal(cash_limit).quantize(_CENT, ROUND_DOWN)
    if periods is None:
        return Allocation(lots.drop("payback"), budget, 0.0)

    candidates = pools.open_lots(empty_basket, budget)
    price, upper_bound = _find_cash_shadow_price(
        pools, candidates, float(budget), min_payback, max_payback, tolerance
    )
    basket = pools.top_up(
        _fill_greedily(empty_basket, pools.at_prices(candidates, [price]), budget),
        budget,
    )
    while basket.earned < upper_bound * (1 - tolerance):
        exchanged = _improve_by_exchange(pools, basket, empty_basket, budget)
        if exchanged.earned <= basket.earned:
            break
        basket = exchanged
    return Allocation(basket.lots.drop("payback"), budget, upper_bound)


class _Basket(NamedTuple):
    lots: DataFrame
    spent: Decimal
    earned: float


@dataclass(frozen=True)
class _CapacityPools:
    """Multi-period capacity constraints. ``room_<k>`` is a pool's remaining capacity in units through period k."""

    periods: int

    def open_lots(self, basket: _Basket, budget: Decimal | None = None) -> DataFrame:
        """Return the lots that can fit another pack, with ``room_<k>`` added and ``packs`` capped to what fits."""
        usage_exprs = {
            f"used_{k}": f"if(period <= {k}, taken * pack_qty, 0)" for k in self._each()
        }
        if basket.spent:
            pool_usage = basket.lots.groupBy("pool").agg(*sum_columns(**usage_exprs))
            lots = lookup_join(
                basket.lots, pool_usage, ["pool"], "inner", spread_by="lot"
            )
        else:
            lots = basket.lots.withColumns(dict.fromkeys(usage_exprs, F.lit(0)))
        limits = [
            "packs - taken",
            *[f"if(period <= {k}, room_{k} div pack_qty, NULL)" for k in self._each()],
        ]
        if budget is not None:
            limits.append(f"{budget - basket.spent:f}BD div pack_cost")
        return (
            lots.select(
                "*",
                *named_exprs(
                    **{f"room_{k}": f"capacity * {k} - used_{k}" for k in self._each()}
                ),
            )
            .drop(*usage_exprs)
            .withColumn("packs", F.expr(f"least({', '.join(limits)})"))
            .filter("packs > 0")
        )

    def fill(
        self, candidates: DataFrame, score_column: str, *partition_by: str
    ) -> DataFrame:
        """Fill each pool by descending score, adding ``fitting_qty`` (units that fit) and ``wanted`` (whole packs).

        Each lot gets its marginal contribution to the maximum on-time production of the higher-ranked lots.
        """
        demand = {
            f"asked_{k}": f"if(period = {k}, packs * pack_qty, 0)" for k in self._each()
        }

        def build_max_qty_expr(amounts: list[str]) -> str:
            return reduce(
                lambda acc, k: f"least({acc} + {amounts[k - 1]}, room_{k})",
                self._each(),
                "0",
            )

        marginal_qty = f"{build_max_qty_expr(list(demand))} - {build_max_qty_expr([f'{name} - {expr}' for name, expr in demand.items()])}"
        ranked = running_totals(
            candidates, [*partition_by, "pool"], [F.desc(score_column), "lot"], **demand
        )
        allocated = ranked.selectExpr(
            *candidates.columns, f"{marginal_qty} AS fitting_qty"
        ).filter("fitting_qty > 0")
        return allocated.selectExpr("*", "fitting_qty div pack_qty AS wanted")

    def at_prices(self, candidates: DataFrame, prices: list[float]) -> DataFrame:
        """Allocate capacity at each shadow ``price``, ignoring the cash limit."""
        priced = candidates.withColumn("price", F.explode(F.lit(prices)))
        gains = priced.selectExpr(
            "*", "(pack_profit - price * double(pack_cost)) / pack_qty AS gain"
        )
        return self.fill(gains.filter("gain > 0"), "gain", "price")

    def trials(self, candidates: DataFrame, prices: list[float]) -> list[Row]:
        """Collect total ``spend`` and ``gain`` for each ``price`` with a positive gain, allowing fractional packs."""
        sums = sum_columns(
            spend="fitting_qty * pack_cost / pack_qty", gain="fitting_qty * gain"
        )
        return self.at_prices(candidates, prices).groupBy("price").agg(*sums).collect()

    def top_up(self, basket: _Basket, budget: Decimal) -> _Basket:
        """Add packs until none fits. The top-ranked candidate always gets a pack, so every pass makes progress."""
        while not (candidates := materialize(self.open_lots(basket, budget))).isEmpty():
            basket = _fill_greedily(basket, self.fill(candidates, "payback"), budget)
        return basket

    def _each(self) -> range:
        return range(1, self.periods + 1)


def _find_cash_shadow_price(
    pools: _CapacityPools,
    candidates: DataFrame,
    budget: float,
    min_payback: float,
    max_payback: float,
    tolerance: float,
) -> tuple[float, float]:
    """Return the highest trial price at which spend exceeds the budget (0 if none) and the tightest profit bound.

    The initial grid spans ``min_payback`` to ``max_payback``; later passes refine the bracketing interval.
    """
    steps = [step / _PRICES_PER_PASS for step in range(_PRICES_PER_PASS)]
    prices = sorted(
        {0.0, *[min_payback * (max_payback / min_payback) ** step for step in steps]}
    )
    spend_by_price = {max_payback: 0.0}
    upper_bound = math.inf
    while True:
        trials = {
            trial.price: (float(trial.spend), trial.gain)
            for trial in pools.trials(candidates, prices)
        }
        for price in prices:
            spend_by_price[price], gain = trials.get(price, (0.0, 0.0))
            upper_bound = min(upper_bound, gain + price * budget)
        low = max(
            (price for price, spend in spend_by_price.items() if spend > budget),
            default=0.0,
        )
        high = min((price for price in spend_by_price if price > low), default=low)
        # The bound is convex in the price, so its slope at the lower end limits how much it can still decrease.
        if (high - low) * (spend_by_price[low] - budget) <= tolerance * upper_bound:
            return low, upper_bound
        prices = [low + (high - low) * step for step in steps[1:]]


def _fill_greedily(basket: _Basket, candidates: DataFrame, budget: Decimal) -> _Basket:
    """Add the ``wanted`` packs that fit the remaining budget to the basket, highest return on cost first."""
    ranked = running_totals(
        candidates, [], [F.desc("payback"), "lot"], spent="wanted * pack_cost"
    )
    affordable = (
        f"({budget - basket.spent:f}BD - spent + wanted * pack_cost) div pack_cost"
    )
    return _add_to_basket(
        basket,
        ranked.selectExpr("lot", f"least(wanted, {affordable}) AS bought").filter(
            "bought > 0"
        ),
    )


def _add_to_basket(basket: _Basket, purchases: DataFrame) -> _Basket:
    joined = basket.lots.join(purchases, "lot", "left")
    lots = materialize(
        joined.selectExpr(
            "* EXCEPT (taken, bought)", "taken + coalesce(bought, 0) AS taken"
        )
    )
    # Sum as decimals so that basket comparisons are deterministic across runs.
    sums = sum_columns(
        spent="taken * pack_cost", earned="CAST(taken * pack_profit AS DECIMAL(28,6))"
    )
    total_cost, total_profit = lots.agg(*sums).first()
    return _Basket(lots, total_cost, float(total_profit))


def _improve_by_exchange(
    pools: _CapacityPools, basket: _Basket, empty_basket: _Basket, budget: Decimal
) -> _Basket:
    """Rebuild the basket around the most profitable unallocated pack, retain the packs that still fit, and top up."""
    current = basket.lots.selectExpr("lot", "taken AS held")
    unallocated = (
        pools.open_lots(empty_basket, budget)
        .join(current, "lot")
        .filter("held < packs")
    )
    most_profitable = unallocated.orderBy(F.desc("pack_profit"), "lot").limit(1)
    seed_basket = _add_to_basket(
        empty_basket, most_profitable.selectExpr("lot", "held + 1 AS bought")
    )
    other_lots = (
        pools.open_lots(seed_basket, budget).filter("taken = 0").join(current, "lot")
    )
    retained_lots = pools.fill(
        other_lots.withColumn("packs", F.least("packs", "held")), "payback"
    )
    return pools.top_up(_fill_greedily(seed_basket, retained_lots, budget), budget)
