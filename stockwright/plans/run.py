"""Shared context for the stages of a planning run: tables, parameters, planning date and per-SKU measures."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import day, months_after, in_trailing_days
from stockwright.operators import measures, policy
from stockwright.params import DEFAULTS, PlanParams
from stockwright.sources.tables import Source, open_tables


class PlanningRun:
    """Lazily built DataFrames over one set of source tables. Only ``as_of`` triggers a Spark job."""

    def __init__(
        self, spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
    ):
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.params = params

    @cached_property
    def as_of(self) -> date:
        """The planning date, resolved up front so that date filters are pushed down to the scans."""
        return self.params.as_of_date or self.tables.sales_dates.last or date.today()

    @cached_property
    def months(self) -> list[date]:
        """The start date of each month to plan."""
        return months_after(self.as_of, self.params.months)

    @cached_property
    def in_lookback(self) -> str:
        """SQL predicate that is true when ``sales_date`` is in the lookback window."""
        return in_trailing_days("sales_date", self.as_of, self.params.lookback_days)

    @cached_property
    def is_in_market(self) -> Column:
        """Predicate matching sales or profit rows against the marketplace and country filters, if set."""
        condition = F.lit(True)
        for column in ("marketplace", "country"):
            if filter_value := getattr(self.params, column):
                condition &= F.col(column) == filter_value
        return condition

    def in_market(self, df: DataFrame) -> DataFrame:
        """Filter sales or profit rows to the selected market."""
        return df.filter(self.is_in_market)

    @cached_property
    def sales(self) -> DataFrame:
        """The selected market's full sales history, excluding lines dated after the planning date."""
        sales_df = self.in_market(self.tables.sales)
        if self.params.as_of_date is None:
            return sales_df
        return sales_df.filter(f"sales_date IS NULL OR sales_date <= {day(self.as_of)}")

    @cached_property
    def recent_sales(self) -> DataFrame:
        """The selected market's sales lines in the lookback window."""
        return self.sales.filter(self.in_lookback)

    @cached_property
    def universe(self) -> DataFrame:
        """All SKUs in scope for planning."""
        return measures.sku_universe(
            self.tables.skus, self.tables.inventory, self.tables.sales
        )

    @cached_property
    def velocity(self) -> DataFrame:
        """Recent sales velocity per SKU."""
        return measures.sales_velocity(self.recent_sales, self.params.lookback_days)

    @cached_property
    def demand(self) -> DataFrame:
        """Recent ``sales_qty`` per SKU, without the other velocity measures."""
        return self.velocity.select("sku_no", "sales_qty")

    @cached_property
    def stock(self) -> DataFrame:
        """Stock position and policy days per SKU."""
        return measures.stock_position(self.tables.inventory)

    @cached_property
    def terms(self) -> DataFrame:
        """Purchase terms per SKU."""
        return measures.purchase_terms(self.tables.purchases)

    @cached_property
    def promotions(self) -> DataFrame:
        """Promotion demand per SKU within the planning horizon."""
        return measures.active_promotions(
            self.tables.promotions, self.as_of, self.params.horizon_days
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """Aging snapshot rows, cut off at the planning date if ``bound_snapshots`` is set."""
        aging_df = self.tables.aging
        return (
            aging_df.filter(f"snapshot_date <= {day(self.as_of)}")
            if self.params.bound_snapshots
            else aging_df
        )

    @cached_property
    def aging(self) -> DataFrame:
        """Aged stock per SKU."""
        return measures.latest_aging(self.snapshots)

    @cached_property
    def order_items(self) -> DataFrame:
        """Lookback orders with their profit. Profit rows are filtered by their own market, not their sales lines'."""
        lookback_sales_df = self.tables.sales.filter(self.in_lookback)
        return measures.order_items(
            lookback_sales_df, self.in_market(self.tables.profit), self.is_in_market
        )

    @cached_property
    def profit(self) -> DataFrame:
        """Recent profit for each SKU that has profit rows."""
        return measures.window_metrics(
            measures.drop_null_keys(self.order_items, "profit_rows"),
            self.params.count_profit_once,
        )

    @cached_property
    def earnings(self) -> DataFrame:
        """Recent profit and costs per SKU without double counting, for purchasing decisions."""
        return measures.profit_and_costs(self.order_items)

    def with_measures(self, df: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
        """Join per-SKU measures to ``df`` and fill missing values with this run's defaults."""
        return policy.with_measures(df, *measure_dfs, params=self.params)

    def with_supply(self, df: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
        """Join ``measure_dfs`` and the replenishment rule's stock, terms, promotion and aging inputs to ``df``."""
        return self.with_measures(
            df, *measure_dfs, self.stock, self.terms, self.promotions, self.aging
        )

    @cached_property
    def recommendations(self) -> DataFrame:
        """One row per SKU with its measures, order quantity and priority. The optimizer prunes unused measures."""
        return self._recommend(self.velocity)

    @cached_property
    def assessed(self) -> DataFrame:
        """``recommendations`` plus recent profit, computed in a single pass over the lookback sales."""
        return self._recommend(
            measures.window_metrics(self.order_items, self.params.count_profit_once)
        )

    def _recommend(self, sales_measures_df: DataFrame) -> DataFrame:
        skus_df = self.universe.selectExpr("sku_no", f"{day(self.as_of)} AS as_of_date")
        return policy.recommend(
            self.with_supply(skus_df, sales_measures_df), self.params.lookback_days
        )
