"""Special cases that the standard policy misses: new launches, late suppliers, strategic SKUs and low margins."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ratio
from stockwright.functions.columns import named_exprs
from stockwright.functions.dates import day, in_trailing_days
from stockwright.operators import inbound, policy
from stockwright.operators.joins import lookup_join
from stockwright.operators.masters import get_known_skus, with_category, with_sourcing
from stockwright.operators.measures import first_activity_dates, drop_null_keys
from stockwright.operators.quantiles import with_quantiles
from stockwright.operators.ranking import running_totals
from stockwright.params import DEFAULTS, PlanParams
from stockwright.plans.run import PlanningRun
from stockwright.sources.tables import Source
from stockwright.sources.workspace import materialize


def launch_demand_review(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    min_days: int = 14,
    run_up_days: int = 30,
) -> DataFrame:
    """Recompute recommendations for SKUs first sold in the lookback window, using their days on sale.

    The standard sales rate includes pre-launch days and so underestimates demand. The adjusted rate is
    averaged over at least ``min_days``, so that a strong first day cannot inflate the order. SKUs that are
    missing from the master, or were in stock more than ``run_up_days`` before their first sale, are excluded.
    """
    run = PlanningRun(spark, source, params)
    launches = (
        first_activity_dates(run.sales, run.tables.aging)
        .filter(in_trailing_days("first_sold", run.as_of, params.lookback_days))
        .filter(f"(datediff(first_sold, first_stocked) > {run_up_days:d}) IS NOT TRUE")
        .join(get_known_skus(run.tables.skus), "sku_no", "left_semi")
        .join(run.demand.filter("sales_qty > 0"), "sku_no")
        .withColumnRenamed("first_sold", "launch_date")
        .selectExpr("*", f"datediff({day(run.as_of)}, launch_date) + 1 AS days_on_sale")
    )
    standard = _rename_as_standard(
        policy.recommend(run.with_supply(launches), params.lookback_days)
    )
    effective_lookback = (
        f"greatest(days_on_sale, {min(min_days, params.lookback_days):d})"
    )
    return _select_comparison(
        policy.recommend(standard, effective_lookback),
        "launch_date",
        "days_on_sale",
        "sales_qty",
    )


def delay_adjusted_replenishment(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    covered: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Recompute recommendations for SKUs with recent sales, adding supplier delays to the lead time.

    Production and shipping delays are each estimated as the ``covered`` quantile of the supplier's
    historical delays. Both are floored at zero, so early deliveries never shorten the lead time.
    """
    run = PlanningRun(spark, source, params)

    def compute_delay_buffer(histogram: DataFrame, output_col: str) -> DataFrame:
        quantiles = with_quantiles(
            drop_null_keys(histogram, "supplier_name"),
            ["supplier_name"],
            "delay_days",
            "lines",
            at=covered,
        )
        return quantiles.groupBy("supplier_name").agg(
            *named_exprs(**{output_col: "bigint(greatest(0, max(at)))"})
        )

    delays = {
        "production_delay_days": inbound.production_delays(run.tables.purchases),
        "shipping_delay_days": inbound.shipping_delays(
            run.tables.shipments, run.tables.skus
        ),
    }
    production, shipping = (
        compute_delay_buffer(histogram, name) for name, histogram in delays.items()
    )
    skus_with_sales = materialize(
        with_sourcing(
            _rename_as_standard(run.recommendations.filter("sales_qty > 0")),
            run.tables.skus,
        )
    )
    adjusted = (
        lookup_join(
            skus_with_sales,
            production.join(shipping, "supplier_name", "full"),
            ["supplier_name"],
            spread_by="sku_no",
        )
        .fillna(0, list(delays))
        .withColumn("lead_time_days", F.expr(" + ".join(["lead_time_days", *delays])))
    )
    return _select_comparison(
        policy.recommend(adjusted, params.lookback_days),
        "supplier_name",
        *delays,
        "lead_time_days",
    )


def strategic_sku_classes(
    spark: SparkSession, source: Source, params: PlanParams = DEFAULTS
) -> DataFrame:
    """Rank SKUs by recent net sales and assign ABC classes: A is the top 80% of sales, B the next 15%, C the rest.

    The source tables have no strategic SKU flag, so the classes indicate which SKUs to prioritize when
    supply is short or margins are low. A SKU that crosses a threshold stays in the higher class.
    """
    sku_sales = materialize(_skus_with_net_sales(PlanningRun(spark, source, params)))
    ranked = running_totals(
        sku_sales,
        [],
        [F.desc("net_sales_amount"), "sku_no"],
        sales_rank="1",
        so_far="net_sales_amount",
    )
    value_class = """
        CASE
            WHEN (so_far - net_sales_amount) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - net_sales_amount) * 100 < everything * 95 THEN 'B'
            ELSE 'C'
        END"""
    return ranked.withColumn(
        "everything", sku_sales.agg(F.sum("net_sales_amount")).scalar()
    ).select(
        *sku_sales.columns,
        "sales_rank",
        *named_exprs(
            cumulative_share=ratio("so_far", "everything"), value_class=value_class
        ),
    )


def weak_margin_reorders(
    spark: SparkSession,
    source: Source,
    params: PlanParams = DEFAULTS,
    below: float = 0.5,
) -> DataFrame:
    """Return SKUs to reorder whose margin is non-negative but less than ``below`` times their category's margin."""
    run = PlanningRun(spark, source, params)
    sku_sales = materialize(with_category(_skus_with_net_sales(run), run.tables.skus))
    category_margins = sku_sales.groupBy("category_name").agg(
        *named_exprs(
            category_margin=ratio("sum(marketplace_profit)", "sum(net_sales_amount)")
        )
    )
    orders = run.recommendations.filter("recommended_qty > 0").select(
        "sku_no", "priority", "recommended_qty"
    )
    return (
        lookup_join(
            sku_sales, category_margins, ["category_name"], "inner", spread_by="sku_no"
        )
        .selectExpr("*", f"{ratio('marketplace_profit', 'net_sales_amount')} AS margin")
        .filter(f"margin >= 0 AND margin < category_margin * {float(below)}D")
        .join(orders, "sku_no")
        .select(
            *orders.columns,
            "category_name",
            "net_sales_amount",
            "margin",
            "category_margin",
        )
    )


def _skus_with_net_sales(run: PlanningRun) -> DataFrame:
    return run.earnings.filter("net_sales_amount > 0").select(
        "sku_no", "net_sales_amount", "marketplace_profit"
    )


def _rename_as_standard(recommendations: DataFrame) -> DataFrame:
    """Keep quantity and priority as ``standard_*`` and drop the policy's other outputs so it can be reapplied."""
    renamed = recommendations.withColumnsRenamed(
        {"recommended_qty": "standard_qty", "priority": "standard_priority"}
    )
    return renamed.drop(*policy.RECOMMENDATION_COLUMNS)


def _select_comparison(adjusted: DataFrame, *context_cols: str) -> DataFrame:
    return adjusted.select(
        "sku_no",
        *context_cols,
        "standard_qty",
        "standard_priority",
        "recommended_qty",
        "priority",
    )
