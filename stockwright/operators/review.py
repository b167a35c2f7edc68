"""Exception flags for planner review and the recommended action for each SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.operators.policy import MOQ_DRIVEN

_FLAG_CONDITIONS = {
    "aged_365": "aged_365_qty > 0",
    "large_moq": MOQ_DRIVEN,
    "lead_time_missing": "lead_time_known IS NOT TRUE",
    "negative_profit": "marketplace_profit < 0",
    "no_recent_sales": "sales_qty = 0",
    "promo_without_sales": "sales_qty = 0 AND promo_planned_qty > 0",
    "stock_missing": "warehouse_count IS NULL",
    "stock_negative": "stock_negative IS TRUE",
}

FLAGS = "array_compact(array({}))".format(
    ", ".join(
        f"if({condition}, '{flag}', NULL)"
        for flag, condition in sorted(_FLAG_CONDITIONS.items())
    )
)

ACTION = """
    CASE
        WHEN ({stock_missing}) OR ({stock_negative}) OR ({promo_without_sales}) THEN 'check_data'
        WHEN priority = 'overstock_aging' OR ({no_recent_sales} AND {aged_365}) THEN 'pause_for_aging'
        WHEN recommended_qty > 0 AND sales_qty > 0 THEN 'order_now'
        ELSE 'watch'
    END""".format(**_FLAG_CONDITIONS)


def exception_flags(recommendations: DataFrame) -> DataFrame:
    """Return one row per SKU and exception flag."""
    return recommendations.selectExpr("sku_no", f"explode({FLAGS}) AS flag")


def action_list(recommendations: DataFrame) -> DataFrame:
    """Return each SKU's flags and action. Data quality issues and aged stock take precedence over ordering."""
    return recommendations.selectExpr(
        "sku_no",
        "priority",
        "recommended_qty",
        f"{FLAGS} AS flags",
        f"{ACTION} AS action",
    )
