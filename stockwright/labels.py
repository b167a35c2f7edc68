"""Chinese display names for the columns, sheets and forecasts shown to planners."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.functions.columns import quoted

DETAIL_SHEET = "预测明细"
SALES_FORECAST = "销售预测"

# Lineage metadata for stored forecast rows: the first five columns of both ledger tables.
LINEAGE_LABELS = {
    "batch_id": "预测批次ID",
    "ingested_at": "入库时间",
    "forecast_type": "预测类型",
    "source_file": "来源文件",
    "source_sheet": "来源工作表",
}

# Batch registry columns.
REGISTRY_LABELS = {**LINEAGE_LABELS, "row_count": "明细行数", "remark": "备注"}

# Standard forecast workbook headers.
SHEET_LABELS = {
    "sales_group": "销售小组",
    "sku_no": "SKU",
    "month": "月份",
    "forecast_qty": "预测销量",
    "order_qty": "建议补货量",
    "stock_grade": "备货等级",
    "note": "备注",
    "promo_extra": "促销增量",
}

# Headers for the plans and forecasts that this library writes.
PLAN_LABELS = {
    **SHEET_LABELS,
    "sku_name": "商品名称",
    "category_name": "品类",
    "cumulative_order_qty": "累计补货量",
    "order_by_date": "最晚下单日期",
}


def to_planner_sheet(plan: DataFrame) -> DataFrame:
    """Format a monthly plan or forecast for planners, with Chinese headers and months as yyyy-MM."""
    display_exprs = {"month": "date_format(month, 'yyyy-MM')"}
    return plan.selectExpr(
        *[
            f"{display_exprs.get(name, name)} AS {quoted(PLAN_LABELS.get(name, name))}"
            for name in plan.columns
        ]
    )
