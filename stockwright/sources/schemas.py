"""Declared schemas of the source tables.

``id`` is a row number in insertion order. All other columns may contain nulls or duplicates: the
tables are joined on string keys and have no constraints.
"""

SCHEMAS = {
    "sales_info": """
        id BIGINT, platform_order_no STRING, sales_date DATE, sku_no STRING, marketplace STRING,
        store_name STRING, country STRING, currency STRING, sales_qty BIGINT,
        sales_amount DECIMAL(18,2), synced_at TIMESTAMP_NTZ""",
    "profit_info": """
        id BIGINT, platform_order_no STRING, marketplace STRING, country STRING, sku_no STRING,
        sales_income_gmv DECIMAL(18,2), net_sales_amount DECIMAL(18,2),
        purchase_cost_price DECIMAL(18,2), gross_profit_amount DECIMAL(18,2),
        gross_profit_rate DECIMAL(9,2), marketplace_profit DECIMAL(18,2),
        marketplace_profit_rate DECIMAL(9,2), vat_fee DECIMAL(18,2), fulfillment_fee DECIMAL(18,2),
        warehouse_fee DECIMAL(18,2), commission_fee DECIMAL(18,2), advertising_fee DECIMAL(18,2),
        other_fee DECIMAL(18,2), synced_at TIMESTAMP_NTZ""",
    "sku_info": """
        id BIGINT, sku_no STRING, sku_name STRING, spu_no STRING, brand_name STRING,
        supplier_name STRING, category_name STRING, sku_type STRING, purchase_price DECIMAL(18,2),
        currency STRING, stock_grade_json STRING, safe_stock BIGINT, delete_flag INT""",
    "store_info": """
        id BIGINT, marketplace STRING, country STRING, store_name STRING, store_status STRING,
        bu_group STRING, currency STRING""",
    "marketplace_sku_info": """
        id BIGINT, marketplace_sku_no STRING, spu_no STRING, asin_no STRING, listing_url STRING""",
    "sku_inventory_info": """
        id BIGINT, sku_no STRING, physical_warehouse_name STRING, inventory_qty BIGINT,
        saleable_qty BIGINT, unsellable_qty BIGINT, in_transit_qty BIGINT, po_qty BIGINT,
        inventory_amount DECIMAL(18,2), turn_stock_days BIGINT, expected_sale_days BIGINT,
        safe_stock_days BIGINT, target_stock_days BIGINT, max_stock_days BIGINT""",
    "inventory_aging_snapshot_info": """
        id BIGINT, snapshot_date DATE, sku_no STRING, physical_warehouse_name STRING,
        inventory_qty BIGINT, up_90_qty BIGINT, up_120_qty BIGINT, up_365_qty BIGINT,
        age_0_30_qty BIGINT, age_31_60_qty BIGINT, age_61_90_qty BIGINT""",
    "shipping_order_info": """
        id BIGINT, shipping_order_no STRING, sku_no STRING, shipping_qty BIGINT, shipping_date DATE,
        eat_date STRING, shipping_status STRING, customs_clearance_status STRING,
        shipping_method STRING, warehouse_date DATE, delay_days BIGINT""",
    "purchase_order_info": """
        id BIGINT, po_order STRING, sku_no STRING, purchase_qty BIGINT, purchase_amount DECIMAL(18,2),
        po_status STRING, supplier_name STRING, supplier_delivery_date DATE, production_cycle BIGINT,
        production_capacity BIGINT, supplier_moq BIGINT, expected_delivery_date DATE,
        actual_delivery_date DATE""",
    "sku_promotion_info": """
        id BIGINT, sku_no STRING, promotion_start_date DATE, promotion_end_date DATE,
        plan_discount_amount DECIMAL(18,2), plan_discount_count BIGINT, estimated_increment BIGINT""",
    "warehouse_route_info": """
        id BIGINT, country STRING, store_name STRING, physical_warehouse_name STRING, route_rank BIGINT""",
    "exchange_rate_info": """
        id BIGINT, rate_date DATE, currency STRING, rate DECIMAL(18,8)""",
    "purchase_budget_info": """
        id BIGINT, budget_month DATE, category_name STRING, budget_amount DECIMAL(18,2), budget_status STRING""",
    "forecast_uploads": """
        upload_id BIGINT, submitted_at TIMESTAMP_NTZ, forecast_type STRING, batch_id STRING,
        replace_batch BOOLEAN, source_file STRING, headers ARRAY<STRING>""",
    "forecast_sheet_rows": """
        upload_id BIGINT, sheet_name STRING, cells ARRAY<STRING>""",
}
