-- uses: demand_cases, sku_stock_position, sku_purchase_terms, sku_active_promotions, sku_latest_aging
SELECT *,
       if(sales_qty > 0, stock_position_qty * lookback_days / sales_qty, NULL) AS coverage_days,
       greatest(0, ceil(sales_qty * (lead_time_days + target_days + safety_days) / lookback_days)::BIGINT
                   + promo_planned_qty - stock_position_qty) AS raw_replenishment_qty,
       ceil(raw_replenishment_qty / greatest(supplier_moq, 1))::BIGINT * greatest(supplier_moq, 1) AS recommended_qty,
       coalesce(
           CASE WHEN sales_qty <= 0 THEN NULL
                WHEN saleable_qty <= 0 THEN 'stockout'
                WHEN coverage_days < lead_time_days THEN 'critical_before_lead_time'
                WHEN coverage_days < lead_time_days + safety_days THEN 'below_safety'
                WHEN coverage_days > max_stock_days AND aged_365_qty > 0 THEN 'overstock_aging' END,
           CASE WHEN recommended_qty > 0 THEN 'replenish'
                WHEN sales_qty <> 0 THEN 'healthy'
                WHEN inventory_qty > 0 THEN 'no_recent_sales'
                ELSE 'no_signal' END) AS priority
FROM (
    SELECT demand_cases.*, as_of AS as_of_date, inventory_qty, aged_365_qty,
           ifnull(saleable_qty, 0) AS saleable_qty,
           ifnull(stock_position_qty, 0) AS stock_position_qty,
           ifnull(production_cycle, default_lead) AS lead_time_days,
           ifnull(supplier_moq, 0) AS supplier_moq,
           ifnull(target_stock_days, default_target) AS target_days,
           ifnull(safe_stock_days, default_safety) AS safety_days,
           ifnull(max_stock_days, horizon) AS max_stock_days,
           ifnull(promo_planned_qty, 0) AS promo_planned_qty
    FROM demand_cases
    LEFT JOIN sku_stock_position USING (sku_no)
    LEFT JOIN sku_purchase_terms USING (sku_no)
    LEFT JOIN sku_active_promotions USING (sku_no)
    LEFT JOIN sku_latest_aging USING (sku_no), settings
)
