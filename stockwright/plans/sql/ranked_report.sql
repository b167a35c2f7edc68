-- uses: sku_replenishment, sku_window_profit, urgencies
SELECT row_number() OVER (
           ORDER BY urgency, recommended_qty DESC, plan.sales_qty DESC, sku_no, master.id) AS position,
       as_of_date, sku_no, sku_name, spu_no, brand_name,
       ifnull(master.supplier_name, terms.supplier_name) AS supplier_name, category_name, priority,
       round(plan.sales_qty * 10000 / lookback) / 10000 AS daily_sales, plan.sales_qty,
       ifnull(sales_amount, 0) AS sales_amount, ifnull(order_count, 0) AS order_count,
       first_sales_date, last_sales_date,
       ifnull(inventory_qty, 0) AS inventory_qty, plan.saleable_qty, ifnull(unsellable_qty, 0) AS unsellable_qty,
       ifnull(in_transit_qty, 0) AS in_transit_qty, ifnull(po_qty, 0) AS po_qty, plan.stock_position_qty,
       if(plan.sales_qty > 0, round(plan.stock_position_qty * lookback * 10 / plan.sales_qty) / 10, NULL)
           AS coverage_days,
       lead_time_days, target_days, safety_days, plan.max_stock_days,
       lead_time_days + target_days + safety_days AS demand_days,
       round((plan.sales_qty * demand_days + plan.promo_planned_qty * lookback) / lookback) AS target_stock_qty,
       raw_replenishment_qty, plan.supplier_moq, recommended_qty, plan.promo_planned_qty,
       next_promotion_start_date, next_promotion_end_date,
       ifnull(aged_90_qty, 0) AS aged_90_qty, ifnull(aged_120_qty, 0) AS aged_120_qty,
       ifnull(aged_365_qty, 0) AS aged_365_qty, aging_snapshot_date,
       ifnull(net_sales_amount, 0) AS net_sales_amount, ifnull(gross_profit_amount, 0) AS gross_profit_amount,
       ifnull(marketplace_profit, 0) AS marketplace_profit,
       round(gross_points) / 100 AS avg_gross_profit_rate,
       round(marketplace_points) / 100 AS avg_marketplace_profit_rate,
       warehouse_count, warehouses
FROM sku_replenishment plan
JOIN urgencies USING (priority)
LEFT JOIN sku_info master USING (sku_no)
LEFT JOIN sku_sales_velocity USING (sku_no)
LEFT JOIN sku_stock_position USING (sku_no)
LEFT JOIN sku_purchase_terms terms USING (sku_no)
LEFT JOIN sku_active_promotions USING (sku_no)
LEFT JOIN sku_latest_aging USING (sku_no)
LEFT JOIN sku_window_profit USING (sku_no)
LEFT JOIN (
    SELECT sku_no,
           avg(nullif(gross_profit_rate * 100, 0)::DOUBLE) AS gross_points,
           avg(nullif(marketplace_profit_rate * 100, 0)::DOUBLE) AS marketplace_points
    FROM profit_pairs GROUP BY sku_no
) USING (sku_no)
JOIN settings ON keep_healthy OR recommended_qty > 0 OR priority <> 'healthy'
