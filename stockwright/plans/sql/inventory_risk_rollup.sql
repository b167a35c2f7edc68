-- uses: sku_replenishment, current_skus
SELECT CASE grouping(category_name, brand_name) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category_name, brand_name, count(*) AS sku_count,
       count(*) FILTER (priority IN ('stockout', 'critical_before_lead_time', 'below_safety')) AS short_skus,
       count(*) FILTER (idle) AS idle_skus,
       ifnull(sum(inventory_amount), 0) AS inventory_amount, ifnull(sum(inventory_amount) FILTER (idle), 0) AS idle_amount,
       ifnull(sum(aged_90_qty), 0)::BIGINT AS aged_90_qty, ifnull(sum(aged_365_qty), 0)::BIGINT AS aged_365_qty
FROM (
    SELECT ifnull(category_name, 'UNKNOWN') AS category_name, ifnull(brand_name, 'UNKNOWN') AS brand_name,
           priority, priority IN ('overstock_aging', 'no_recent_sales') AS idle, inventory_amount, aged_90_qty, aged_365_qty
    FROM sku_replenishment
    LEFT JOIN current_skus USING (sku_no)
    LEFT JOIN sku_stock_position USING (sku_no)
    LEFT JOIN sku_latest_aging USING (sku_no)
)
GROUP BY ROLLUP (category_name, brand_name)
