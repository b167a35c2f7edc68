-- uses: sales_group_velocity, current_skus, planning_months
SELECT sales_group, sku_no, month, sku_name, category_name, sales_qty * day(last_day(month)) / 60 AS forecast_qty
FROM sales_group_velocity LEFT JOIN current_skus USING (sku_no), planning_months
WHERE sales_qty > 0
