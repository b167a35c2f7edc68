-- uses: sku_sales_velocity
SELECT sku_no, launch_date, (as_of - launch_date + 1)::INT AS days_on_sale, sales_qty,
       unnest([false, true]) AS is_adjusted, unnest([lookback, greatest(as_of - launch_date + 1, 14)]) AS lookback_days
FROM (SELECT sku_no, min(sales_date) AS launch_date FROM sales_info WHERE sales_qty > 0 GROUP BY sku_no)
JOIN sku_sales_velocity USING (sku_no)
JOIN settings ON launch_date > as_of - lookback
WHERE sales_qty > 0 AND sku_no IN (SELECT sku_no FROM sku_info) AND NOT EXISTS (
    FROM inventory_aging_snapshot_info held
    WHERE held.sku_no = sku_sales_velocity.sku_no AND inventory_qty > 0 AND snapshot_date < launch_date - 30
)
