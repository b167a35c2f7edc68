SELECT line.id AS sales_id, profit.id AS profit_id, sku_no, sales_date, sales_qty, marketplace_profit,
       date_sub('second', line.synced_at, profit.synced_at) AS lag_seconds
FROM sales_info line JOIN profit_info profit USING (platform_order_no, sku_no)
WHERE profit.synced_at BETWEEN line.synced_at - INTERVAL 720 HOUR AND line.synced_at + INTERVAL 720 HOUR
