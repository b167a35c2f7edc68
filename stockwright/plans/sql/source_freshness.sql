SELECT source, count(id) AS row_count, count(id) - count(dated) AS undated_rows,
       min(dated) AS earliest_date, max(dated) AS latest_date,
       ((SELECT max(sales_date) FROM sales_info) - max(dated))::INT AS lag_days
FROM (
    SELECT unnest(['sales_info', 'profit_info', 'inventory_aging_snapshot_info', 'shipping_order_info',
                   'purchase_order_info', 'sku_promotion_info']) AS source
)
LEFT JOIN (
    SELECT 'sales_info' AS source, id, sales_date AS dated FROM sales_info
    UNION ALL SELECT 'profit_info', id, synced_at::DATE FROM profit_info
    UNION ALL SELECT 'inventory_aging_snapshot_info', id, snapshot_date FROM inventory_aging_snapshot_info
    UNION ALL SELECT 'shipping_order_info', id, shipping_date FROM shipping_order_info
    UNION ALL SELECT 'purchase_order_info', id, actual_delivery_date FROM purchase_order_info
    UNION ALL SELECT 'sku_promotion_info', id, promotion_start_date FROM sku_promotion_info
) USING (source)
GROUP BY source
