-- uses: sku_replenishment, sku_window_profit
SELECT DISTINCT sku_no, flag
FROM (
    SELECT sku_no, 'no_recent_sales' AS flag FROM sku_replenishment WHERE sales_qty = 0
    UNION ALL SELECT sku_no, 'promo_without_sales' FROM sku_replenishment
        WHERE sales_qty = 0 AND promo_planned_qty > 0
    UNION ALL SELECT sku_no, 'large_moq' FROM sku_replenishment
        WHERE raw_replenishment_qty > 0 AND recommended_qty >= 2 * raw_replenishment_qty
    UNION ALL SELECT sku_no, 'stock_missing' FROM all_skus ANTI JOIN sku_inventory_info USING (sku_no)
    UNION ALL SELECT sku_no, 'stock_negative' FROM sku_inventory_info WHERE saleable_qty < 0 OR inventory_qty < 0
    UNION ALL SELECT sku_no, 'lead_time_missing' FROM all_skus
        ANTI JOIN (FROM purchase_order_info WHERE production_cycle <> 0) USING (sku_no)
    UNION ALL SELECT sku_no, 'aged_365' FROM sku_latest_aging WHERE aged_365_qty > 0
    UNION ALL SELECT sku_no, 'negative_profit' FROM sku_window_profit WHERE marketplace_profit < 0
)
SEMI JOIN all_skus USING (sku_no)
