-- uses: review_exception_flags
SELECT sku_no, priority, recommended_qty, ifnull(found, []) AS flags,
       CASE WHEN list_has_any(flags, ['stock_missing', 'stock_negative', 'promo_without_sales']) THEN 'check_data'
            WHEN priority = 'overstock_aging' OR list_has_all(flags, ['no_recent_sales', 'aged_365'])
                THEN 'pause_for_aging'
            WHEN recommended_qty > 0 AND sales_qty > 0 THEN 'order_now'
            ELSE 'watch' END AS action
FROM sku_replenishment
LEFT JOIN (SELECT sku_no, list(flag ORDER BY flag) AS found FROM review_exception_flags GROUP BY sku_no)
    USING (sku_no)
