-- uses: all_skus, sku_sales_velocity
SELECT sku_no, ifnull(sales_qty, 0) AS sales_qty, (SELECT lookback FROM settings) AS lookback_days
FROM all_skus LEFT JOIN sku_sales_velocity USING (sku_no)
