-- uses: sku_sales_velocity, sku_stock_position, sku_purchase_terms
SELECT sku_no, daily_mean, daily_stddev, ifnull(swing, 0) AS delay_stddev,
       1.65 * sqrt(greatest(ifnull(production_cycle, 30), 0) * daily_stddev ** 2 + daily_mean ** 2 * delay_stddev ** 2)
           AS safety_stock_qty,
       daily_mean * ifnull(safe_stock_days, 14) AS policy_safety_qty
FROM (
    SELECT sku_no, avg(ifnull(qty, 0)) AS daily_mean, stddev_pop(ifnull(qty, 0)) AS daily_stddev
    FROM (SELECT sku_no, as_of - unnest(range(60))::INT AS sales_date FROM sku_sales_velocity, settings WHERE sales_qty > 0)
    LEFT JOIN (SELECT sku_no, sales_date, sum(sales_qty) AS qty FROM sales_info GROUP BY ALL) USING (sku_no, sales_date)
    GROUP BY sku_no
)
LEFT JOIN (SELECT sku_no, stddev_pop(delay_days) AS swing FROM shipping_order_info GROUP BY sku_no) USING (sku_no)
LEFT JOIN sku_stock_position USING (sku_no)
LEFT JOIN sku_purchase_terms USING (sku_no)
