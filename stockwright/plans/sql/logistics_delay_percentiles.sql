-- uses: current_skus
SELECT supplier_name, shipping_method, count(*) AS shipment_lines,
       list(delay_days ORDER BY delay_days)[(count(*) + 1) // 2] AS p50_delay_days,
       list(delay_days ORDER BY delay_days)[(9 * count(*) + 9) // 10] AS p90_delay_days,
       avg((delay_days > 0)::INT) AS late_share
FROM shipping_order_info LEFT JOIN current_skus USING (sku_no)
WHERE delay_days IS NOT NULL
GROUP BY supplier_name, shipping_method
