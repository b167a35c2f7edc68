SELECT marketplace, sku_no, count(*) AS line_count, sum(count(*)) OVER (PARTITION BY marketplace) AS market_lines
FROM sales_info
WHERE sales_qty > 0 AND marketplace IS NOT NULL AND sku_no IS NOT NULL
GROUP BY marketplace, sku_no
