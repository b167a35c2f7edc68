SELECT marketplace, month, count(*) AS line_count,
       count(DISTINCT platform_order_no) AS order_count, count(DISTINCT sku_no) AS sku_count
FROM (SELECT *, date_trunc('month', sales_date)::DATE AS month FROM sales_info)
WHERE marketplace IS NOT NULL AND month IS NOT NULL
GROUP BY ROLLUP (marketplace, month)
