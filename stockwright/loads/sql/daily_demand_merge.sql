SELECT sales_date, sku_no, count(*) AS line_count, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty,
       ifnull(sum(sales_amount), 0)::DECIMAL(28,2) AS sales_amount,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN synced_at > max(synced_at) OVER () - INTERVAL 7 DAY THEN 3
                   WHEN synced_at > max(synced_at) OVER () - INTERVAL 30 DAY THEN 2
                   ELSE 1 END AS load_no
    FROM sales_info
)
WHERE sales_date IS NOT NULL AND sku_no IS NOT NULL
GROUP BY sales_date, sku_no
