-- uses: grouped_lines, window_lines
SELECT sales_group, sku_no, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty,
       count(DISTINCT platform_order_no) AS order_count, ifnull(sum(sales_qty), 0) / 60 AS daily_sales
FROM grouped_lines SEMI JOIN window_lines USING (id)
WHERE sku_no IS NOT NULL
GROUP BY sales_group, sku_no
