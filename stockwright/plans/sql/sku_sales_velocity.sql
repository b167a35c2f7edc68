-- uses: window_lines
SELECT sku_no,
       ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty,
       ifnull(sum(sales_amount), 0)::DECIMAL(28,2) AS sales_amount,
       count(DISTINCT platform_order_no) AS order_count,
       min(sales_date) AS first_sales_date,
       max(sales_date) AS last_sales_date,
       ifnull(sum(sales_qty), 0) / lookback AS daily_sales
FROM window_lines
JOIN settings ON (only_marketplace IS NULL OR marketplace = only_marketplace)
             AND (only_country IS NULL OR country = only_country)
WHERE sku_no IS NOT NULL
GROUP BY sku_no, lookback
