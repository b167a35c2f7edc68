-- uses: window_lines
SELECT marketplace, country, sku_no, ifnull(sum(sales_qty), 0)::BIGINT AS sales_qty, 60 AS lookback_days
FROM window_lines
WHERE marketplace IS NOT NULL AND country IS NOT NULL AND sku_no IS NOT NULL
GROUP BY marketplace, country, sku_no
