-- uses: settings
WITH RECURSIVE demand AS (
    SELECT sku_no, sales_date, sum(sales_qty)::DOUBLE AS size, row_number() OVER in_order AS n,
           (lead(sales_date) OVER in_order - sales_date)::DOUBLE AS next_gap
    FROM sales_info
    WHERE sku_no IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY sku_no, sales_date
    HAVING size > 0
    WINDOW in_order AS (PARTITION BY sku_no ORDER BY sales_date)
),
walked (sku_no, n, sales_date, smoothed_size, smoothed_gap) AS (
    SELECT sku_no, n, sales_date, size, next_gap FROM demand WHERE n = 1
    UNION ALL
    SELECT demand.sku_no, demand.n, demand.sales_date, 0.9 * smoothed_size + 0.1 * size,
           0.9 * smoothed_gap + 0.1 * (demand.sales_date - walked.sales_date)
    FROM walked JOIN demand ON demand.sku_no = walked.sku_no AND demand.n = walked.n + 1
)
SELECT sku_no, n::INT AS demand_days, smoothed_size, smoothed_gap, 0.95 * smoothed_size / smoothed_gap AS daily_forecast,
       (as_of - sales_date)::INT AS idle_days
FROM walked, settings
WHERE n > 1
QUALIFY n = max(n) OVER (PARTITION BY sku_no)
