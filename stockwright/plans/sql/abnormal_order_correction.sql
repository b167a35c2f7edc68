-- uses: window_lines
WITH medians AS (
    SELECT sku_no, list(sales_qty ORDER BY sales_qty)[(count(*) + 1) // 2] AS median_qty
    FROM sales_info WHERE sales_qty > 0 GROUP BY sku_no
),
caps AS (
    SELECT sku_no, median_qty,
           median_qty + 6 * greatest(1, list_sort(list(abs(sales_qty - median_qty)))[(count(*) + 1) // 2]) AS cap_qty
    FROM sales_info JOIN medians USING (sku_no) WHERE sales_qty > 0 GROUP BY sku_no, median_qty
)
SELECT sku_no, median_qty, cap_qty, sum(line.sales_qty)::BIGINT AS sales_qty,
       count(*) FILTER (line.sales_qty > cap_qty) AS abnormal_lines,
       sum(if(line.sales_qty > cap_qty, cap_qty, line.sales_qty))::BIGINT AS corrected_qty,
       corrected_qty / 60 AS corrected_daily_sales
FROM window_lines line JOIN caps USING (sku_no)
GROUP BY sku_no, median_qty, cap_qty
HAVING max(line.sales_qty) > 0
